"""Reducing wide logs to one row per key: which rows remain, and where they are sorted."""

import datetime

from pyspark.sql import functions as F

from matchframe.plans import players
from matchframe.sources.keys import any_row, latest_row, reduced_by_key
from matchframe.sources.players import validate_appearances
from matchframe.sources.shots import validate_shots

COLUMNS = ("ref", "player", "name", "at")


def _log(spark):
    at = lambda hour: datetime.datetime(2024, 1, 1, hour)
    rows = [("a", 1, "old", at(1)), ("a", 1, "new", at(2)), ("a", 1, "new", at(2)), ("a", 2, None, at(3)),
            ("a", 2, "older", at(1)), ("b", 1, "only", at(1))] + [("often", 7, f"n{i:02d}", at(i % 24)) for i in range(24)]
    return spark.createDataFrame(rows, "ref string, player long, name string, at timestamp").repartition(3)


def test_latest_row_of_each_key(spark):
    found = latest_row(_log(spark), ["ref", "player"], "at", COLUMNS)
    assert found.columns == list(COLUMNS)
    assert {(r.ref, r.player, r.name) for r in found.collect()} == {
        ("a", 1, "new"), ("a", 2, None), ("b", 1, "only"), ("often", 7, "n23")}
    assert found.count() == 4


def test_keys_that_repeat_very_often_are_reduced_before_the_shuffle(spark):
    reduce = lambda rows: rows.groupBy("ref", "player").agg(F.max_by("name", "at").alias("name"))
    plain = reduced_by_key(_log(spark), ["ref", "player"], reduce)
    crowded = reduced_by_key(_log(spark), ["ref", "player"], reduce, crowded=10)
    assert sorted(map(tuple, crowded.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert "Union" in crowded._jdf.queryExecution().optimizedPlan().toString()


def _lowest_exchange(df) -> tuple[str, str]:
    """The plan above and below the shuffle next to the scan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    above, _, below = plan.rpartition("Exchange hashpartitioning")
    return above, below


def test_logs_are_not_sorted_before_their_shuffle(spark, data_dir):
    for name, validate in (("player_match", validate_appearances), ("shots", validate_shots)):
        rows = validate(spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")).rows
        above, below = _lowest_exchange(rows)
        assert "Aggregate" in above and "Aggregate" not in below, name


def test_any_row_keeps_one_of_equal_rows(spark):
    rows = _log(spark).where("ref = 'a' and name = 'new'")
    assert rows.count() == 2 and any_row(rows, ["ref", "player"]).count() == 1


def test_tasks_follow_the_number_of_rows(spark):
    rows = spark.range(3000).select((F.col("id") % 1000).alias("ref"), F.col("id").alias("player"))
    found = reduced_by_key(rows, ["ref", "player"], lambda df: df.groupBy("ref", "player").count(), task_rows=100)
    assert found.count() == 3000 and found.rdd.getNumPartitions() == 30


def test_work_per_player_or_per_match_shuffles_the_logs_once(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    for job in (players.player_transfers, players.player_form, players.player_venue_splits, players.player_per90_rates,
                players.approx_player_npxg_quantiles, players.squad_depth, players.team_minutes_check):
        plan = job(spark, base)._jdf.queryExecution().executedPlan().toString()
        keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and
                 ("player_id" in line or "match_ref" in line)]
        assert len(keyed) == 1, (job.__name__, keyed)
