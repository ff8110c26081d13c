"""Incremental refresh of landed results, current schedule and features.

State lives in one folder::

    results/    landing store (see ``sources.landing``)
    schedule/   current schedule, partitioned by league and season
    features/   rolling features, partitioned by league and season
    progress/   keys of the fetches and scrapes already processed, and the aliases
                and league codes used

A run takes only fetches and scrapes that no earlier run has recorded, however old,
replaces the schedule partitions those scrapes touch, and rewrites only the
feature partitions whose inputs changed: partitions with a new results
fetch, a changed alias or a changed league code, and partitions holding a match of a team with a new or revised game
on or before that match's date (form carries across seasons and leagues, so
a late game changes that team's later features).  Progress is written last:
a run stopped midway is simply run again, and every write is a replacement
of whole partitions, so the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.features import rolling_features
from matchframe.operators.reconcile import canonical_names
from matchframe.operators.teams import team_xg
from matchframe.plans.data import MatchData
from matchframe.session import LEAGUE_SEASON, materialize, rebalanced, scratch_path
from matchframe.sources import landing
from matchframe.sources.results import with_file_keys
from matchframe.sources.schedule import SCHEDULE_COLUMNS, current_schedule

SCHEDULE_DDL = ("game_id bigint, date timestamp_ntz, home_team string, away_team string, "
                "home_goals int, away_goals int, home_xg double, away_xg double, "
                "is_result boolean, scraped_at timestamp, league string, season string")
FEATURE_DDL = ("match_id string, date date, home_team string, away_team string, result string, "
               "B365H double, B365D double, B365A double, home_xg double, away_xg double, "
               "xg_diff_5 double, league string, season string")
FEATURE_COLUMNS = ("match_id", "league", "season", "date", "home_team", "away_team", "result",
                   "B365H", "B365D", "B365A", "home_xg", "away_xg", "xg_diff_5")


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if not landing._exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).option("basePath", path).parquet(path)


def read_features(spark: SparkSession, state: str) -> DataFrame:
    return _read(spark, f"{state}/features", FEATURE_DDL).where("match_id is not null").select(*FEATURE_COLUMNS)


def _unprocessed(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Rows whose ``keys`` no earlier run has recorded under ``path``."""
    if not landing._exists(spark, path):
        return rows
    return rows.join(spark.read.schema(rows.select(*keys).schema).parquet(path), keys, "left_anti")


def _write_partitions(df: DataFrame, path: str) -> None:
    (rebalanced(df, LEAGUE_SEASON).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("league", "season").parquet(path))


def refresh_once(spark: SparkSession, base: str, state: str) -> DataFrame:
    """One incremental run over the tables in ``base``; returns the features."""
    data = MatchData(spark, base)
    done = f"{state}/progress"
    new_fetches = materialize(_unprocessed(
        spark, with_file_keys(data.result_files, data.league_codes).where(F.col("league").isNotNull()),
        f"{done}/fetches", ["league", "season", "path", "fetched_at"]))
    new_scrapes = materialize(_unprocessed(
        spark, data.xg_schedule.select(*SCHEDULE_COLUMNS), f"{done}/scrapes", ["game_id", "scraped_at"]))
    known = _read(spark, f"{done}/aliases", "alias string, team string")
    names = data.aliases.select("alias", "team")
    new_names = materialize(known.subtract(names).union(names.subtract(known)).select("alias").distinct())
    codes = data.league_codes.select("league", "code")
    known_codes = _read(spark, f"{done}/codes", "league string, code string")
    moved = materialize(known_codes.subtract(codes).union(codes.subtract(known_codes)).select("league").distinct())
    if all(changed.isEmpty() for changed in (new_fetches, new_scrapes, new_names, moved)):
        return read_features(spark, state)

    store = f"{state}/results"
    relanded = spark.createDataFrame([], "league string, season string")
    if not known_codes.isEmpty() and not moved.isEmpty():
        relanded = materialize(landing.replace_leagues(spark, data.result_files, data.league_codes, store, moved))
    to_land = new_fetches.join(relanded.select("league").distinct(), "league", "left_anti")
    landing.refresh_partitions(spark, to_land.select("path", "fetched_at", "content"),
                               data.league_codes, store)

    # Schedule: merge new scrapes into the partitions they touch.
    sched_path = f"{state}/schedule"
    stored = _read(spark, sched_path, SCHEDULE_DDL).select(*SCHEDULE_COLUMNS)
    touched = new_scrapes.select("league", "season").distinct()
    merged = materialize(current_schedule(
        stored.join(touched, ["league", "season"], "left_semi").unionByName(new_scrapes)))
    _write_partitions(merged, sched_path)
    schedule = _read(spark, sched_path, SCHEDULE_DDL).select(*SCHEDULE_COLUMNS)

    # Teams whose xG history changed, from the first day that any scrape gave the game.
    changed_teams = (data.xg_schedule.join(new_scrapes.select("game_id").distinct(), "game_id", "left_semi")
                     .select(F.to_date("date").alias("day"),
                             F.explode(F.array("home_team", "away_team")).alias("team"))
                     .groupBy("team").agg(F.min("day").alias("since")))
    results = landing.read_store(spark, store, data.league_codes).drop("fetched_at")
    named = canonical_names(results, data.aliases)
    hit = (named.select("league", "season", "date", F.explode(
        F.array("home_canon", "away_canon")).alias("team"))
        .join(changed_teams, "team").where(F.col("date") >= F.col("since"))
        .select("league", "season"))
    renamed = (results.select("league", "season", F.explode(F.array("home_team", "away_team")).alias("alias"))
               .join(new_names, "alias", "left_semi").select("league", "season"))
    affected = materialize(hit.union(renamed).union(new_fetches.select("league", "season"))
                           .union(relanded).distinct())

    # Recompute features of the affected partitions from full team history. A row
    # without match_id makes the write replace partitions that have no match left.
    chosen = results.join(affected, ["league", "season"], "left_semi")
    feats = rolling_features(chosen, data.aliases, team_xg(schedule), (5,)).features
    _write_partitions(materialize(feats.unionByName(affected, allowMissingColumns=True)), f"{state}/features")

    new_fetches.select("league", "season", "path", "fetched_at").write.mode("append").parquet(f"{done}/fetches")
    new_scrapes.select("game_id", "scraped_at").write.mode("append").parquet(f"{done}/scrapes")
    materialize(names).write.mode("overwrite").parquet(f"{done}/aliases")
    materialize(codes).write.mode("overwrite").parquet(f"{done}/codes")
    return read_features(spark, state)


def incremental_refresh(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Bring the state folder up to date with the tables; returns the features.

    Without ``state`` a fresh folder under the shared checkpoint root is
    used, run once from empty and once more with nothing new (a no-op).
    """
    state = state or scratch_path(spark, "incremental")
    refresh_once(spark, base, state)
    return refresh_once(spark, base, state)
