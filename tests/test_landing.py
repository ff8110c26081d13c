"""Partitioned landing, refresh, per-partition runs and incremental refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchframe.plans import incremental, landing, matches
from matchframe.sources import landing as store_ops
from tests.helpers import assert_same_rows, sf

COLUMNS = ["league", "season", "date", "home_team", "away_team", "result", "B365H", "B365D",
           "B365A"]


def _partition_files(store):
    out = {}
    for root, _, files in os.walk(f"{store}/data"):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(root, f)
                out[p] = os.path.getmtime(p)
    return out


def test_land_keeps_earliest_fetch_and_is_idempotent(spark, scratch):
    base = sf("sf0.01")
    first = landing.land_result_partitions(spark, base, scratch)
    files_after_first = _partition_files(scratch)
    second = landing.land_result_partitions(spark, base, scratch)
    assert_same_rows(first, second, COLUMNS + ["fetched_at"])
    assert _partition_files(scratch) == files_after_first
    fetched = spark.read.parquet(f"{base}/result_files.parquet")
    earliest = fetched.groupBy("path").agg(F.min("fetched_at").alias("fetched_at"))
    assert {r["fetched_at"] for r in first.select("fetched_at").distinct().collect()} == \
        {r["fetched_at"] for r in earliest.collect()}


def test_refresh_replaces_only_newer_partitions(spark, scratch):
    base = sf("sf0.01")
    landing.land_result_partitions(spark, base, scratch)
    before = _partition_files(scratch)
    refreshed = landing.refresh_result_partitions(spark, base, scratch)
    after = _partition_files(scratch)
    assert_same_rows(refreshed.drop("fetched_at"), matches.ingest_results(spark, base), COLUMNS)
    untouched = [p for p in before if "season=2022-2023" in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    again = landing.refresh_result_partitions(spark, base, scratch)
    assert _partition_files(scratch) == after
    assert again.count() == refreshed.count()


def test_restart_after_partial_landing(spark, scratch):
    base = sf("sf0.01")
    files = spark.read.parquet(f"{base}/result_files.parquet")
    codes = spark.read.parquet(f"{base}/league_codes.parquet")
    first_path = sorted(r["path"] for r in files.select("path").distinct().collect())[0]
    # A run that stopped after landing one partition.
    store_ops.land_partitions(spark, files.where(F.col("path") == first_path), codes, scratch)
    resumed = store_ops.land_partitions(spark, files, codes, scratch)
    fresh = landing.land_result_partitions(spark, base, f"{scratch}-fresh")
    assert_same_rows(resumed, fresh, COLUMNS + ["fetched_at"])


def test_league_season_run_reads_only_chosen_partitions(spark):
    base = sf("sf0.1")
    got = landing.league_season_run(spark, base, ["GFZ-Premier Division"], ["2022-2023"])
    rows = got.select("league", "season").distinct().collect()
    assert [(r["league"], r["season"]) for r in rows] == [("GFZ-Premier Division", "2022-2023")]
    with pytest.raises(ValueError, match="unknown league"):
        landing.league_season_run(spark, base, ["Nowhere League"], ["2022-2023"])
    assert landing.league_season_run(spark, base, ["GFZ-Premier Division"], ["1999-2000"]).count() == 0


def test_league_season_run_with_one_list(spark):
    base = sf("sf0.01")
    full = landing.league_season_run(spark, base).select("league", "season").distinct().collect()
    league, season = full[0]
    own = landing.league_season_run(spark, base, leagues=[league]).select("league", "season").distinct().collect()
    assert set(own) == {r for r in full if r.league == league}
    own = landing.league_season_run(spark, base, seasons=[season]).select("league", "season").distinct().collect()
    assert set(own) == {r for r in full if r.season == season}
    with pytest.raises(ValueError, match="unknown league"):
        landing.league_season_run(spark, base, leagues=["Nowhere League"])


def test_refresh_follows_renamed_and_swapped_leagues(spark, scratch):
    """One league gets a new name and two others trade their codes; nothing of the old names stays."""
    base, part, state = sf("sf0.01"), f"{scratch}/part", f"{scratch}/state"
    for name in ("result_files", "xg_schedule", "team_aliases"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{part}/{name}.parquet")
    codes = [tuple(r) for r in spark.read.parquet(f"{base}/league_codes.parquet").select("league", "code").collect()]
    used = {r.league for r in matches.ingest_results(spark, base).select("league").distinct().collect()}
    own = [c for c in codes if c[0] in used]
    save = lambda rows: spark.createDataFrame(rows, "league string, code string").write.mode("overwrite").parquet(
        f"{part}/league_codes.parquet")
    save(codes)
    incremental.refresh_once(spark, part, state)
    rest = [c for c in codes if c not in own[:3]]
    save(rest + [("Renamed League", own[0][1])] + [(a[0], b[1]) for a, b in zip(own[1:3], own[1:3][::-1])])
    found = incremental.refresh_once(spark, part, state)
    assert own[0][0] not in {r.league for r in found.select("league").distinct().collect()}
    assert_same_rows(found, matches.build_rolling_features(spark, part), found.columns)


def test_incremental_refresh_equals_full_build(spark, scratch):
    base = sf("sf0.01")
    cutoff = dt.datetime(2023, 9, 1)
    early = f"{scratch}/early"
    os.makedirs(early)
    for name, col in (("result_files", "fetched_at"), ("xg_schedule", "scraped_at")):
        spark.read.parquet(f"{base}/{name}.parquet").where(F.col(col) < F.lit(cutoff)) \
            .write.parquet(f"{early}/{name}.parquet")
    for name in ("team_aliases", "league_codes"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{early}/{name}.parquet")
    state = f"{scratch}/state"
    first = incremental.refresh_once(spark, early, state)
    assert_same_rows(first, matches.build_rolling_features(spark, early), first.columns)
    second = incremental.refresh_once(spark, base, state)
    assert_same_rows(second, matches.build_rolling_features(spark, base), second.columns)
    third = incremental.refresh_once(spark, base, state)
    assert_same_rows(third, second, second.columns)


def test_refresh_takes_late_rows_and_new_aliases_and_resumes(spark, scratch, monkeypatch):
    full, part, state = sf("odd"), f"{scratch}/part", f"{scratch}/state"
    tables = {name: spark.read.parquet(f"{full}/{name}.parquet")
              for name in ("result_files", "xg_schedule", "team_aliases", "league_codes")}
    # The first run lacks every third scrape, some aliases and half of the fetches, old ones among them.
    for name, lacks in (("xg_schedule", "game_id % 3 = 0"), ("team_aliases", "crc32(alias) % 3 = 0"),
                        ("result_files", "crc32(path) % 2 = 0"), ("league_codes", "false")):
        tables[name].where(f"not ({lacks})").write.parquet(f"{part}/{name}.parquet")
    incremental.refresh_once(spark, part, state)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "current_schedule", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh_once(spark, full, state)
    found = incremental.refresh_once(spark, full, state)
    assert_same_rows(found, matches.build_rolling_features(spark, full), found.columns)


def test_newest_fetch_without_data_lines_clears_its_partition(spark, scratch):
    # Made-up fetches of one file; the newer one has only its header.
    header = b"Div,Date,HomeTeam,AwayTeam,FTR,B365H,B365D,B365A\n"
    fetches = [("landing/results/2223/E0.csv", dt.datetime(2023, 1, 1), header + b"E0,06/08/2022,A,B,H,2,3,4\n"),
               ("landing/results/2223/E0.csv", dt.datetime(2023, 6, 1), header)]
    files = spark.createDataFrame(fetches, "path string, fetched_at timestamp, content binary")
    codes = spark.createDataFrame([("ENG-Top", "E0")], "league string, code string")
    assert store_ops.land_partitions(spark, files, codes, scratch).count() == 1
    assert store_ops.refresh_partitions(spark, files, codes, scratch).count() == 0
