"""Landed results files: header binding, dirty lines, quarantine and fetch choice."""

import datetime as dt

from pyspark.sql import functions as F

from matchframe.sources.results import fetch_inventory, ingest_results
from tests import brute
from tests.helpers import assert_same_rows, sf

COLUMNS = ["league", "season", "date", "home_team", "away_team", "result", "B365H", "B365D",
           "B365A"]

# Invented club names and odds, made up for these tests.
OLD_LAYOUT = (
    "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG,HTR,B365H,B365D,B365A,BWH,BWD,BWA\r\n"
    "XX0,05/08/17,Alav\xe9s,Ath Foo,1,0,H,0,0,D,1.5,4.0,6.0,1.4,4.1,6.5\r\n"
    "XX0,,Foo Utd,Bar City,0,0,D,0,0,D,2.0,3.0,4.0,2,3,4\r\n"
    "XX0,31/02/18,Foo Utd,Bar City,0,0,D,0,0,D,2.0,3.0,4.0,2,3,4\r\n"
    "XX0,06/08/17,Bar City ,Foo Utd,0,2,A,0,1,A,,,,2,3,4\r\n"
    ",,,,,,,,,,,,,,,\r\n"
    ",,,,,,,,,,,,,,,\r\n")
REVERSED_ODDS = (
    "Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG,HTR,B365A,B365D,B365H,AvgH,AvgD,AvgA\n"
    "XX0,12/08/2023,15:00,Foo Utd,Bar City,3,1,H,1,1,D,5.0,4.0,1.6,1.6,4.0,5.0\n")


def _files(spark):
    rows = [
        ("landing/results/1718/XX0.csv", dt.datetime(2018, 6, 1), OLD_LAYOUT.encode("latin-1")),
        ("landing/results/2324/XX0.csv", dt.datetime(2024, 1, 10), b"Div,Date,HomeTeam\n"),
        ("landing/results/2324/XX0.csv", dt.datetime(2024, 6, 10), REVERSED_ODDS.encode("latin-1")),
        ("landing/results/2324/ZZ9.csv", dt.datetime(2024, 6, 10), REVERSED_ODDS.encode("latin-1")),
    ]
    files = spark.createDataFrame(rows, "path string, fetched_at timestamp, content binary")
    codes = spark.createDataFrame([("XX-Top", "XX0")], "league string, code string")
    return files, codes


def test_header_binding_dirty_lines_and_quarantine(spark):
    files, codes = _files(spark)
    parsed = ingest_results(files, codes)
    got = sorted(tuple(r) for r in parsed.results.select(*COLUMNS).collect())
    assert got == sorted([
        ("XX-Top", "2017-2018", dt.date(2017, 8, 5), "Alavés", "Ath Foo", "H", 1.5, 4.0, 6.0),
        ("XX-Top", "2017-2018", dt.date(2017, 8, 6), "Bar City ", "Foo Utd", "A", None, None, None),
        ("XX-Top", "2023-2024", dt.date(2023, 8, 12), "Foo Utd", "Bar City", "H", 1.6, 4.0, 5.0),
    ])
    quarantined = sorted((r["line_no"], r["reason"]) for r in parsed.quarantine.collect())
    assert quarantined == [(3, "empty date"), (4, "unparseable date")]


def test_fetch_inventory_counts(spark):
    files, codes = _files(spark)
    inv = {r["path"]: r for r in fetch_inventory(files, codes).collect()}
    old = inv["landing/results/1718/XX0.csv"]
    assert (old["fetches"], old["lines"], old["empty_lines"], old["data_lines"],
            old["bad_date_lines"]) == (1, 6, 2, 2, 2)
    new = inv["landing/results/2324/XX0.csv"]
    assert (new["fetches"], new["lines"], new["data_lines"]) == (2, 1, 1)
    assert new["latest_fetched_at"] == dt.datetime(2024, 6, 10)
    assert inv["landing/results/2324/ZZ9.csv"]["league"] is None


def test_fetch_inventory_matches_csv_module_reader(spark):
    cols = ["path", "league", "season", "fetches", "latest_fetched_at", "lines", "empty_lines",
            "data_lines", "bad_date_lines"]
    for folder in ("sf0.01", "odd"):
        base = sf(folder)
        files = spark.read.parquet(f"{base}/result_files.parquet")
        codes = spark.read.parquet(f"{base}/league_codes.parquet")
        assert_same_rows(fetch_inventory(files, codes), brute.fetch_inventory(base), cols)


def test_ingest_matches_csv_module_reader(spark):
    for folder in ("sf0.01", "odd"):
        base = sf(folder)
        files = spark.read.parquet(f"{base}/result_files.parquet")
        codes = spark.read.parquet(f"{base}/league_codes.parquet")
        actual = ingest_results(files, codes).results
        assert_same_rows(actual, brute.results(base), COLUMNS)


def test_latest_fetch_wins(spark):
    base = sf("sf0.01")
    files = spark.read.parquet(f"{base}/result_files.parquet")
    codes = spark.read.parquet(f"{base}/league_codes.parquet")
    n_latest = ingest_results(files, codes).results.count()
    earliest = files.groupBy("path").agg(F.min("fetched_at").alias("fetched_at"))
    n_earliest = ingest_results(files.join(earliest, ["path", "fetched_at"]), codes).results.count()
    assert n_latest >= n_earliest
