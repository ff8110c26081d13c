"""Rolling xG-difference features: golden values, brute force and properties."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchframe.operators import features
from matchframe.operators.checks import LeakageError
from matchframe.plans import matches, teams
from matchframe.plans.data import MatchData
from tests import brute
from tests.helpers import assert_same_rows, sf

# Eight invented matches worked by hand: date, raw home, raw away, result,
# odds, home xG, away xG, expected xg_diff_5, expected xg_diff_2.
GOLDEN = [
    ("06/08/2022", "Arsenal", "Wolves", "H", 1.5, 4.0, 6.0, 2.0, 0.5, None, None),
    ("07/08/2022", "Man City", "Nott'm Forest", "H", 1.25, 5.0, 10.0, 3.0, 0.25, None, None),
    ("13/08/2022", "Nott'm Forest", "Arsenal", "A", 5.0, 4.0, 1.6, 0.75, 1.75, -4.25, -4.25),
    ("13/08/2022", "Wolves", "Man City", "D", 8.0, 5.0, 1.25, 1.0, 1.5, -4.25, -4.25),
    ("20/08/2022", "Arsenal", "Man City", "A", 3.2, 3.2, 2.0, 1.0, 1.25, -0.375, -0.375),
    ("21/08/2022", "Wolves", "Nott'm Forest", "D", 2.0, 3.2, 4.0, 1.5, 1.0, 0.875, 0.875),
    ("27/08/2022", "Wolves", "Arsenal", "H", 4.0, 4.0, 1.6, 1.25, 1.0, -1.25, -0.375),
    ("28/08/2022", "Nott'm Forest", "Man City", "A", 10.0, 5.0, 1.25, 0.5, 2.5, -2.583333, -1.125),
]
ALIASES = [("Arsenal", "Arsenal"), ("Man City", "Manchester City"),
           ("Nott'm Forest", "Nottingham Forest"), ("Wolves", "Wolverhampton Wanderers")]


def write_golden(spark, folder, xg_shift_from=None):
    """Write the golden league as landed tables; optionally perturb xG of
    games dated on or after ``xg_shift_from``."""
    header = "Div,Date,HomeTeam,AwayTeam,FTR,B365H,B365D,B365A"
    lines = [header] + [f"E0,{d},{h},{a},{r},{oh},{od},{oa}" for d, h, a, r, oh, od, oa, *_ in GOLDEN]
    content = ("\r\n".join(lines) + "\r\n").encode("latin-1")
    spark.createDataFrame([("landing/results/2223/E0.csv", dt.datetime(2023, 6, 1), content)],
                          "path string, fetched_at timestamp, content binary") \
        .write.parquet(f"{folder}/result_files.parquet")
    spark.createDataFrame([("ENG-Top", "E0")], "league string, code string") \
        .write.parquet(f"{folder}/league_codes.parquet")
    spark.createDataFrame(ALIASES, "alias string, team string") \
        .write.parquet(f"{folder}/team_aliases.parquet")
    canon = dict(ALIASES)
    sched = []
    for i, (d, h, a, _, _, _, _, hx, ax, _, _) in enumerate(GOLDEN):
        day = dt.datetime.strptime(d, "%d/%m/%Y")
        if xg_shift_from is not None and day.date() >= xg_shift_from:
            hx, ax = hx + 3.0, ax - 0.5
        sched.append((1000 + i, "ENG-Top", "2022-2023", day.replace(hour=15), canon[h], canon[a],
                      1, 0, hx, ax, True, dt.datetime(2022, 9, 1)))
    spark.createDataFrame(sched, "game_id long, league string, season string, date timestamp_ntz, "
                                 "home_team string, away_team string, home_goals int, "
                                 "away_goals int, home_xg double, away_xg double, "
                                 "is_result boolean, scraped_at timestamp") \
        .write.parquet(f"{folder}/xg_schedule.parquet")


def test_golden_table(spark, scratch):
    write_golden(spark, scratch)
    got = matches.multi_window_features(spark, scratch, windows=(5, 2)).orderBy("date", "match_id")
    rows = got.collect()
    by_date = sorted(GOLDEN, key=lambda g: (dt.datetime.strptime(g[0], "%d/%m/%Y"), g[1]))
    assert len(rows) == 8
    expected = {dt.datetime.strptime(g[0], "%d/%m/%Y").date(): [] for g in GOLDEN}
    for g in by_date:
        expected[dt.datetime.strptime(g[0], "%d/%m/%Y").date()].append((g[9], g[10]))
    for r in rows:
        pairs = expected[r["date"]]
        assert any((e5 is None and r["xg_diff_5"] is None or
                    e5 is not None and r["xg_diff_5"] == pytest.approx(e5, abs=1e-6)) and
                   (e2 is None and r["xg_diff_2"] is None or
                    e2 is not None and r["xg_diff_2"] == pytest.approx(e2, abs=1e-6))
                   for e5, e2 in pairs), r
    ids = {r["match_id"] for r in rows}
    assert "2022-08-07_manchester_city_nottingham_forest" in ids
    assert "2022-08-27_wolverhampton_wanderers_arsenal" in ids


def test_later_xg_never_changes_a_feature(spark, scratch):
    cut = dt.date(2022, 8, 20)
    base_dir, shifted_dir = f"{scratch}/a", f"{scratch}/b"
    write_golden(spark, base_dir)
    write_golden(spark, shifted_dir, xg_shift_from=cut)
    a = {r["match_id"]: r["xg_diff_5"] for r in
         matches.build_rolling_features(spark, base_dir).collect()}
    b = {r["match_id"]: r["xg_diff_5"] for r in
         matches.build_rolling_features(spark, shifted_dir).collect()}
    for mid, date in ((m, dt.date.fromisoformat(m[:10])) for m in a):
        if date <= cut:
            assert a[mid] == b[mid]


def test_strict_mode_passes_on_clean_golden_data(spark, scratch):
    write_golden(spark, scratch)
    assert matches.build_rolling_features(spark, scratch, strict=True).count() == 8


def test_strict_mode_reports_unmapped_names(spark, scratch):
    write_golden(spark, scratch)
    spark.createDataFrame(ALIASES[:3], "alias string, team string") \
        .write.mode("overwrite").parquet(f"{scratch}/team_aliases.parquet")
    with pytest.raises(ValueError, match="Wolves"):
        matches.reconcile_matches(spark, scratch, strict=True)


def test_leakage_check_fires_on_repeated_team_dates(spark, scratch):
    write_golden(spark, scratch)
    sched = spark.read.parquet(f"{scratch}/xg_schedule.parquet")
    # A second, invented game for Arsenal on the same day as its first one.
    extra = sched.where(F.col("game_id") == 1000).withColumn("game_id", F.lit(2000).cast("long")) \
        .withColumn("away_team", F.lit("Wolverhampton Wanderers"))
    sched.unionByName(extra).write.parquet(f"{scratch}/xg_schedule2.parquet")
    spark.read.parquet(f"{scratch}/xg_schedule2.parquet").write.mode("overwrite") \
        .parquet(f"{scratch}/xg_schedule.parquet")
    with pytest.raises((ValueError, LeakageError)):
        matches.build_rolling_features(spark, scratch, strict=True)


def test_leakage_report_fires_on_a_form_with_its_own_match(spark, scratch, monkeypatch):
    """A form whose frame ends with the match itself instead of the one before."""
    write_golden(spark, scratch)
    honest = features.multi_form

    def leaking(rows, windows):
        return honest(rows, windows).withColumns({"_src_last_5": F.col("date"), "form_5": F.col("xg_diff")})

    monkeypatch.setattr(features, "multi_form", leaking)
    found = MatchData(spark, scratch).rolling((5,))
    assert found.leakage.count() == len(GOLDEN)
    assert found.repeated_team_dates.count() == 0
    with pytest.raises(LeakageError, match="not strictly earlier"):
        matches.build_rolling_features(spark, scratch, strict=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_match_brute_force(spark, folder):
    base = sf(folder)
    actual = matches.multi_window_features(spark, base, windows=(3, 5, 10))
    expected = brute.rolling_features(base, windows=(5, 3, 10))
    cols = ["match_id", "date", "home_team", "away_team", "xg_diff_3", "xg_diff_5", "xg_diff_10"]
    assert_same_rows(actual, expected, cols)


def test_swapping_sides_negates(spark, scratch):
    write_golden(spark, scratch)
    feats = matches.build_rolling_features(spark, scratch)
    form = {(r["team"], r["date"]): r["xg_diff_roll"]
            for r in teams.team_rolling_form(spark, scratch).collect()}
    for r in feats.collect():
        h, a = form.get((r["home_team"], r["date"])), form.get((r["away_team"], r["date"]))
        if h is not None and a is not None:
            assert r["xg_diff_5"] == pytest.approx(-(a - h))


def change_schedule(spark, folder, change):
    """Replace the golden league's schedule by ``change`` of it."""
    changed = change(spark.read.parquet(f"{folder}/xg_schedule.parquet"))
    changed.write.parquet(f"{folder}/changed.parquet")
    spark.read.parquet(f"{folder}/changed.parquet").write.mode("overwrite") \
        .parquet(f"{folder}/xg_schedule.parquet")


def with_second_game(schedule, home_xg, game_id=900):
    """An invented second game of Arsenal on the day it plays Manchester City."""
    extra = (schedule.where("game_id = 1004").withColumn("game_id", F.lit(game_id).cast("long"))
             .withColumn("away_team", F.lit("Invented Rovers")).withColumn("home_xg", F.lit(home_xg)))
    return schedule.unionByName(extra)


def test_other_game_of_the_same_date_never_changes_a_feature(spark, scratch):
    found = []
    for home_xg in (0.5, 4.5):
        folder = f"{scratch}/{home_xg}"
        write_golden(spark, folder)
        change_schedule(spark, folder, lambda schedule: with_second_game(schedule, home_xg))
        rows = matches.build_rolling_features(spark, folder).where("date = '2022-08-20'").collect()
        found.append([row["xg_diff_5"] for row in rows])
    assert found[0] == found[1] == pytest.approx([-0.375, -0.375])


def test_missing_xg_as_nan_is_left_out(spark, scratch):
    write_golden(spark, scratch)
    change_schedule(spark, scratch, lambda schedule: schedule.withColumn(
        "home_xg", F.when(F.col("game_id") == 1000, float("nan")).otherwise(F.col("home_xg"))))
    assert teams.build_team_xg(spark, scratch).count() == 14
    diffs = [row["xg_diff_5"] for row in matches.build_rolling_features(spark, scratch).collect()]
    assert all(diff is None or diff == diff for diff in diffs)


def test_sides_paired_from_different_games_are_listed(spark, scratch):
    write_golden(spark, scratch)
    assert matches.pairing_mismatches(spark, scratch).count() == 0
    change_schedule(spark, scratch, lambda schedule: with_second_game(schedule, 0.5).withColumn(
        "away_xg", F.when(F.col("game_id") == 900, 9.0).otherwise(F.col("away_xg"))))
    row = matches.pairing_mismatches(spark, scratch).collect()
    assert [(r["match_id"], r["home_xg"], r["away_xg_check"], r["away_xg"], r["home_game_id"],
             r["away_game_id"]) for r in row] == [
        ("2022-08-20_arsenal_manchester_city", 0.5, 9.0, 1.25, 900, 1004)]


def test_written_matches_read_back(spark, scratch):
    write_golden(spark, scratch)
    found = matches.reconcile_matches(spark, scratch)
    matches.write_matches(found, f"{scratch}/out")
    assert_same_rows(spark.read.parquet(f"{scratch}/out"), found, found.columns)
    xg = {(r["date"].strftime("%d/%m/%Y"), r["home_xg"], r["away_xg"]) for r in found.collect()}
    assert xg == {(g[0], g[7], g[8]) for g in GOLDEN}
