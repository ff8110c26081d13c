"""Backtests, season projections, drift and player ratings against plain computations. All small tables are made up."""

import datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchframe.operators.drift import season_drift
from matchframe.operators.logistic import fit_outcome_model
from matchframe.operators.projection import project_seasons
from matchframe.plans import forecasts, matches, players
from matchframe.plans.data import MatchData
from tests.helpers import sf

P = ["p_home", "p_draw", "p_away"]


def test_each_month_is_predicted_from_earlier_months(spark):
    rows = matches.build_rolling_features(spark, sf("sf0.01")).checkpoint()
    table = rows.where("xg_diff_5 is not null").toPandas()
    found = forecasts.walk_forward(rows).toPandas()
    usable = table[table["result"].isin(["H", "D", "A"])]
    first = pd.to_datetime(table["date"]).dt.to_period("M").dt.to_timestamp().dt.date
    expected = {m: n for m in sorted(set(first)) for n in [(usable["date"] < m).sum()]
                if usable[usable["date"] < m]["result"].nunique() == 3}
    assert dict(zip(found["month"], found["n_train"])) == expected
    assert sorted(found["match_id"]) == sorted(table[first.isin(list(expected))]["match_id"])
    for month in (min(expected), max(expected)):
        own = rows.where((F.trunc("date", "month") == F.lit(month)) & F.col("xg_diff_5").isNotNull())
        separate = fit_outcome_model(rows.where(F.col("date") < F.lit(month)), ["xg_diff_5"]).predict(own).toPandas()
        both = found[found["month"] == month].merge(separate, on=["match_id", "xg_diff_5"])
        assert len(both) >= len(separate) > 0
        assert np.allclose(both[[f"{p}_x" for p in P]], both[[f"{p}_y" for p in P]], atol=1e-5)


def test_no_month_can_be_predicted_without_all_results(spark):
    rows = matches.build_rolling_features(spark, sf("sf0.001"))
    assert forecasts.walk_forward(rows.where("result = 'H'")).count() == 0
    assert forecasts.walk_forward(rows.limit(0)).count() == 0


def test_value_bets(spark):
    rows = [("a", "1", "H", 0.5, 0.3, 0.2, 2.5, 3.0, 6.0, 0.4),   # home and away backed, home wins: 2.5 for 2
            ("a", "1", "D", 0.5, 0.3, 0.2, 1.5, 4.0, 4.0, 0.4),   # draw backed and right: 4 for 1
            ("a", "1", "A", 0.6, 0.2, 0.2, 2.0, 3.0, 3.0, None),  # no bookmaker probabilities
            ("a", "1", None, 0.6, 0.2, 0.2, 2.0, 3.0, 3.0, 0.4),  # no result
            ("a", "2", "H", 0.3, 0.3, 0.4, 2.0, 2.0, 2.0, 0.4)]   # nothing backed
    table = spark.createDataFrame(rows, "league string, season string, result string, p_home double, p_draw double, "
                                        "p_away double, B365H double, B365D double, B365A double, book_home double")
    found = {r.season: tuple(r)[2:] for r in forecasts.value_bets(table).collect()}
    assert found["1"] == (2, 3, 2, pytest.approx(3.5), pytest.approx(3.5 / 3))
    assert found["2"] == (1, 0, 0, 0.0, None)


def test_projection_equals_all_outcomes(spark):
    """Five remaining fixtures of four teams have 243 outcomes, which are all weighed."""
    points = {"a": 10, "b": 9, "c": 9}
    games = [(1, "a", "b", 0.5, 0.3, 0.2), (2, "b", "c", 0.2, 0.2, 0.6), (3, "c", "a", 0.4, 0.3, 0.3),
             (4, "d", "a", 0.1, 0.1, 0.8), (5, "c", "d", 0.7, 0.2, 0.1)]
    expected = {t: np.zeros(3) for t in "abcd"}
    for outcome in product(range(3), repeat=len(games)):
        final, chance = {**points, "d": 0}, 1.0
        for (_, home, away, *p), k in zip(games, outcome):
            chance *= p[k]
            final[home] += (3, 1, 0)[k]
            final[away] += (0, 1, 3)[k]
        for team, own in final.items():
            above = sum(other > own for other in final.values())
            expected[team] += chance * np.array([own, 1 + above, above == 0])
    standings = spark.createDataFrame([("x", "1", t, p) for t, p in points.items()] + [("x", "0", "a", 50)],
                                      "league string, season string, team string, points long")
    fixtures = spark.createDataFrame([(g, "x", "1", h, a, *p) for g, h, a, *p in games],
                                     "game_id long, league string, season string, home_team string, away_team string, "
                                     "p_home double, p_draw double, p_away double")
    found = {r.team: r for r in project_seasons(standings, fixtures).collect()}
    assert found.keys() == expected.keys() and {r.season for r in found.values()} == {"1"}
    assert {t: r.remaining for t, r in found.items()} == {"a": 3, "b": 2, "c": 3, "d": 2}
    for team, (total, position, top) in expected.items():
        assert found[team].points == points.get(team, 0)
        assert found[team].expected_points == pytest.approx(total)
        assert found[team].mean_position == pytest.approx(position, abs=0.03)
        assert found[team].p_top == pytest.approx(top, abs=0.015)


def test_unfinished_seasons_are_projected(spark):
    base = sf("sf0.01")
    found = forecasts.season_projection(spark, base).toPandas()
    schedule = MatchData(spark, base).schedule.where("not is_result").toPandas()
    assert found["remaining"].sum() == 2 * len(schedule) > 0
    again = forecasts.season_projection(spark, base).toPandas()
    keys = ["league", "season", "team"]
    pd.testing.assert_frame_equal(found.sort_values(keys, ignore_index=True), again.sort_values(keys, ignore_index=True))


def test_drift_equals_sorted_values(spark):
    random = np.random.default_rng(4)
    seasons = np.repeat(["2019", "2020", "2021", "2022"], [300, 500, 1, 400])
    table = pd.DataFrame({"season": seasons, "tied": random.integers(0, 6, len(seasons)) + (seasons == "2022") * 2.0,
                          "fine": random.normal(size=len(seasons)), "gone": random.normal(size=len(seasons))})
    table.loc[table["season"] >= "2021", "gone"] = None
    table.loc[::7, "fine"] = None
    features = ["tied", "fine", "gone"]
    rows = spark.createDataFrame(table)
    found = {(r.feature, r.season): r for r in season_drift(rows, features).collect()}
    assert len(found) == 12
    for (feature, season), row in found.items():
        own = table[table["season"] == season][feature].dropna().to_numpy()
        before = table[table["season"] < season][feature].dropna().to_numpy()
        assert (row.rows, row.known, row.known_before) == ((table["season"] == season).sum(), len(own), len(before))
        assert row["mean"] == (pytest.approx(own.mean()) if len(own) else None)
        points = np.concatenate((own, before))
        gap = max(abs((own <= v).mean() - (before <= v).mean()) for v in points) if len(own) and len(before) else None
        assert row.distance == (None if gap is None else pytest.approx(gap))
    assert season_drift(rows.limit(0), features).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_equal_the_normal_equations(spark, folder):
    apps = MatchData(spark, sf(folder)).appearances.toPandas()
    ids = {p: k for k, p in enumerate(sorted(apps["player_id"].unique()))}
    rows, y, used = [], [], []
    for _, match in apps.groupby("match_ref"):
        teams = match.groupby("team")
        if sorted(v for _, t in teams for v in t["venue"].unique()) != ["Away", "Home"]:
            continue
        if len(teams) != 2 or not all(t["xg"].notna().any() for _, t in teams):
            continue
        sign = np.where(match["venue"] == "Home", 1, -1)
        row = np.zeros(len(ids))
        np.add.at(row, match["player_id"].map(ids), sign * match["minutes"] / 90)
        rows.append(row)
        y.append((sign * match["xg"].fillna(0)).sum())
        used.append(match)
    x, y = np.array(rows), np.array(y)
    centred = x - x.mean(axis=0)
    expected = np.linalg.solve(centred.T @ centred + 100 * np.eye(len(ids)), centred.T @ (y - y.mean()))
    used = pd.concat(used).groupby("player_id")["minutes"].agg(["count", "sum"])
    found = players.adjusted_player_ratings(spark, sf(folder)).collect()
    assert {r.player_id: (r.matches, r.minutes) for r in found} == {p: tuple(v) for p, v in zip(used.index, used.values)}
    assert all(abs(r.rating - expected[ids[r.player_id]]) < 1e-6 for r in found)


def test_no_matches_give_no_ratings(spark):
    apps = MatchData(spark, sf("sf0.001")).appearances.where(F.col("venue") == "Home")
    assert players.fit_ridge(players.rated_matches(apps), 100.0, 1e-7).count() == 0


def test_rest_ignores_the_match_itself_and_later_ones(spark):
    day = datetime.date(2024, 1, 1)
    rows = [("m1", "t", 1, 0, 90, True), ("m2", "t", 1, 5, 60, True), ("m2", "t", 2, 5, 90, True),
            ("m3", "u", 2, 5, 45, False), ("m4", "t", 1, 33, 90, True), ("m4", "t", 2, 33, 90, True)]
    table = spark.createDataFrame(
        [(m, t, p, day + datetime.timedelta(d), n, s, "Home") for m, t, p, d, n, s in rows],
        "match_ref string, team string, player_id long, date date, minutes int, starter boolean, venue string")
    found = {r.match_ref: tuple(r)[4:] for r in players.team_workload(table).collect()}
    assert found == {"m1": (None, 0, 1, 0.0), "m2": (5, 1, 2, 45.0), "m3": (None, 0, 0, None),
                     "m4": (28, 1, 2, (60 + 135) / 2)}
