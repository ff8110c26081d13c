"""Values of the model comparisons and source reports, worked out in pandas and numpy."""

import math
from collections import Counter
from threading import Barrier

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchframe.operators.nested_logistic import fit_nested
from matchframe.operators.resampling import mean_intervals
from matchframe.plans import matches, models
from tests import brute
from tests.helpers import assert_same_rows, sf

CLASSES = ["H", "D", "A"]
PLAYER = ["xg_w_diff", "progressive_passes_w_diff", "defensive_actions_w_diff", "depth_gap_diff"]
USED = ["xg_diff_5", "elo_diff", *PLAYER]


@pytest.fixture(scope="module")
def base():
    return sf("sf0.01")


@pytest.fixture(scope="module")
def rows(spark, base):
    return models.ModelData(spark, base).model_split.toPandas()


def probabilities(spark, train, test, features):
    """Test probabilities of a penalised logistic model solved by Newton steps."""
    table = train[features].assign(**{"class": train["result"].map(CLASSES.index), "period": 0})
    weights = fit_nested(spark.createDataFrame(table), features, [1], (1.0,))[1, 1.0]
    scores = np.exp(np.column_stack((np.ones(len(test)), test[features])) @ weights.T)
    return scores / scores.sum(axis=1, keepdims=True)


def log_loss(p, results):
    return -np.mean([math.log(max(row[CLASSES.index(r)], 1e-15)) for row, r in zip(p, results)])


def test_feature_sets_are_compared_on_the_same_rows(spark, base, rows):
    usable = rows[rows["result"].isin(CLASSES) & rows[USED].notna().all(axis=1)]
    train, test = usable[usable["split"] == "train"], usable[usable["split"] == "test"]
    odds = test[["B365H", "B365D", "B365A"]]
    test = test[(odds > 1).all(axis=1)]
    book = 1 / test[["B365H", "B365D", "B365A"]].to_numpy()
    expected = {"bookmaker": book / book.sum(axis=1, keepdims=True)}
    for name, features in (("team", USED[:1]), ("elo", USED[1:2]), ("player", PLAYER), ("all", USED)):
        expected[name] = probabilities(spark, train, test, features)
    found = {r.model: r for r in models.feature_set_ablation(spark, base).collect()}
    assert found.keys() == expected.keys()
    for name, p in expected.items():
        assert found[name].n == len(test)
        assert found[name].log_loss == pytest.approx(log_loss(p, test["result"]), abs=1e-5)
        assert found[name].accuracy == pytest.approx(
            np.mean([CLASSES[k] == r for k, r in zip(p.argmax(axis=1), test["result"])]), abs=0.01)


def test_collinearity_equals_numpy(spark, base, rows):
    train = rows[rows["split"] == "train"]
    found = models.feature_collinearity(spark, base).collect()
    assert len(found) == 21
    for row in found:
        both = train[[row.feature_a, row.feature_b]].dropna()
        assert row.n == len(both)
        r = np.corrcoef(both.T)[0, 1] if len(both) > 2 else None
        assert row.r == (None if r is None else pytest.approx(r, abs=1e-9))
        assert row.drop_b == (r is not None and abs(r) > 0.9)


def test_boosted_model_covers_the_usable_test_rows(spark, base, rows):
    found = models.boosted_outcome_model(spark, base, max_iter=10).toPandas()
    usable = rows[rows[USED].notna().all(axis=1)]
    assert sorted(found["match_id"]) == sorted(usable[usable["split"] == "test"]["match_id"])
    p = found[["p_home", "p_draw", "p_away"]].to_numpy()
    assert np.allclose(p.sum(axis=1), 1) and (p > 0).all()


def test_boosted_trees_learn_what_decides_the_result(spark):
    """Made-up matches whose result follows from two features together, which no linear model can tell."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1200, 2))
    result = np.where(x[:, 0] * x[:, 1] > 0.3, "H", np.where(x[:, 0] * x[:, 1] < -0.3, "A", "D"))
    table = spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "result": result}))
    train, test = table.limit(900), table.offset(900)
    found = models.boosted_probabilities(train, test, ["a", "b"], max_iter=15).toPandas()
    p = found[["p_home", "p_draw", "p_away"]].to_numpy()
    assert len(found) == 300 and log_loss(p, found["result"]) < 0.6


def test_the_boosted_models_of_all_results_are_fitted_side_by_side(spark, monkeypatch):
    meet, fit = Barrier(3, timeout=60), models.GBTClassifier.fit
    monkeypatch.setattr(models.GBTClassifier, "fit", lambda self, rows: (meet.wait(), fit(self, rows))[1])
    table = spark.createDataFrame([(float(k), "HDA"[k % 3]) for k in range(30)], "a double, result string")
    assert models.boosted_probabilities(table, table, ["a"], max_iter=1).count() == 30


def test_boosted_scores_share_the_rows_of_the_comparison(spark, base):
    found = {r.model: r for r in models.boosted_model_scores(spark, base).collect()}
    compared = {r.model: r for r in models.feature_set_ablation(spark, base).collect()}
    assert found.keys() == {"boosted", "logistic", "bookmaker"}
    assert found["boosted"].n == compared["team"].n
    for own, other in (("logistic", "team"), ("bookmaker", "bookmaker")):
        assert tuple(found[own])[1:] == pytest.approx(tuple(compared[other])[1:], abs=1e-9)


def test_lead_intervals_equal_plain_redraws(spark):
    """Two made-up columns, with repeated keys; the same rows are drawn for both."""
    rng = np.random.default_rng(3)
    a = rng.exponential(size=400)
    table = pd.DataFrame({"key": [f"m{k // 2}" for k in range(400)], "a": a, "b": 2 * a + 1})
    found = {r["name"]: r for r in mean_intervals(spark.createDataFrame(table), "key", ["a", "b"]).collect()}
    means = np.array([rng.choice(a, 400).mean() for _ in range(4000)])
    for level, side in ((0.025, "low"), (0.975, "high")):
        assert found["a"][side] == pytest.approx(np.quantile(means, level), abs=0.3 * means.std())
        assert found["b"][side] == pytest.approx(2 * found["a"][side] + 1)
    assert found["a"]["mean"] == pytest.approx(a.mean()) and found["a"]["n"] == 400


def test_leads_are_differences_of_losses(spark, base):
    found = {(r.model_a, r.model_b): r for r in models.model_lead_confidence(spark, base).collect()}
    assert len(found) == 6
    lead = {pair: r.lead for pair, r in found.items()}
    assert lead["lineup", "elo"] == pytest.approx(lead["lineup", "team"] + lead["team", "elo"])
    assert all(r.low < r.lead < r.high and r.n == found["team", "elo"].n for r in found.values())


def test_calibration_slice_lies_between_fitting_and_test_rows(spark, base, rows):
    """The base model sees the first four fifths of the training rows, the calibration the rest."""
    calibration, test = models._calibration_inputs(models.ModelData(spark, base))
    calibration, test = calibration.toPandas(), test.toPandas()
    train = rows[rows["split"] == "train"]
    dates = sorted(train["date"])
    cut = next(d for k, d in enumerate(dates) if (train["date"] <= d).sum() > 0.8 * len(train))
    later = train[(train["date"] >= cut) & train["xg_diff_5"].notna() & train["result"].isin(CLASSES)]
    assert sorted(calibration["match_id"]) == sorted(later["match_id"])
    assert calibration["date"].max() < test["date"].min()
    early = train[(train["date"] < cut) & train["xg_diff_5"].notna() & train["result"].isin(CLASSES)]
    p = probabilities(spark, early, calibration, ["xg_diff_5"])
    assert np.allclose(calibration[["p_home", "p_draw", "p_away"]], p, atol=1e-5)


@pytest.mark.parametrize("job", [models.platt_calibration, models.isotonic_calibration])
def test_calibrated_probabilities_are_whole(spark, base, job):
    p = job(spark, base).select("p_home", "p_draw", "p_away").toPandas().to_numpy()
    assert len(p) and np.allclose(p.sum(axis=1), 1) and (p >= 0).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unmatched_matches_equal_a_search(spark, folder):
    base = sf(folder)
    table = brute.table(base, "team_aliases")
    aliases = dict(zip(table["alias"], table["team"]))
    known = Counter(zip(brute.team_xg(base)["date"], brute.team_xg(base)["team"]))
    expected = []
    for row in brute.results(base).itertuples():
        home, away = aliases.get(row.home_team), aliases.get(row.away_team)
        if home and away and not (known[row.date, home] and known[row.date, away]):
            copies = max(known[row.date, home], known[row.date, away], 1)
            expected += [(row.date, row.home_team, row.away_team)] * copies
    found = matches.unmatched_matches(spark, base)
    assert expected
    assert_same_rows(found, pd.DataFrame(expected, columns=found.columns), found.columns)


def test_alias_usage_and_repeated_lines_equal_counts(spark, base):
    results, table = brute.results(sf("odd")), brute.table(sf("odd"), "team_aliases")
    seasons = {}
    for row in results.itertuples():
        for name in {row.home_team, row.away_team}:
            seasons.setdefault(name, []).append(row.season)
    expected = [(alias, team, len(seasons.get(alias, [])), min(seasons.get(alias, []), default=None),
                 max(seasons.get(alias, []), default=None)) for alias, team in zip(table["alias"], table["team"])]
    found = matches.alias_usage(spark, sf("odd"))
    assert_same_rows(found, pd.DataFrame(expected, columns=found.columns), found.columns)
    key = ["league", "season", "date", "home_team", "away_team"]
    sizes = results.groupby(key, dropna=False).size()
    lines = {tuple(r[:5]): r.lines for r in matches.duplicate_result_lines(spark, sf("odd")).collect()}
    assert lines == {k: n for k, n in sizes.items() if n >= 2}
