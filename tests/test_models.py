"""Outcome models, Elo, holdout cuts and quantiles against plain solutions."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.operators.elo import elo_ratings
from matchframe.operators.holdout import with_split
from matchframe.operators.logistic import fit_outcome_model
from matchframe.operators.metrics import score
from matchframe.operators.quantiles import exact_quantiles
from matchframe.plans import matches, models
from tests.helpers import sf

CLASSES = ["H", "D", "A"]


def newton_multinomial(x, y, weights=None, c=1.0, iters=100):
    """Minimise sum_i w_i * logloss_i + 1/(2C) * sum_k slope_k^2 by Newton steps."""
    n = len(y)
    w = np.ones(n) if weights is None else np.asarray(weights, float)
    design = np.column_stack([np.ones(n), x])
    theta = np.zeros((2, 3))
    onehot = np.eye(3)[y]
    for _ in range(iters):
        z = design @ theta
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        grad = design.T @ ((p - onehot) * w[:, None])
        grad[1] += theta[1] / c
        hess = np.zeros((6, 6))
        for i in range(n):
            cov = (np.diag(p[i]) - np.outer(p[i], p[i])) * w[i]
            hess += np.kron(np.outer(design[i], design[i]), cov)
        reg = np.zeros((2, 3))
        reg[1] = 1.0 / c
        hess += np.diag(reg.reshape(-1)) + 1e-12 * np.eye(6)
        step = np.linalg.lstsq(hess, grad.reshape(-1), rcond=None)[0].reshape(2, 3)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def softmax_probs(theta, x):
    design = np.column_stack([np.ones(len(x)), x])
    z = design @ theta
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    return p / p.sum(axis=1, keepdims=True)


def _synthetic(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1.2, n)
    logits = np.column_stack([0.3 + 0.8 * x, np.zeros(n), -0.2 - 0.7 * x])
    p = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    y = np.array([rng.choice(3, p=row) for row in p])
    rows = [(float(a), CLASSES[b]) for a, b in zip(x, y)]
    return x, y, spark.createDataFrame(rows, "xg_diff_5 double, result string")


@pytest.mark.parametrize("c", [1.0, 0.1])
def test_logistic_matches_newton_solution(spark, c):
    x, y, df = _synthetic(spark)
    model = fit_outcome_model(df, ["xg_diff_5"], c=c)
    got = model.predict(df).select("xg_diff_5", "p_home", "p_draw", "p_away").toPandas()
    theta = newton_multinomial(x, y, c=c)
    want = softmax_probs(theta, got["xg_diff_5"].to_numpy())
    assert np.abs(got[["p_home", "p_draw", "p_away"]].to_numpy() - want).max() < 1e-5


def test_weighted_logistic_matches_newton_solution(spark):
    x, y, df = _synthetic(spark, seed=5)
    counts = np.bincount(y, minlength=3)
    weights = len(y) / (3 * counts[y])
    wdf = df.withColumn("w", F.when(F.col("result") == "H", float(len(y) / (3 * counts[0])))
                        .when(F.col("result") == "D", float(len(y) / (3 * counts[1])))
                        .otherwise(float(len(y) / (3 * counts[2]))))
    model = fit_outcome_model(wdf, ["xg_diff_5"], weight_col="w")
    got = model.predict(df).toPandas()
    want = softmax_probs(newton_multinomial(x, y, weights=weights), got["xg_diff_5"].to_numpy())
    assert np.abs(got[["p_home", "p_draw", "p_away"]].to_numpy() - want).max() < 1e-5


def test_probabilities_sum_to_one(spark):
    _, _, df = _synthetic(spark, n=120)
    got = fit_outcome_model(df, ["xg_diff_5"]).predict(df).toPandas()
    assert np.allclose(got[["p_home", "p_draw", "p_away"]].sum(axis=1), 1.0)


def test_elo_matches_sequential_loop(spark):
    feats = matches.reconcile_matches(spark, sf("sf0.01"))
    got = {r["match_id"]: r for r in elo_ratings(feats).collect()}
    rows = sorted(feats.select("match_id", "date", "home_team", "away_team", "result").collect(),
                  key=lambda r: (r["date"], r["match_id"]))
    ratings = {}
    for r in rows:
        rh, ra = ratings.get(r["home_team"], 1500.0), ratings.get(r["away_team"], 1500.0)
        exp_h = 1 / (1 + 10 ** ((ra - rh) / 400))
        assert got[r["match_id"]]["home_elo"] == pytest.approx(rh, abs=1e-9)
        assert got[r["match_id"]]["away_elo"] == pytest.approx(ra, abs=1e-9)
        assert got[r["match_id"]]["home_expected"] == pytest.approx(exp_h, abs=1e-12)
        s = {"H": 1.0, "D": 0.5, "A": 0.0}.get(r["result"])
        if s is not None:
            ratings[r["home_team"]] = rh + 20 * (s - exp_h)
            ratings[r["away_team"]] = ra - 20 * (s - exp_h)


def test_elo_components_keep_unconnected_leagues_apart(spark):
    # Two invented leagues whose clubs never meet, and one bridge club.
    rows = [("m1", dt.date(2020, 1, 1), "A", "B", "H"), ("m2", dt.date(2020, 1, 2), "C", "D", "A"),
            ("m3", dt.date(2020, 1, 3), "B", "A", "D"), ("m4", dt.date(2020, 1, 4), "D", "C", "H")]
    df = spark.createDataFrame(rows, "match_id string, date date, home_team string, "
                                     "away_team string, result string")
    out = {r["match_id"]: r for r in elo_ratings(df).collect()}
    assert out["m3"]["home_elo"] == pytest.approx(1490.0)
    assert out["m4"]["home_elo"] == pytest.approx(1510.0)
    assert out["m1"]["_component"] == out["m3"]["_component"] != out["m2"]["_component"]


def test_holdout_cut_rule(spark):
    days = [dt.date(2022, 1, d) for d in (1, 1, 2, 3, 3, 3, 4, 5, 5, 6)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "match_id long, date date")
    out = with_split(df).collect()
    # Running counts 2, 3, 6, 7, 9, 10: the first exceeding 8 is 5 January.
    assert {r["cut_date"] for r in out} == {dt.date(2022, 1, 5)}
    assert all((r["split"] == "test") == (r["date"] >= dt.date(2022, 1, 5)) for r in out)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    values = np.round(rng.normal(size=5000), 3)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    n, qs = exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert n == 5000
    assert np.allclose(qs, np.quantile(values, [0.25, 0.5, 0.75]), atol=1e-12)


@pytest.mark.parametrize("ranges", [1, 3, 40])
def test_exact_quantiles_select_ranks_across_ranges(spark, ranges):
    # Heavy ties fill whole ranges of the counts; extreme quantiles lie in the first and last.
    rng = np.random.default_rng(5)
    values = np.concatenate([np.round(rng.exponential(size=20000), 2), np.full(9000, 0.5)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.999, 1.0]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        n, qs = exact_quantiles(df, "v", probs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert n == len(values)
    assert np.allclose(qs, np.quantile(values, probs), atol=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_summary_equals_numpy(spark, folder):
    rows = matches.build_rolling_features(spark, sf(folder)).select("xg_diff_5").collect()
    values = np.array([r[0] for r in rows if r[0] is not None])
    expected = (len(values), values.mean(), values.std(ddof=1), values.min(),
                *np.quantile(values, [0.25, 0.5, 0.75]), values.max())
    assert tuple(matches.feature_summary(spark, sf(folder)).first()) == pytest.approx(expected, abs=1e-9)


def test_no_values_have_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([(None,)], "v double"), "v", [0.5]) == (0, [None])


def test_temporal_cv_equals_separate_fits(spark):
    """Folds cut by a plain loop, each model fitted on its own."""
    found = {(r.fold, r.c): r for r in models.temporal_cv(spark, sf("sf0.01")).collect()}
    rows = models.split_features(models.ModelData(spark, sf("sf0.01"))).where(
        "split = 'train' and xg_diff_5 is not null and result in ('H', 'D', 'A')").cache()
    dates = sorted(r.date for r in rows.select("date").collect())
    cuts = [next(d for d in dates if sum(x <= d for x in dates) > k / 6 * len(dates)) for k in range(1, 6)]
    assert len(found) == 20
    for k, c in [(1, 0.01), (3, 1.0), (5, 10.0)]:
        train = rows.where(F.col("date") < F.lit(cuts[k - 1]))
        valid = rows.where(F.col("date") >= F.lit(cuts[k - 1]))
        if k < 5:
            valid = valid.where(F.col("date") < F.lit(cuts[k]))
        alone = score(fit_outcome_model(train, ["xg_diff_5"], c=c).predict(valid)).first()
        assert (found[k, c].n_train, found[k, c].n_valid) == (train.count(), alone.n)
        assert found[k, c].log_loss == pytest.approx(alone.log_loss, abs=1e-7)


def test_feature_summary_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    _, qs = exact_quantiles(df, "v", [0.25, 0.5, 0.75])
    assert qs == [1.75, 2.5, 4.75]
    assert math.isclose(sum(qs), 9.0)
