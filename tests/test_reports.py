"""Forecast scores, calibration and match reports against hand-worked values and plain loops."""

import math
from collections import defaultdict

import pytest

from matchframe.operators.calibration import isotonic, platt
from matchframe.operators.metrics import score
from matchframe.plans import matches, models
from tests.helpers import assert_same_rows, sf

FORECAST = "p_home double, p_draw double, p_away double, result string"
PROBS = ("p_home", "p_draw", "p_away")


def plain_scores(rows):
    """n, log-loss, Brier score and accuracy of (probabilities, result) pairs."""
    loss = brier = right = 0.0
    for probs, result in rows:
        actual = "HDA".index(result)
        loss -= math.log(max(probs[actual], 1e-15))
        brier += sum((p - (k == actual)) ** 2 for k, p in enumerate(probs))
        right += max(range(3), key=lambda k: (probs[k], -k)) == actual
    return len(rows), loss / len(rows), brier / len(rows), right / len(rows)


def implied(row):
    """Probabilities and margin from decimal odds; None unless all three exceed 1."""
    odds = [row[c] for c in ("B365H", "B365D", "B365A")]
    if any(o is None or not o > 1 for o in odds):
        return None, None
    total = sum(1 / o for o in odds)
    return [1 / o / total for o in odds], total - 1


@pytest.fixture(scope="module")
def base():
    return sf("sf0.001")


@pytest.fixture(scope="module")
def results(spark, base):
    return [r.asDict() for r in matches.ingest_results(spark, base).collect()]


@pytest.fixture(scope="module")
def features(spark, base):
    return [r.asDict() for r in matches.build_rolling_features(spark, base).collect()]


@pytest.fixture(scope="module")
def split(spark, base):
    return {r["match_id"]: r["split"] for r in models.temporal_holdout(spark, base).collect()}


def test_scores_of_hand_worked_forecasts(spark):
    rows = [(0.5, 0.3, 0.2, "H"), (0.25, 0.25, 0.5, "D"), (0.0, 0.4, 0.6, "H"), (0.4, 0.4, 0.2, "H")]
    got = score(spark.createDataFrame(rows, FORECAST)).first()
    losses = [math.log(2), math.log(4), 15 * math.log(10), math.log(2.5)]
    assert got["n"] == 4
    assert got["log_loss"] == pytest.approx(sum(losses) / 4)
    assert got["brier"] == pytest.approx((0.38 + 0.875 + 1.52 + 0.56) / 4)
    assert got["accuracy"] == 0.5


def test_isotonic_pools_rates_that_fall(spark):
    # p_home rises from the second group to the third, but the home rate falls, so they are pooled.
    rows = [(0.2, 0.4, 0.4, r) for r in "DDAA"] + [(0.4, 0.3, 0.3, r) for r in "HHDA"]
    rows += [(0.6, 0.2, 0.2, r) for r in "HDDA"]
    calib = spark.createDataFrame(rows, FORECAST)
    raw = {r["raw"]: r for r in isotonic(calib, calib.withColumn("raw", calib.p_home)).collect()}
    # Home: 0, then 3 of 8 pooled. Draw, in two groups pooled likewise: 3 of 8, then 1/2.
    # Away: 1/4, 1/4 and 1/2, in order as they are.
    assert [raw[0.2][p] for p in PROBS] == pytest.approx([0, 0.5, 0.5])
    assert [raw[0.4][p] for p in PROBS] == pytest.approx([0.375, 0.375, 0.25])
    assert [raw[0.6][p] for p in PROBS] == pytest.approx([0.375, 0.375, 0.25])


def test_platt_reproduces_observed_rates_of_two_groups(spark):
    # A sigmoid through two points fits both rates exactly.
    rows = [(0.5, 0.3, 0.2, r) for r in "HHHDDDAAAA"] + [(0.2, 0.5, 0.3, r) for r in "HDDDDAAAAA"]
    calib = spark.createDataFrame(rows, FORECAST)
    got = {r["raw"]: [r[p] for p in PROBS]
           for r in platt(calib, calib.withColumn("raw", calib.p_home)).collect()}
    assert got[0.5] == pytest.approx([0.3, 0.3, 0.4], abs=1e-3)
    assert got[0.2] == pytest.approx([0.1, 0.4, 0.5], abs=1e-3)


def test_implied_probabilities(spark, base, features):
    want = {}
    for row in features:
        probs, margin = implied(row)
        want[row["match_id"]] = [*(probs or [None] * 3), margin]
    got = matches.implied_probabilities(spark, base).collect()
    assert len(got) == len(features)
    for row in got:
        assert [row[c] for c in (*PROBS, "overround")] == pytest.approx(want[row["match_id"]])


def test_bookmaker_and_home_reports(spark, base, results):
    groups = defaultdict(list)
    for row in results:
        groups[row["league"], row["season"]].append(row)
    margins, scores, shares = [], [], []
    for key, rows in groups.items():
        over = [m for m in (implied(r)[1] for r in rows) if m is not None]
        margins.append((*key, len(rows), len(over), *((sum(over) / len(over), min(over), max(over)) if over else (None,) * 3)))
        decided = [r for r in rows if r["result"] in ("H", "D", "A")]
        if decided:
            shares.append((*key, len(decided), *(sum(r["result"] == c for r in decided) / len(decided) for c in "HDA")))
        priced = [(implied(r)[0], r["result"]) for r in decided if implied(r)[0]]
        if priced:
            scores.append((*key, *plain_scores(priced)))
    for job, rows in ((matches.bookmaker_margins, margins), (matches.bookmaker_scores, scores),
                      (matches.home_advantage, shares)):
        got = job(spark, base)
        assert_same_rows(got, spark.createDataFrame(rows, got.schema), got.columns)


def test_feature_views(spark, base, features):
    known = [r for r in features if r["xg_diff_5"] is not None]
    coverage = matches.feature_coverage(spark, base).first()
    assert tuple(coverage) == (len(features), len(known)) and known
    key = lambda r: (r["date"], r["match_id"])
    ids = lambda df: [r["match_id"] for r in df.collect()]
    assert sorted(ids(matches.complete_features(spark, base))) == sorted(r["match_id"] for r in known)
    assert ids(matches.first_matches(spark, base)) == [r["match_id"] for r in sorted(features, key=key)[:10]]
    assert ids(matches.latest_matches(spark, base)) == [r["match_id"] for r in sorted(known, key=key)[-20:]]


def test_holdout_report_compares_both_forecasts_on_the_same_rows(spark, base, features):
    odds = {r["match_id"]: implied(r)[0] for r in features}
    model_rows, book_rows = [], []
    for row in models.logistic_outcome_model(spark, base).collect():
        if row["result"] in ("H", "D", "A") and odds[row["match_id"]]:
            model_rows.append(([row[p] for p in PROBS], row["result"]))
            book_rows.append((odds[row["match_id"]], row["result"]))
    want = {"logistic": plain_scores(model_rows), "bookmaker": plain_scores(book_rows)}
    got = {r["model"]: r for r in models.holdout_evaluation_report(spark, base).collect()}
    assert set(got) == set(want)
    for name, row in got.items():
        assert [row[c] for c in ("n", "log_loss", "brier", "accuracy")] == pytest.approx(want[name], rel=1e-6)
        assert row["bookmaker_better"] == (want["bookmaker"][1] < want["logistic"][1])


def test_class_weights_and_reliability(spark, base, features, split):
    train = [r["result"] for r in features if split[r["match_id"]] == "train" and r["result"] in ("H", "D", "A")]
    want = {c: (train.count(c), len(train) / (3 * train.count(c))) for c in set(train)}
    got = {r["class"]: (r["n_k"], r["weight"]) for r in models.class_weights(spark, base).collect()}
    assert set(got) == set(want)
    for name in want:
        assert got[name] == pytest.approx(want[name])

    bins = defaultdict(list)
    for row in features:
        probs = implied(row)[0]
        if split[row["match_id"]] == "test" and row["result"] in ("H", "D", "A") and probs:
            for name, p in zip("HDA", probs):
                bins[name, min(int(p * 10), 9)].append((p, row["result"] == name))
    rows = [(*key, len(x), sum(p for p, _ in x) / len(x), sum(hit for _, hit in x) / len(x)) for key, x in bins.items()]
    got = models.reliability_table(spark, base)
    assert_same_rows(got, spark.createDataFrame(rows, got.schema), got.columns)
