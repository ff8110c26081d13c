"""Many penalised outcome models on nested training periods, fitted together.

All folds and penalties take their Newton steps at the same time: one pass over
the rows sums, for every model, the loss, its gradient and its second
derivatives; the small systems are solved on the driver. The number of passes
is that of Newton steps, whatever the number of models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.columns import CLASSES, PROB_FLOOR

MAX_STEPS = 100
TOLERANCE = 1e-10

Models = dict[tuple[int, float], np.ndarray]


def period_of(date: Column, cuts: list) -> Column:
    """How many of the cut dates a date has reached; fold k trains on the periods before k."""
    return sum((F.when(date >= F.lit(cut), 1).otherwise(0) for cut in cuts if cut is not None), F.lit(0))


def _probabilities(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    scores = x @ weights.T
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _derivatives(models: Models, features: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per task and model: loss, gradient and second derivatives over its training rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {key: 0.0 for key in models}
        for batch in batches:
            x = np.column_stack((np.ones(len(batch)), batch[features].to_numpy(float)))
            actual = np.eye(len(CLASSES))[batch["class"].to_numpy(int)]
            period = batch["period"].to_numpy()
            for key, weights in models.items():
                own = period < key[0]
                p = _probabilities(x[own], weights)
                loss = -np.log(np.maximum((p * actual[own]).sum(axis=1), 1e-300)).sum()
                gradient = (p - actual[own]).T @ x[own]
                # Second derivatives: p_i (1[i = j] - p_j) x x', summed over the rows.
                spread = p[:, :, None] * (np.eye(len(CLASSES)) - p[:, None, :])
                second = np.einsum("nij,na,nb->iajb", spread, x[own], x[own], optimize=True)
                sums[key] = sums[key] + np.concatenate(([loss], gradient.ravel(), second.ravel()))
        yield pd.DataFrame({"model": [k for k, s in enumerate(sums.values()) if np.ndim(s)],
                            "sums": [s.tolist() for s in sums.values() if np.ndim(s)]})

    return run


def _totals(rows: DataFrame, models: Models, features: list[str]) -> dict[tuple[int, float], np.ndarray]:
    parts = rows.mapInPandas(_derivatives(models, features), "model int, sums array<double>")
    sums = (parts.select("model", F.posexplode("sums").alias("place", "value"))
            .groupBy("model", "place").agg(F.sum("value").alias("value")).collect())
    size = len(CLASSES) * (len(features) + 1)
    found = np.zeros((len(models), 1 + size + size * size))
    for row in sums:
        found[row.model, row.place] = row.value
    return dict(zip(models, found))


def fit_nested(rows: DataFrame, features: list[str], folds: list[int], penalties: tuple[float, ...]) -> Models:
    """Weights (class, intercept and slopes) per fold and inverse penalty C.

    ``rows`` has period (fold k trains on periods before k), class (place in
    ``CLASSES``) and the features, none null. Each model minimises its summed
    log-loss plus half the squared slopes over C; intercepts are free.
    """
    size = len(features) + 1
    slopes = np.tile(np.append(0.0, np.ones(len(features))), len(CLASSES))
    models = {(k, c): np.zeros((len(CLASSES), size)) for k in folds for c in penalties}
    before: dict[tuple[int, float], tuple[float, np.ndarray]] = {}
    done: Models = {}
    for _ in range(MAX_STEPS):
        for key, sums in _totals(rows, models, features).items():
            weights = models[key].ravel()
            loss = sums[0] + (slopes * weights**2).sum() / (2 * key[1])
            if key in before and loss > before[key][0] + 1e-9 * abs(loss):
                # The step went too far: go back half of it.
                models[key] = ((weights + before[key][1]) / 2).reshape(-1, size)
                continue
            before[key] = (loss, weights)
            gradient = sums[1 : 1 + weights.size] + slopes * weights / key[1]
            second = sums[1 + weights.size :].reshape(weights.size, -1) + np.diag(slopes / key[1])
            # Equal shifts of all intercepts change nothing, so the shortest solution is taken.
            step = np.linalg.lstsq(second, gradient, rcond=1e-12)[0]
            models[key] = (weights - step).reshape(-1, size)
            if np.abs(step).max() < TOLERANCE:
                done[key] = models[key]
        models = {key: w for key, w in models.items() if key not in done}
        if not models:
            break
    return done | models


def own_period_chances(rows: DataFrame, features: list[str], models: Models) -> DataFrame:
    """Rows of every model's own period with its ``fold``, ``c`` and ``chances``, an array in the order of ``CLASSES``."""
    names = [f"w{i}_{j}" for i in range(len(CLASSES)) for j in range(len(features) + 1)]
    table = rows.sparkSession.createDataFrame(
        [(k, float(c), *map(float, w.ravel())) for (k, c), w in models.items()],
        "fold int, c double, " + ", ".join(f"{n} double" for n in names))
    scored = rows.join(F.broadcast(table), F.col("period") == F.col("fold"))
    scores = [sum((F.col(f"w{i}_{j + 1}") * F.col(f) for j, f in enumerate(features)), F.col(f"w{i}_0"))
              for i in range(len(CLASSES))]
    parts = [F.exp(s - F.greatest(*scores)) for s in scores]
    return scored.withColumn("chances", F.array(*[p / sum(parts[1:], parts[0]) for p in parts])).drop(*names)


def log_losses(rows: DataFrame, features: list[str], models: Models) -> DataFrame:
    """``fold, c, log_loss`` of every model over the rows of its own period, in one pass."""
    actual = F.element_at("chances", F.col("class") + 1)
    return (own_period_chances(rows, features, models).groupBy("fold", "c")
            .agg(F.avg(-F.log(F.greatest(actual, F.lit(PROB_FLOOR)))).alias("log_loss")))
