"""Post-hoc calibration of class probabilities, fitted on a held-out slice."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.operators.logistic import fit_binary

PROB_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}


def logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def platt(calib: DataFrame, target: DataFrame) -> DataFrame:
    """Sigmoid of logit(p_k) per class, fitted on ``calib``, then renormalised.

    ``calib`` rows carry p_home/p_draw/p_away and result; ``target`` rows the
    probabilities to calibrate.  Returns ``target`` with calibrated values.
    """
    out = target
    for cls, col in PROB_COLUMNS.items():
        rows = calib.select(logit(F.col(col)).alias("_z"),
                            (F.col("result") == cls).cast("double").alias("_y"))
        model = fit_binary(rows, "_z", "_y")
        a, b = float(model.intercept), float(model.coefficients[0])
        z = logit(F.col(col))
        out = out.withColumn(f"_q_{cls}", F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) + F.lit(b) * z))))
    return _normalise(out)


def isotonic(calib: DataFrame, target: DataFrame) -> DataFrame:
    """Non-decreasing least-squares fit of the outcome on p_k per class.

    MLlib pools equal p_k values, interpolates linearly between fitted
    points and clamps beyond them.  Returns ``target`` renormalised, or a
    third each when all three calibrated values are 0.
    """
    out = target
    for cls, col in PROB_COLUMNS.items():
        rows = VectorAssembler(inputCols=[col], outputCol="_f").transform(
            calib.select(col, (F.col("result") == cls).cast("double").alias("_y")))
        model = IsotonicRegression(featuresCol="_f", labelCol="_y", predictionCol="_pred",
                                   isotonic=True).fit(rows)
        scored = model.setFeaturesCol("_fx").setPredictionCol(f"_q_{cls}").transform(
            VectorAssembler(inputCols=[col], outputCol="_fx").transform(out))
        out = scored.drop("_fx")
    return _normalise(out)


def _normalise(df: DataFrame) -> DataFrame:
    total = F.col("_q_H") + F.col("_q_D") + F.col("_q_A")
    out = df
    for cls, col in PROB_COLUMNS.items():
        out = out.withColumn(col, F.when(total > 0, F.col(f"_q_{cls}") / total)
                             .otherwise(F.lit(1.0 / 3.0)))
    return out.drop("_q_H", "_q_D", "_q_A")
