"""Bootstrap intervals by random row weights: no row is ever drawn or moved."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REDRAWS = 1000
# Chances of being drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_DRAWN_AT_MOST = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def times_drawn(*key: Column) -> Column:
    """How often a row is drawn, a fixed random number for each key."""
    chance = F.pmod(F.xxhash64(*key), F.lit(1 << 52)) / float(1 << 52)
    return sum((F.when(chance >= limit, 1).otherwise(0) for limit in _DRAWN_AT_MOST), F.lit(0))


def mean_intervals(rows: DataFrame, key: str, values: list[str], redraws: int = REDRAWS,
                   levels: tuple[float, float] = (0.025, 0.975)) -> DataFrame:
    """``name, n, mean, low, high`` for each value column (none null).

    ``low`` and ``high`` are quantiles of the mean over random redraws of the
    rows with replacement; all columns share a redraw's rows. The draws follow
    from ``key``, the place among rows of the same key and the redraw's number,
    so reruns agree. Each task sums its rows' redraws before anything is shuffled.
    """
    numbered = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(key).orderBy(*values)))
    drawn = (numbered.withColumn("_redraw", F.explode(F.sequence(F.lit(1), F.lit(redraws))))
             .withColumn("_times", times_drawn(F.col(key), F.col("_copy"), F.col("_redraw"))))
    means = drawn.groupBy("_redraw").agg(
        *[F.try_divide(F.sum(F.col(v) * F.col("_times")), F.sum("_times")).alias(v) for v in values])
    bounds = means.agg(*[F.percentile(v, F.array(*map(F.lit, levels))).alias(f"{v}_bounds") for v in values])
    whole = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(v).alias(v) for v in values])
    return whole.crossJoin(bounds).select("n", F.inline(F.array(*[
        F.struct(F.lit(v).alias("name"), F.col(v).alias("mean"), F.col(f"{v}_bounds")[0].alias("low"),
                 F.col(f"{v}_bounds")[1].alias("high")) for v in values]))).select("name", "n", "mean", "low", "high")
