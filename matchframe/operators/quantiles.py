"""Distributed quantiles: approximate within a rank bound, and exact by rank selection.

The exact version counts equal values first, deals the distinct values out by
range and finds the range, and the place in it, that holds each wanted rank.
It takes the same path at every size: the driver sees one row per range and the
selected values, never a list of values, and a value that fills much of the
column is one row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.session import materialize

# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     by: list[str] | None = None,
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact count ``n`` and approximate quantiles (values taken from the data)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(*(by or []))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(column, probs, accuracy).alias("_q")))


def value_counts(df: DataFrame, column: str, times: str | None = None) -> DataFrame:
    """``v, n, part``: the distinct values of a column (nulls skipped), their counts and their range.

    A row counts once, or as often as its column ``times`` says. Every value of a
    range is smaller than all values of the next. The table is written to the
    checkpoint folder, so that later passes see the same ranges.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(
        (F.sum(times) if times else F.count("*")).cast("long").alias("n"))
    return materialize(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()))


def quantiles_of_counts(counts: DataFrame, probs: list[float]) -> tuple[int, list]:
    """Linearly interpolated quantiles from ``value_counts``; see ``exact_quantiles``."""
    ranges = counts.groupBy("part").agg(F.sum("n").alias("n"), F.min("v").alias("low")).orderBy("low").collect()
    total = sum(r.n for r in ranges)
    if not total:
        return 0, [None] * len(probs)
    ranks = sorted({r for q in probs for r in (math.floor(q * (total - 1)), math.ceil(q * (total - 1)))})
    wanted, below = [], 0
    for r in ranges:
        wanted += [(rank, r.part, rank - below) for rank in ranks if below <= rank < below + r.n]
        below += r.n
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    places = F.array(*[F.struct(F.lit(rank).alias("rank"), F.lit(part).alias("in_part"), F.lit(place).alias("place"))
                       for rank, part, place in wanted])
    found = (counts.where(F.col("part").isin([part for _, part, _ in wanted])).withColumn("upto", upto)
             .select("v", "n", "part", "upto", F.inline(places))
             .where("part = in_part and place < upto and place >= upto - n").select("rank", "v"))
    value = {r.rank: r.v for r in found.collect()}
    out = []
    for q in probs:
        position = q * (total - 1)
        low, high = value[math.floor(position)], value[math.ceil(position)]
        out.append(low + (high - low) * (position - math.floor(position)))
    return total, out


def exact_quantiles(df: DataFrame, column: str, probs: list[float], times: str | None = None) -> tuple[int, list]:
    """Linearly interpolated quantiles of a column (nulls skipped).

    Returns ``(n, [value per prob])``; values are None when n is 0. A row counts
    once, or as often as its column ``times`` says.
    Quantile q lies at position q*(n-1) of the ascending values.
    """
    return quantiles_of_counts(value_counts(df, column, times), probs)
