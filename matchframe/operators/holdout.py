"""Time-ordered splits: cut dates by running row counts, never at random.

Rows are counted per date first, so the running sum runs over distinct
dates only (a few hundred a year, bounded by the calendar rather than the
data volume) and the resulting cut dates are a tiny table joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cut_dates(df: DataFrame, fractions: list[float], date_col: str = "date") -> DataFrame:
    """One row with ``cut_<i>`` per fraction: the first date whose running
    count (rows on or before it) exceeds that fraction of all rows."""
    per_date = df.groupBy(F.col(date_col).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    running = per_date.select(
        "_d", F.sum("_n").over(Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, 0))
        .alias("_run"), F.sum("_n").over(Window.partitionBy()).alias("_total"))
    return running.agg(*[F.min(F.when(F.col("_run") > F.col("_total") * f, F.col("_d")))
                         .alias(f"cut_{i}") for i, f in enumerate(fractions)])


def with_split(df: DataFrame, fraction: float = 0.8, date_col: str = "date",
               split_col: str = "split", cut_col: str = "cut_date") -> DataFrame:
    """Add ``split`` (train/test) and ``cut_date``: the last (1 - fraction)
    of rows by date is test, and a date is never split."""
    cut = cut_dates(df, [fraction], date_col).select(F.col("cut_0").alias(cut_col))
    return (df.crossJoin(F.broadcast(cut))
            .withColumn(split_col, F.when(F.col(date_col) >= F.col(cut_col), "test")
                        .otherwise("train")))


def is_train(split_col: str = "split") -> Column:
    return F.col(split_col) == "train"


def is_test(split_col: str = "split") -> Column:
    return F.col(split_col) == "test"
