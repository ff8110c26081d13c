"""How far each season's values of a feature lie from those of all earlier seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.session import materialize


def season_drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """``feature, season, rows, known, known_before, mean, distance`` per feature and season.

    ``distance`` is the greatest difference between the shares of values up to any
    point, in the season and in all earlier ones (the two-sample Kolmogorov-Smirnov
    statistic); null without values on either side. Rows without a season are left out.

    Values are counted per season and dealt to tasks by range. Running counts
    are taken within each range and begin with the counts of all ranges below,
    so no task needs a whole feature. The driver sees the seasons' names only.
    """
    rows = rows.where(F.col("season").isNotNull())
    seasons = [r.season for r in rows.select("season").distinct().orderBy("season").collect()]
    if not seasons:
        return rows.sparkSession.createDataFrame(
            [], "feature string, season string, rows long, known long, known_before long, mean double, distance double")
    values = rows.select("season", F.inline(F.array(
        *[F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("value"))
          for f in features])))
    size = len(seasons)
    own, before, total = ([f"{kind}{k}" for k in range(size)] for kind in ("own", "before", "total"))
    counts = (values.where(F.col("value").isNotNull()).groupBy("feature", "value")
              .agg(*[F.count(F.when(F.col("season") == s, 1)).alias(c) for s, c in zip(seasons, own)])
              .repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()))
    counts = materialize(counts)

    below = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("feature", "range").agg(*[F.sum(c).alias(c) for c in own])
    ranges = ranges.select("feature", "range",
                           *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(b) for c, b in zip(own, before)],
                           *[F.sum(c).over(Window.partitionBy("feature")).alias(t) for c, t in zip(own, total)])
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.join(F.broadcast(ranges), ["feature", "range"]).select(
        "feature", *total, *[(F.sum(c).over(up_to) + F.col(b)).alias(c) for c, b in zip(own, before)])

    def earlier(columns: list[str], k: int) -> Column:
        return sum((F.col(c) for c in columns[:k]), F.lit(0))

    gaps = [F.abs(F.try_divide(F.col(own[k]), F.col(total[k])) - F.try_divide(earlier(own, k), earlier(total, k)))
            for k in range(size)]
    distances = reached.groupBy("feature").agg(*[F.max(gap).alias(own[k]) for k, gap in enumerate(gaps)]).select(
        "feature", F.inline(F.array(*[F.struct(F.lit(s).alias("season"), F.col(c).alias("distance"))
                                      for s, c in zip(seasons, own)])))
    known_before = F.sum("known").over(Window.partitionBy("feature").orderBy("season")
                                       .rowsBetween(Window.unboundedPreceding, -1))
    return (values.groupBy("feature", "season")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("known"), F.avg("value").alias("mean"))
            .withColumn("known_before", F.coalesce(known_before, F.lit(0)))
            .join(distances, ["feature", "season"], "left")
            .select("feature", "season", "rows", "known", "known_before", "mean", "distance"))
