"""Lag-safe rolling form over per-team (or per-player) time series.

Every window here is partitioned by the entity (team or player) and ordered
by date, with the current row excluded from its own frame, so a value never
depends on its own match or anything later. Team form also leaves out other
rows of the same date.  A team plays a bounded number
of matches a year, which keeps each window partition small; Spark's window
buffer spills to disk if one ever is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_window(window: int) -> int:
    """Reject windows shorter than one row."""
    if int(window) < 1:
        raise ValueError(f"window must be at least 1, got {window}")
    return int(window)


def entity_window(by: list[str], order: list[str]) -> Window:
    """Rows of one entity ordered in time."""
    return Window.partitionBy(*by).orderBy(*order)


def lagged_mean(value: Column, by: list[str], order: list[str], window: int) -> Column:
    """Mean of ``value`` over the up to ``window`` previous rows (row excluded).

    Nulls are skipped; null when no earlier row carries a value.
    """
    w = entity_window(by, order).rowsBetween(-check_window(window), -1)
    return F.avg(value).over(w)


def lagged_count(value: Column, by: list[str], order: list[str], window: int) -> Column:
    """How many of the up to ``window`` previous rows carry a value."""
    w = entity_window(by, order).rowsBetween(-check_window(window), -1)
    return F.count(value).over(w)


def lagged_max(value: Column, by: list[str], order: list[str], window: int) -> Column:
    """Greatest ``value`` among the up to ``window`` previous rows."""
    w = entity_window(by, order).rowsBetween(-check_window(window), -1)
    return F.max(value).over(w)


def previous_value(value: Column, by: list[str], order: list[str]) -> Column:
    """The entity's previous row's value; null on its first row."""
    return F.lag(value).over(entity_window(by, order))


def xg_diff() -> Column:
    return F.col("xg_for") - F.col("xg_against")


def team_form(team_xg: DataFrame, window: int = 5, by: tuple[str, ...] = ("team",),
              name: str = "xg_diff_roll") -> DataFrame:
    """Add ``xg_diff`` and its lagged rolling mean ``name`` to team_xg rows.

    Also adds ``_src_n`` (earlier rows in the frame) and ``_src_last``
    (latest date among them), used to audit the feature for leakage.
    Only rows of earlier dates count: where a team has several rows on one
    date, all take the values of the first of them by game_id. That second
    window needs no further shuffle or sort.
    """
    keys, order = list(by), ["date", "game_id"]
    first = lambda column: F.first(column).over(entity_window([*keys, "date"], ["game_id"]))
    return (team_xg
            .withColumn("xg_diff", xg_diff())
            .withColumns({name: lagged_mean(F.col("xg_diff"), keys, order, window),
                          "_src_n": lagged_count(F.col("xg_diff"), keys, order, window),
                          "_src_last": lagged_max(F.col("date"), keys, order, window)})
            .withColumns({column: first(column) for column in (name, "_src_n", "_src_last")}))


def as_of_value(rows: DataFrame, probes: DataFrame, value: str, name: str,
                keys: tuple[str, ...] = ("_probe_id",)) -> DataFrame:
    """For each probe (team, date), ``value`` of the team's latest row dated
    strictly before the probe's date; null when there is none.

    ``rows`` has team, date, game_id and a non-null ``value``; ``probes`` has
    team, date and the ``keys`` columns naming each probe (they may be team
    and date themselves).  Probes are merged into the team's time series,
    sorted before same-day rows, and the last value is carried forward with
    ``last(..., ignorenulls)``: an as-of join in one window pass, with no
    range join and no pairs.  Returns (``keys``..., name).
    """
    tagged = [f"_key_{k}" for k in keys]
    data = rows.select("team", "date", "game_id", F.col(value).alias("_v"),
                       F.lit(1).alias("_kind"),
                       *[F.lit(None).cast(probes.schema[k].dataType).alias(t)
                         for k, t in zip(keys, tagged)])
    asks = probes.select("team", "date", F.lit(None).cast("long").alias("game_id"),
                         F.lit(None).cast(rows.schema[value].dataType).alias("_v"),
                         F.lit(0).alias("_kind"),
                         *[F.col(k).alias(t) for k, t in zip(keys, tagged)])
    w = entity_window(["team"], ["date", "_kind", "game_id"]).rowsBetween(
        Window.unboundedPreceding, -1)
    return (data.unionByName(asks)
            .withColumn(name, F.last("_v", ignorenulls=True).over(w))
            .where(F.col("_kind") == 0)
            .select(*[F.col(t).alias(k) for k, t in zip(keys, tagged)], name))


def as_of_form(team_xg: DataFrame, probes: DataFrame, window: int = 5,
               name: str = "form") -> DataFrame:
    """Form of each probe (team, date) from the team's rows strictly before it.

    The mean of each team_xg row and its ``window - 1`` predecessors is the
    form a probe sees when that row is the latest before its date.
    """
    w = check_window(window)
    rows = team_xg.withColumn("_incl", F.avg(xg_diff()).over(
        entity_window(["team"], ["date", "game_id"]).rowsBetween(-(w - 1), 0)))
    return as_of_value(rows, probes, "_incl", name)
