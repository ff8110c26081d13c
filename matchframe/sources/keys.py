"""One row per key of wide, growing logs."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are counted in this many groups; a group of more rows than CROWDED has a key that repeats very often.
KEY_GROUPS = 1 << 16
CROWDED = 1_000_000
# So many rows one task sorts in memory.
TASK_ROWS = 500_000


def _dealt(df: DataFrame, columns: list[str], rows: int, task_rows: int) -> DataFrame:
    """``df`` with equal ``columns`` in one task, in more tasks than the session's if those would hold too many rows."""
    tasks = math.ceil(rows / task_rows)
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*columns)
    return df.repartition(tasks, *columns)


def reduced_by_key(df: DataFrame, keys: list[str], reduce: Callable[[DataFrame], DataFrame],
                   crowded: int = CROWDED, together: list[str] | None = None,
                   task_rows: int = TASK_ROWS) -> DataFrame:
    """``reduce(df)``, which leaves one row per key, with rows shuffled before they are sorted.

    Grouping rows with text columns sorts them. Where most keys come once, sorting
    each input split first only costs memory, so rows go to their key's task as
    they are; the number of tasks follows the number of rows. Keys that would crowd
    one task are reduced within the splits first. Rows that agree in ``together``,
    some of the keys, share a task, so what groups them by these needs no further shuffle.
    """
    together = together or keys
    group = F.pmod(F.xxhash64(*together), F.lit(KEY_GROUPS))
    total, often = df.groupBy(group.alias("group")).count().agg(
        F.sum("count"), F.collect_list(F.when(F.col("count") > crowded, F.col("group")))).first()
    if not often:
        return reduce(_dealt(df, together, total or 0, task_rows))
    return reduce(_dealt(df.where(~group.isin(often)), together, total, task_rows)).unionByName(
        reduce(df.where(group.isin(often))))


def latest_row(df: DataFrame, keys: list[str], order_col: str, columns: tuple[str, ...],
               together: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``; rows tied on it must be identical.

    Each column is taken by itself, so columns that nobody reads are never shuffled.
    """
    return reduced_by_key(df, keys, lambda rows: rows.groupBy(*keys).agg(
        *[F.max_by(c, order_col).alias(c) for c in columns if c not in keys]).select(*columns), together=together)


def any_row(df: DataFrame, keys: list[str], together: list[str] | None = None) -> DataFrame:
    """One row per key, where rows that share it are identical."""
    return reduced_by_key(df, keys, lambda rows: rows.dropDuplicates(keys), together=together)
