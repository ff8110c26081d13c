"""Reading the landed source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.session import table_path

SOURCE_TABLES = ("result_files", "xg_schedule", "team_aliases", "league_codes",
                 "player_match", "shots")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str,
                names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several tables at once, keyed by name."""
    return {name: read_table(spark, base, name) for name in names}
