"""A league- and season-partitioned store of landed results.

Layout under ``store``::

    data/league=<league>/season=<season>/part-*.parquet   results rows + fetched_at
    manifest/part-*.parquet                               one row per landed fetch

Writes use dynamic partition overwrite, so a job replaces exactly the
partitions present in its output.  A stop while it replaces them can leave some
replaced and some not; the manifest is written last, so the next run writes
them all again from the landed files.  A partition counts as present when either its data or its
manifest row exists, so a run stopped between the two writes, or rerun from
the start, never lands a partition twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.session import materialize, rebalanced
from matchframe.sources.results import RESULTS_DDL, parse_fetches, with_file_keys

STORE_DDL = RESULTS_DDL + ", fetched_at timestamp"
STORE_COLUMNS = ("league", "season", "date", "home_team", "away_team", "result", "B365H",
                 "B365D", "B365A", "fetched_at")
MANIFEST_DDL = "league string, season string, path string, fetched_at timestamp"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_store(spark: SparkSession, store: str, league_codes: DataFrame | None = None) -> DataFrame:
    """The store's rows (empty when nothing has been landed).

    Rows older than their partition's last landed fetch are left out: that
    fetch had no data lines to replace them. With ``league_codes`` only fetches
    of files that still belong to their partition's league count as landed.
    """
    path = f"{store}/data"
    if not _exists(spark, path):
        return spark.createDataFrame([], STORE_DDL)
    rows = spark.read.schema(STORE_DDL).option("basePath", path).parquet(path).select(*STORE_COLUMNS)
    manifest = read_manifest(spark, store)
    if league_codes is not None:
        manifest = with_file_keys(manifest.select("path", "fetched_at"), league_codes)
    landed = (manifest.groupBy("league", "season")
              .agg(F.max("fetched_at").alias("landed_at")))
    return (rows.join(landed, ["league", "season"], "left")
            .where(F.col("fetched_at") >= F.coalesce("landed_at", "fetched_at"))
            .select(*STORE_COLUMNS))


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/manifest"
    if not _exists(spark, path):
        return spark.createDataFrame([], MANIFEST_DDL)
    return spark.read.schema(MANIFEST_DDL).parquet(path)


def stored_fetches(spark: SparkSession, store: str) -> DataFrame:
    """(league, season, stored_at) of every partition the store holds.

    Materialised in the checkpoint folder, so a job that then overwrites
    store partitions never reads the paths it replaces.
    """
    data = (read_store(spark, store).groupBy("league", "season")
            .agg(F.max("fetched_at").alias("fetched_at")))
    manifest = (read_manifest(spark, store).groupBy("league", "season")
                .agg(F.max("fetched_at").alias("fetched_at")))
    return materialize(data.unionByName(manifest).groupBy("league", "season")
                       .agg(F.max("fetched_at").alias("stored_at")))


def _write(spark: SparkSession, store: str, fetches: DataFrame, league_codes: DataFrame) -> None:
    """Parse ``fetches`` (one per path) and replace exactly their partitions."""
    fetches = fetches.cache()
    parsed = parse_fetches(fetches, league_codes, extra=("fetched_at",))
    # Rejected lines first: once its data is there, a partition counts as landed.
    (parsed.quarantine.withColumn("landed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{store}/quarantine"))
    (rebalanced(parsed.results.select(*STORE_COLUMNS), ["league", "season"])
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("league", "season")
     .parquet(f"{store}/data"))
    manifest = (with_file_keys(fetches, league_codes).where(F.col("league").isNotNull())
                .select("league", "season", "path", "fetched_at"))
    manifest.write.mode("append").parquet(f"{store}/manifest")
    fetches.unpersist()


def replace_leagues(spark: SparkSession, result_files: DataFrame, league_codes: DataFrame,
                    store: str, leagues: DataFrame) -> DataFrame:
    """Land the given leagues anew, whatever the store holds of them.

    Used when files have come to belong to another league. Returns the (league,
    season) partitions that were emptied or written.
    """
    held = stored_fetches(spark, store).join(leagues, "league", "left_semi").select("league", "season")
    newest = (result_files.groupBy("path")
              .agg(F.max("fetched_at").alias("fetched_at"), F.max_by("content", "fetched_at").alias("content")))
    todo = materialize(with_file_keys(newest, league_codes).join(leagues, "league", "left_semi"))
    # A row without a fetch takes the place of each partition's rows and is never read.
    blank = spark.createDataFrame([], STORE_DDL).unionByName(held, allowMissingColumns=True)
    (rebalanced(blank.select(*STORE_COLUMNS), ["league", "season"]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("league", "season").parquet(f"{store}/data"))
    _write(spark, store, todo.select("path", "fetched_at", "content"), league_codes)
    return held.union(todo.select("league", "season")).distinct()


def land_partitions(spark: SparkSession, result_files: DataFrame, league_codes: DataFrame,
                    store: str) -> DataFrame:
    """Land each absent (league, season) partition from its earliest fetch.

    Fetches applied in time order to a store where a present partition is
    never rewritten amount to: per path, its earliest fetch, for the paths
    whose partition is absent.  Returns the store's rows.
    """
    earliest = (result_files.groupBy("path")
                .agg(F.min("fetched_at").alias("fetched_at"),
                     F.min_by("content", "fetched_at").alias("content")))
    keyed = with_file_keys(earliest, league_codes).where(F.col("league").isNotNull())
    present = stored_fetches(spark, store)
    todo = (keyed.join(present, ["league", "season"], "left_anti")
            .select("path", "fetched_at", "content"))
    if todo.limit(1).count():
        _write(spark, store, todo, league_codes)
    return read_store(spark, store)


def refresh_partitions(spark: SparkSession, result_files: DataFrame, league_codes: DataFrame,
                       store: str) -> DataFrame:
    """Replace every partition whose newest fetch is later than the stored one.

    Other partitions are untouched; a second run finds nothing newer and
    writes nothing.  Returns the store's rows.
    """
    newest = (result_files.groupBy("path")
              .agg(F.max("fetched_at").alias("fetched_at"),
                   F.max_by("content", "fetched_at").alias("content")))
    keyed = with_file_keys(newest, league_codes).where(F.col("league").isNotNull())
    present = stored_fetches(spark, store)
    todo = (keyed.join(present, ["league", "season"], "left")
            .where(F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at")))
            .select("path", "fetched_at", "content"))
    if todo.limit(1).count():
        _write(spark, store, todo, league_codes)
    return read_store(spark, store)
