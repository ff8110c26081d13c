"""Landing and refreshing results partitions, and per-partition runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.plans.data import MatchData, SelectedMatchData
from matchframe.session import LEAGUE_SEASON, rebalanced, scratch_path
from matchframe.sources import landing


def land_result_partitions(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Land result files into a partitioned store, each partition written once.

    ``store`` defaults to a fresh folder under the shared checkpoint root.
    Rerunning on the same store, or after a stop, lands nothing twice.
    """
    data = MatchData(spark, base)
    store = store or scratch_path(spark, "results-store")
    return landing.land_partitions(spark, data.result_files, data.league_codes, store)


def refresh_result_partitions(spark: SparkSession, base: str,
                              store: str | None = None) -> DataFrame:
    """Refresh landed partitions to each league and season's newest fetch.

    Without a ``store`` a fresh one is landed first, then refreshed.
    """
    data = MatchData(spark, base)
    if store is None:
        store = scratch_path(spark, "results-store")
        landing.land_partitions(spark, data.result_files, data.league_codes, store)
    return landing.refresh_partitions(spark, data.result_files, data.league_codes, store)


def league_season_run(spark: SparkSession, base: str, leagues: list[str] | None = None,
                      seasons: list[str] | None = None, out: str | None = None) -> DataFrame:
    """The chain from landed files to rolling features for chosen partitions only.

    Only the chosen files are read, the schedule is cut to the chosen leagues
    and seasons at the scan, and form runs over those seasons alone.  An
    unknown league name raises ValueError.  Without a list all leagues, or all
    seasons, run.  With ``out`` the features are
    written there, replacing only the chosen partitions.
    """
    feats = SelectedMatchData(spark, base, leagues, seasons).features
    if out:
        (rebalanced(feats, LEAGUE_SEASON).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("league", "season").parquet(out))
    return feats
