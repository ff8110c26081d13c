"""Shared inputs of the jobs, read from a folder of landed tables.

``MatchData`` reads each source table once and derives the common
intermediate tables lazily; jobs pick what they need and Spark plans the
rest.  Passing ``leagues``/``seasons`` restricts every source to those
partitions before anything else runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.features import Features, rolling_features
from matchframe.operators.reconcile import Reconciled, reconcile
from matchframe.operators.teams import team_xg
from matchframe.sources.players import ValidatedRows, validate_appearances
from matchframe.sources.results import ParsedResults, ingest_results
from matchframe.sources.schedule import current_schedule
from matchframe.sources.shots import validate_shots
from matchframe.sources.tables import read_table


class MatchData:
    """Source tables and derived tables for one folder of landed data."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def result_files(self) -> DataFrame:
        return self.table("result_files")

    @cached_property
    def league_codes(self) -> DataFrame:
        return self.table("league_codes")

    @cached_property
    def aliases(self) -> DataFrame:
        return self.table("team_aliases")

    @cached_property
    def xg_schedule(self) -> DataFrame:
        return self.table("xg_schedule")

    @cached_property
    def player_match(self) -> DataFrame:
        return self.table("player_match")

    @cached_property
    def shots(self) -> DataFrame:
        return self.table("shots")

    @cached_property
    def parsed_results(self) -> ParsedResults:
        return ingest_results(self.result_files, self.league_codes)

    @property
    def results(self) -> DataFrame:
        return self.parsed_results.results

    @cached_property
    def schedule(self) -> DataFrame:
        return current_schedule(self.xg_schedule)

    @cached_property
    def team_xg(self) -> DataFrame:
        return team_xg(self.schedule)

    @cached_property
    def reconciled(self) -> Reconciled:
        """Results joined to team xG, without any form."""
        return reconcile(self.results, self.aliases, self.team_xg)

    def rolling(self, windows: tuple[int, ...] = (5,)) -> Features:
        return rolling_features(self.results, self.aliases, self.team_xg, windows)

    @cached_property
    def features(self) -> DataFrame:
        """Reconciled matches with ``xg_diff_5``."""
        return self.rolling((5,)).features

    @property
    def matches(self) -> DataFrame:
        return self.reconciled.matches

    @cached_property
    def validated_appearances(self) -> ValidatedRows:
        return validate_appearances(self.player_match)

    @property
    def appearances(self) -> DataFrame:
        return self.validated_appearances.rows

    def appearances_by(self, key: str) -> DataFrame:
        """Appearances for work per ``player_id`` or per ``match_ref``: all rows of one share a task."""
        return validate_appearances(self.player_match, key).rows

    @cached_property
    def validated_shots(self) -> ValidatedRows:
        return validate_shots(self.shots)

    @property
    def valid_shots(self) -> DataFrame:
        return self.validated_shots.rows


def season_code(season: str) -> str:
    """``2022-2023`` -> ``2223``."""
    return f"{season[2:4]}{season[7:9]}"


class SelectedMatchData(MatchData):
    """MatchData restricted to chosen leagues, chosen seasons or both.

    Result files are chosen by path (league code and season code) before any
    content is read; schedule rows by their league and season columns, which
    Parquet filters skip at the scan.  Unknown league names are an error. A
    list that is None leaves its side unrestricted.
    """

    def __init__(self, spark: SparkSession, base: str, leagues: list[str] | None, seasons: list[str] | None):
        super().__init__(spark, base)
        self.leagues = None if leagues is None else list(leagues)
        self.seasons = None if seasons is None else list(seasons)
        known = {r["league"] for r in self.league_codes.select("league").collect()} if self.leagues else set()
        missing = sorted(set(self.leagues or []) - known)
        if missing:
            raise ValueError(f"unknown league(s): {missing}")

    @cached_property
    def league_codes(self) -> DataFrame:
        codes = self.table("league_codes")
        return codes if self.leagues is None else codes.where(F.col("league").isin(*self.leagues))

    @cached_property
    def result_files(self) -> DataFrame:
        files, folders = self.table("result_files"), F.split("path", "/")
        if self.leagues is not None:
            names = [f"{r['code']}.csv" for r in self.league_codes.select("code").collect()]
            files = files.where(F.get(folders, F.lit(3)).isin(*names))
        if self.seasons is not None:
            files = files.where(F.get(folders, F.lit(2)).isin(*map(season_code, self.seasons)))
        return files

    @cached_property
    def xg_schedule(self) -> DataFrame:
        rows = self.table("xg_schedule")
        for column, chosen in (("league", self.leagues), ("season", self.seasons)):
            rows = rows if chosen is None else rows.where(F.col(column).isin(*chosen))
        return rows
