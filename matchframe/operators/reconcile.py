"""Reconciling results with team xG through canonical team names.

Results use the bookmaker file's short names; the xG source uses canonical
names.  ``team_aliases`` maps one to the other exactly (case, spaces and
accents count).  The dimension is one row per club; adaptive execution
broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.columns import match_id
from matchframe.operators.checks import fail_if_any

MATCH_COLUMNS = ("match_id", "league", "season", "date", "home_team", "away_team", "result",
                 "B365H", "B365D", "B365A", "home_xg", "away_xg")

# Tolerance for the home/away xG pairing cross-check.
PAIRING_TOLERANCE = 1e-9


def canonical_names(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``home_canon`` and ``away_canon`` (null when the alias is unknown)."""
    home = aliases.select(F.col("alias").alias("_h_alias"), F.col("team").alias("home_canon"))
    away = aliases.select(F.col("alias").alias("_a_alias"), F.col("team").alias("away_canon"))
    return (results
            .join(home, results["home_team"] == home["_h_alias"], "left")
            .join(away, F.col("away_team") == away["_a_alias"], "left")
            .drop("_h_alias", "_a_alias"))


def unmapped_names(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct raw team names with no alias row, sorted."""
    names = (results.select(F.explode(F.array("home_team", "away_team")).alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    return (names.join(aliases, names["name"] == aliases["alias"], "left_anti")
            .orderBy("name"))


def attach_sides(mapped: DataFrame, team_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join a team's row on the match date for each side.

    ``columns`` of ``team_rows`` come back prefixed ``home_``/``away_``
    (``home_xg_for`` ...).  A repeated (date, team) multiplies the match.
    """
    def side(prefix: str) -> DataFrame:
        return team_rows.select(F.col("date").alias(f"_{prefix}_date"),
                                F.col("team").alias(f"_{prefix}_team"),
                                *[F.col(c).alias(f"{prefix}_{c}") for c in columns])

    home, away = side("home"), side("away")
    out = mapped.join(home, (mapped["date"] == home["_home_date"])
                      & (mapped["home_canon"] == home["_home_team"]), "left")
    out = out.join(away, (out["date"] == away["_away_date"])
                   & (out["away_canon"] == away["_away_team"]), "left")
    return out.drop("_home_date", "_home_team", "_away_date", "_away_team")


@dataclass
class Reconciled:
    """Joined matches plus the three reconciliation reports."""

    joined: DataFrame
    unmapped: DataFrame
    unmatched: DataFrame
    pairing: DataFrame

    @property
    def matches(self) -> DataFrame:
        return self.joined.select(*MATCH_COLUMNS)

    def check(self) -> None:
        """Strict mode: raise ValueError when any report is not empty."""
        names = [r["name"] for r in self.unmapped.limit(50).collect()]
        if names:
            raise ValueError(f"{self.unmapped.count()} team names without an alias, among them {names}")
        fail_if_any(self.unmatched, "matches lacking xG")
        fail_if_any(self.pairing, "home xg_against differs from away xG")


def reconcile(results: DataFrame, aliases: DataFrame, team_rows: DataFrame,
              extra: list[str] | None = None) -> Reconciled:
    """Join results to team rows (team_xg, possibly with form columns).

    Rows with either side unmapped are left out.  ``extra`` team-row
    columns are carried for both sides in addition to the xG values.
    """
    carried = ["game_id", "venue", "xg_for", "xg_against", *(extra or [])]
    named = canonical_names(results, aliases)
    mapped = named.where(F.col("home_canon").isNotNull() & F.col("away_canon").isNotNull())
    joined = (attach_sides(mapped, team_rows, carried)
              .select(match_id(F.col("date"), F.col("home_canon"), F.col("away_canon"))
                      .alias("match_id"),
                      "league", "season", "date",
                      F.col("home_canon").alias("home_team"),
                      F.col("away_canon").alias("away_team"),
                      "result", "B365H", "B365D", "B365A",
                      F.col("home_xg_for").alias("home_xg"),
                      F.col("away_xg_for").alias("away_xg"),
                      F.col("home_team").alias("raw_home_team"),
                      F.col("away_team").alias("raw_away_team"),
                      *[F.col(f"{p}_{c}") for p in ("home", "away") for c in carried
                        if c != "xg_for"]))
    unmatched = (joined.where(F.col("home_xg").isNull() | F.col("away_xg").isNull())
                 .select("date", "raw_home_team", "raw_away_team").orderBy("date", "raw_home_team"))
    pairing = (joined.where(F.abs(F.col("home_xg_against") - F.col("away_xg")) > PAIRING_TOLERANCE)
               .select("match_id", "league", "season", "date", "home_team", "away_team", "home_xg",
                       F.col("home_xg_against").alias("away_xg_check"), "away_xg",
                       "home_game_id", "away_game_id"))
    return Reconciled(joined, unmapped_names(results, aliases), unmatched, pairing)
