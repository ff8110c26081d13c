"""Player match logs: one row per player appearance per scrape."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.sources.keys import latest_row

APPEARANCE_COLUMNS = (
    "match_ref", "league", "season", "date", "team", "opponent", "venue", "player_id",
    "player", "shirt_number", "nation", "age", "position", "starter", "minutes", "shots",
    "xg", "npxg", "touches", "passes_completed", "passes_attempted", "progressive_passes",
    "pressures", "defensive_actions", "scraped_at")

COUNT_COLUMNS = ("shots", "touches", "passes_completed", "passes_attempted",
                 "progressive_passes", "pressures", "defensive_actions")

MAX_MINUTES = 130


@dataclass
class ValidatedRows:
    """Rows that passed the checks and the rows held back, with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def _fails(cond: Column) -> Column:
    """A check fails only when it is known to fail: nulls pass."""
    return F.coalesce(cond, F.lit(False))


def appearance_problem() -> Column:
    """Why an appearance is impossible, or null when it passes."""
    checks = [
        (_fails((F.col("minutes") < 0) | (F.col("minutes") > MAX_MINUTES)), "minutes out of range"),
        *[(_fails(F.col(c) < 0), f"negative {c}") for c in COUNT_COLUMNS],
        (_fails(F.col("passes_completed") > F.col("passes_attempted")),
         "passes completed exceed attempted"),
        (_fails(F.col("xg") < 0), "negative xg"),
        (_fails(F.col("npxg") < 0), "negative npxg"),
        (_fails(F.col("npxg") > F.col("xg")), "npxg exceeds xg"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def validate_appearances(player_match: DataFrame, together: str | None = None) -> ValidatedRows:
    """One row per (match_ref, player_id): the latest scrape, checked.

    Exact repeats count once.  Rows are judged before they are shuffled, so columns
    that only the checks read stay behind.  Appearances failing a range check are
    quarantined with the reason; nulls pass and stay null.  With ``together``, one of
    the two keys, all rows of a match or of a player share a task.
    """
    judged = player_match.withColumn("_problem", appearance_problem())
    return split_by_problem(latest_row(judged, ["match_ref", "player_id"], "scraped_at",
                                       (*APPEARANCE_COLUMNS, "_problem"), [together] if together else None))


def split_by_problem(judged: DataFrame) -> ValidatedRows:
    """Rows without a ``_problem``, and the others with it as their reason."""
    return ValidatedRows(
        judged.where(F.col("_problem").isNull()).drop("_problem"),
        judged.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason"))


def appearances(player_match: DataFrame) -> DataFrame:
    """Validated appearances, one per player and match."""
    return validate_appearances(player_match).rows
