"""Shot lists from the xG source: one row per shot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.sources.keys import any_row
from matchframe.sources.players import ValidatedRows, split_by_problem

SHOT_COLUMNS = ("shot_id", "game_id", "league", "season", "date", "team", "h_a", "player",
                "minute", "result", "situation", "shot_type", "x", "y", "xg", "scraped_at")

# Values the shot list may carry in its coded columns.
SHOT_RESULTS = ("Goal", "SavedShot", "MissedShots", "BlockedShot", "ShotOnPost")
SHOT_SITUATIONS = ("OpenPlay", "FromCorner", "SetPiece", "DirectFreekick", "Penalty")
SHOT_TYPES = ("RightFoot", "LeftFoot", "Head")
SIDES = ("h", "a")


def _outside_unit(c: str) -> Column:
    return F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(True))


def _not_in(c: str, values: tuple[str, ...]) -> Column:
    return F.coalesce(~F.col(c).isin(*values), F.lit(True))


def shot_problem() -> Column:
    """Why a shot is impossible, or null when it passes (null player passes)."""
    return (F.when(_outside_unit("xg"), F.lit("xg out of range"))
             .when(_outside_unit("x"), F.lit("x out of range"))
             .when(_outside_unit("y"), F.lit("y out of range"))
             .when(F.coalesce(F.col("minute") < 0, F.lit(True)), F.lit("negative minute"))
             .when(_not_in("h_a", SIDES), F.lit("unknown side"))
             .when(_not_in("result", SHOT_RESULTS), F.lit("unknown result"))
             .when(_not_in("situation", SHOT_SITUATIONS), F.lit("unknown situation"))
             .when(_not_in("shot_type", SHOT_TYPES), F.lit("unknown shot type")))


def judged_shots(shots: DataFrame) -> DataFrame:
    """The rows as they come, with ``_problem``."""
    return shots.select(*SHOT_COLUMNS).withColumn("_problem", shot_problem())


def validate_shots(shots: DataFrame) -> ValidatedRows:
    """One row per shot_id (rows sharing it are identical), with impossible ones quarantined with a reason."""
    return split_by_problem(any_row(judged_shots(shots), ["shot_id"]))


def valid_shots(shots: DataFrame) -> DataFrame:
    """Checked shots, one per shot_id."""
    return validate_shots(shots).rows
