"""Per-team views of the xG schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.columns import nan_to_null, result_from_goals

TEAM_XG_COLUMNS = ("game_id", "league", "season", "date", "team", "venue", "xg_for",
                   "xg_against")


def team_xg(schedule: DataFrame) -> DataFrame:
    """Two rows per played game with both xG values: one per side.

    ``schedule`` is the current schedule (one row per game).  Home rows
    have venue H, away rows venue A with the xG values swapped.  The date is
    the kick-off's calendar day as recorded, with no zone change.  Both
    sides come from one scan through ``inline`` instead of a union of two.
    Rows repeated in (date, team) are kept. A NaN counts as a missing value.
    """
    schedule = schedule.withColumns({c: nan_to_null(F.col(c)) for c in ("home_xg", "away_xg")})
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.lit("H").alias("venue"),
                 F.col("home_xg").alias("xg_for"), F.col("away_xg").alias("xg_against")),
        F.struct(F.col("away_team").alias("team"), F.lit("A").alias("venue"),
                 F.col("away_xg").alias("xg_for"), F.col("home_xg").alias("xg_against")))
    return (schedule
            .where(F.col("is_result") & F.col("home_xg").isNotNull()
                   & F.col("away_xg").isNotNull())
            .select("game_id", "league", "season", F.to_date("date").alias("date"),
                    F.inline(sides))
            .select(*TEAM_XG_COLUMNS))


def team_games(schedule: DataFrame) -> DataFrame:
    """Two rows per played game with goals and xG for and against (nulls kept)."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"),
                 F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against"),
                 F.col("home_xg").alias("xg_for"), F.col("away_xg").alias("xg_against")),
        F.struct(F.col("away_team").alias("team"),
                 F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against"),
                 F.col("away_xg").alias("xg_for"), F.col("home_xg").alias("xg_against")))
    return (schedule.where(F.col("is_result"))
            .select("game_id", "league", "season", F.inline(sides)))


def season_table(schedule: DataFrame) -> DataFrame:
    """League table per (league, season, team) from played games.

    Points: 3 per win, 1 per draw, none when the goals are unknown.
    xG sums run over games with both xG values present.
    """
    games = team_games(schedule)
    outcome = result_from_goals(F.col("goals_for"), F.col("goals_against"))
    both_xg = F.col("xg_for").isNotNull() & F.col("xg_against").isNotNull()
    return (games.groupBy("league", "season", "team")
            .agg(F.count(F.lit(1)).alias("played"),
                 F.sum(F.when(outcome == "H", 3).when(outcome == "D", 1).otherwise(0))
                  .cast("long").alias("points"),
                 F.sum("goals_for").cast("long").alias("goals_for"),
                 F.sum("goals_against").cast("long").alias("goals_against"),
                 F.count(F.when(both_xg, F.lit(1))).alias("xg_games"),
                 F.sum(F.when(both_xg, F.col("xg_for"))).alias("xg_for"),
                 F.sum(F.when(both_xg, F.col("xg_against"))).alias("xg_against")))
