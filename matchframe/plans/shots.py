"""Jobs over the shot list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.plans.data import MatchData
from matchframe.plans.players import APPEARANCES_CTE
from matchframe.sources.schedule import played
from matchframe.session import LEAGUE_SEASON, rebalanced

def _goal():
    return F.col("result") == "Goal"


def ingest_shots(spark: SparkSession, base: str) -> DataFrame:
    """One row per shot_id, impossible shots quarantined."""
    return MatchData(spark, base).valid_shots


def shots_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Shots failing the range and code checks, with the reason."""
    return MatchData(spark, base).validated_shots.quarantine


def write_shots(spark: SparkSession, base: str, out: str) -> None:
    """Write checked shots partitioned by league and season, and the quarantine."""
    checked = MatchData(spark, base).validated_shots
    (rebalanced(checked.rows, LEAGUE_SEASON).write.mode("overwrite").partitionBy(*LEAGUE_SEASON)
     .parquet(f"{out}/shots"))
    checked.quarantine.write.mode("overwrite").parquet(f"{out}/shots_quarantine")


def shot_finishing(spark: SparkSession, base: str) -> DataFrame:
    """Goals against xG per team and season, with and without penalties."""
    shots = MatchData(spark, base).valid_shots
    np = F.col("situation") != "Penalty"
    return (shots.groupBy("league", "season", "team")
            .agg(F.count(F.lit(1)).alias("shots"), F.count(F.when(_goal(), 1)).alias("goals"),
                 F.sum("xg").alias("xg"), F.count(F.when(_goal() & np, 1)).alias("np_goals"),
                 F.sum(F.when(np, F.col("xg")).otherwise(0.0)).alias("np_xg"))
            .withColumn("goals_minus_xg", F.col("goals") - F.col("xg")))


def link_shots_to_players(spark: SparkSession, base: str) -> DataFrame:
    """Every shot with the person who took it, where the name leaves no doubt.

    ``candidates`` counts the players of that name who appeared for the team on
    the day of the kick-off; with several, ``player_id`` stays null. The lookup
    has one row per day, team and name, so no shot is multiplied.
    """
    data = MatchData(spark, base)
    people = (data.appearances.where("player is not null").groupBy("date", "team", "player")
              .agg(F.count_distinct("player_id").alias("people"), F.min("player_id").alias("person"))
              .withColumnRenamed("date", "day"))
    shots = data.valid_shots.withColumn("day", F.to_date("date"))
    candidates = F.coalesce("people", F.lit(0))
    return shots.join(people, ["day", "team", "player"], "left").select(
        "shot_id", "game_id", "league", "season", "date", "team", "player", "minute", "result", "xg",
        F.when(candidates == 1, F.col("person")).alias("player_id"), candidates.cast("long").alias("candidates"))


def shot_profile(spark: SparkSession, base: str) -> DataFrame:
    """Shots, goals, conversion, mean xG and shots on target by situation and body part."""
    shots = MatchData(spark, base).valid_shots
    return (shots.groupBy("league", "season", "situation", "shot_type")
            .agg(F.count(F.lit(1)).alias("shots"), F.count(F.when(_goal(), 1)).alias("goals"),
                 F.avg("xg").alias("mean_xg"),
                 F.count(F.when(F.col("result").isin("Goal", "SavedShot"), 1)).alias("on_target"))
            .withColumn("conversion", F.col("goals") / F.col("shots"))
            .select("league", "season", "situation", "shot_type", "shots", "goals",
                    "conversion", "mean_xg", "on_target"))


def shot_map_grid(spark: SparkSession, base: str) -> DataFrame:
    """Shots, goals and xG on a ten by ten pitch grid per league and season."""
    shots = MatchData(spark, base).valid_shots
    x_bin = F.least(F.floor(F.col("x") * 10), F.lit(9)).cast("int")
    y_bin = F.least(F.floor(F.col("y") * 10), F.lit(9)).cast("int")
    return (shots.groupBy("league", "season", x_bin.alias("x_bin"), y_bin.alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("shots"), F.count(F.when(_goal(), 1)).alias("goals"),
                 F.sum("xg").alias("xg")))


def shot_xg_reconciliation(spark: SparkSession, base: str, tolerance: float = 0.001) -> DataFrame:
    """Schedule xG against the sum of shot xG per side for every played game.

    Shots are summed per game before the join, so the join carries one row
    per game from each side.
    """
    data = MatchData(spark, base)
    per_game = (data.valid_shots.groupBy("game_id")
                .agg(F.count(F.when(F.col("h_a") == "h", 1)).alias("home_shots"),
                     F.count(F.when(F.col("h_a") == "a", 1)).alias("away_shots"),
                     F.sum(F.when(F.col("h_a") == "h", F.col("xg")).otherwise(0.0)).alias("hx"),
                     F.sum(F.when(F.col("h_a") == "a", F.col("xg")).otherwise(0.0)).alias("ax")))
    games = played(data.schedule).select("game_id", "league", "season", "home_xg", "away_xg")
    joined = games.join(per_game, "game_id", "left")
    home_gap = F.col("home_xg") - F.col("home_shot_xg")
    away_gap = F.col("away_xg") - F.col("away_shot_xg")
    out = joined.select(
        "game_id", "league", "season",
        F.coalesce("home_shots", F.lit(0)).cast("long").alias("home_shots"),
        F.coalesce("away_shots", F.lit(0)).cast("long").alias("away_shots"),
        F.coalesce("hx", F.lit(0.0)).alias("home_shot_xg"),
        F.coalesce("ax", F.lit(0.0)).alias("away_shot_xg"), "home_xg", "away_xg")
    out = out.withColumn("home_gap", home_gap).withColumn("away_gap", away_gap)
    mismatch = (F.when(F.coalesce(F.abs(F.col("home_gap")) > tolerance, F.lit(False))
                       | F.coalesce(F.abs(F.col("away_gap")) > tolerance, F.lit(False)), True)
                 .when(F.col("home_gap").isNull() | F.col("away_gap").isNull(), None)
                 .otherwise(False))
    return out.select("game_id", "league", "season", "home_shots", "away_shots",
                      "home_shot_xg", "away_shot_xg", "home_gap", "away_gap",
                      mismatch.cast("boolean").alias("mismatch"))


def write_shot_xg_mismatches(report: DataFrame, out: str) -> None:
    """Write the mismatch report partitioned by league and season."""
    rebalanced(report, LEAGUE_SEASON).write.mode("overwrite").partitionBy(*LEAGUE_SEASON).parquet(out)


def xg_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative xG and goals per game, team and minute with a shot."""
    shots = MatchData(spark, base).valid_shots
    return timeline_from_shots(shots)


def timeline_from_shots(shots: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Per (game_id, team, minute): shots, xG, and running xG and goals.

    Shots are first reduced to one row per minute, so the running window
    sees at most one row per minute of a game. ``also`` names columns that a
    game's shots share and the result keeps.
    """
    per_minute = (shots.groupBy(*also, "game_id", "team", "minute")
                  .agg(F.count(F.lit(1)).alias("n_shots"), F.sum("xg").alias("minute_xg"),
                       F.count(F.when(_goal(), 1)).alias("_goals")))
    w = (Window.partitionBy(*also, "game_id", "team").orderBy("minute")
         .rowsBetween(Window.unboundedPreceding, 0))
    return per_minute.select(*also, "game_id", "team", "minute", "n_shots", "minute_xg",
                             F.sum("minute_xg").over(w).alias("cum_xg"),
                             F.sum("_goals").over(w).cast("long").alias("cum_goals"))


# Reference SQL (DuckDB dialect) stating what the shot jobs return; the
# tests run it over the same tables and compare.
VALID_SHOTS_CTE = """
unique_shots AS (
  SELECT * FROM shots
  QUALIFY row_number() OVER (PARTITION BY shot_id ORDER BY scraped_at) = 1),
valid_shots AS (
  SELECT * FROM unique_shots
  WHERE xg BETWEEN 0 AND 1 AND x BETWEEN 0 AND 1 AND y BETWEEN 0 AND 1 AND minute >= 0
    AND h_a IN ('h', 'a')
    AND result IN ('Goal', 'SavedShot', 'MissedShots', 'BlockedShot', 'ShotOnPost')
    AND situation IN ('OpenPlay', 'FromCorner', 'SetPiece', 'DirectFreekick', 'Penalty')
    AND shot_type IN ('RightFoot', 'LeftFoot', 'Head'))"""

SHOT_FINISHING_SQL = f"""
WITH {VALID_SHOTS_CTE}
SELECT league, season, team, count(*) AS shots,
       count(*) FILTER (WHERE result = 'Goal') AS goals, sum(xg) AS xg,
       count(*) FILTER (WHERE result = 'Goal' AND situation <> 'Penalty') AS np_goals,
       coalesce(sum(xg) FILTER (WHERE situation <> 'Penalty'), 0) AS np_xg,
       count(*) FILTER (WHERE result = 'Goal') - sum(xg) AS goals_minus_xg
FROM valid_shots GROUP BY league, season, team"""

SHOT_PROFILE_SQL = f"""
WITH {VALID_SHOTS_CTE}
SELECT league, season, situation, shot_type, count(*) AS shots,
       count(*) FILTER (WHERE result = 'Goal') AS goals,
       count(*) FILTER (WHERE result = 'Goal') / count(*) AS conversion,
       avg(xg) AS mean_xg,
       count(*) FILTER (WHERE result IN ('Goal', 'SavedShot')) AS on_target
FROM valid_shots GROUP BY league, season, situation, shot_type"""

SHOT_MAP_GRID_SQL = f"""
WITH {VALID_SHOTS_CTE}
SELECT league, season, least(floor(10 * x), 9)::INT AS x_bin, least(floor(10 * y), 9)::INT AS y_bin,
       count(*) AS shots, count(*) FILTER (WHERE result = 'Goal') AS goals, sum(xg) AS xg
FROM valid_shots GROUP BY ALL"""

XG_TIMELINE_SQL = f"""
WITH {VALID_SHOTS_CTE},
per_minute AS (
  SELECT game_id, team, minute, count(*) AS n_shots, sum(xg) AS minute_xg,
         count(*) FILTER (WHERE result = 'Goal') AS goals
  FROM valid_shots GROUP BY game_id, team, minute)
SELECT game_id, team, minute, n_shots, minute_xg,
       sum(minute_xg) OVER (PARTITION BY game_id, team ORDER BY minute) AS cum_xg,
       sum(goals) OVER (PARTITION BY game_id, team ORDER BY minute)::BIGINT AS cum_goals
FROM per_minute"""

SHOT_XG_RECONCILIATION_SQL = f"""
WITH {VALID_SHOTS_CTE},
current_schedule AS (
  SELECT * FROM xg_schedule
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC) = 1),
per_game AS (
  SELECT game_id, count(*) FILTER (WHERE h_a = 'h') AS hs, count(*) FILTER (WHERE h_a = 'a') AS aws,
         coalesce(sum(xg) FILTER (WHERE h_a = 'h'), 0) AS hx,
         coalesce(sum(xg) FILTER (WHERE h_a = 'a'), 0) AS ax
  FROM valid_shots GROUP BY game_id),
joined AS (
  SELECT s.game_id, s.league, s.season, coalesce(hs, 0) AS home_shots, coalesce(aws, 0) AS away_shots,
         coalesce(hx, 0) AS home_shot_xg, coalesce(ax, 0) AS away_shot_xg,
         s.home_xg - coalesce(hx, 0) AS home_gap, s.away_xg - coalesce(ax, 0) AS away_gap
  FROM current_schedule s LEFT JOIN per_game p USING (game_id) WHERE s.is_result)
SELECT *, CASE WHEN coalesce(abs(home_gap) > 0.001, false) OR coalesce(abs(away_gap) > 0.001, false)
               THEN true WHEN home_gap IS NULL OR away_gap IS NULL THEN NULL ELSE false END AS mismatch
FROM joined"""


SHOT_PLAYERS_SQL = f"""
WITH {VALID_SHOTS_CTE}, {APPEARANCES_CTE},
people AS (
  SELECT date AS day, team, player, count(DISTINCT player_id) AS people, min(player_id) AS person
  FROM appearances GROUP BY ALL)
SELECT shot_id, game_id, league, season, date, s.team, s.player, minute, result, xg,
       CASE WHEN people = 1 THEN person END AS player_id, coalesce(people, 0) AS candidates
FROM valid_shots s LEFT JOIN people p ON p.day = s.date::DATE AND p.team = s.team AND p.player = s.player"""
