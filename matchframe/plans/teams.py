"""Jobs over the xG schedule: current schedule, team xG and team form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.form import as_of_form, check_window, previous_value, team_form, xg_diff
from matchframe.operators.teams import season_table
from matchframe.plans.data import MatchData
from matchframe.sources import schedule as schedule_source
from matchframe.session import LEAGUE_SEASON, rebalanced


def ingest_xg_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Current schedule: per game the row of its latest scrape."""
    return MatchData(spark, base).schedule


def write_current_schedule(schedule: DataFrame, out: str) -> None:
    """Write the current schedule partitioned by league and season."""
    (rebalanced(schedule, LEAGUE_SEASON).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("league", "season").parquet(out))


def build_team_xg(spark: SparkSession, base: str, sort: bool = False) -> DataFrame:
    """One row per side of each played game with both xG values.

    ``sort=True`` orders the rows by (date, team) for reading; jobs that
    only consume the table leave it unsorted and avoid the global sort.
    """
    rows = MatchData(spark, base).team_xg
    return rows.orderBy("date", "team", "game_id") if sort else rows


def write_team_xg(team_xg: DataFrame, out: str) -> None:
    """Write team_xg partitioned by league and season."""
    rebalanced(team_xg, LEAGUE_SEASON).write.mode("overwrite").partitionBy(*LEAGUE_SEASON).parquet(out)


def team_rolling_form(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """Each team_xg row with its xG difference and the lagged rolling mean."""
    return (team_form(MatchData(spark, base).team_xg, window)
            .select("game_id", "team", "date", "venue", "xg_diff", "xg_diff_roll"))


def write_team_form(team_form_rows: DataFrame, out: str) -> None:
    """Write team form rows."""
    team_form_rows.write.mode("overwrite").parquet(out)


def team_form_by_season(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """Rolling form restarted for each team in every league and season."""
    return (team_form(MatchData(spark, base).team_xg, window, by=("team", "league", "season"))
            .select("game_id", "team", "league", "season", "date", "venue", "xg_diff_roll"))


def team_lag(spark: SparkSession, base: str) -> DataFrame:
    """Each team_xg row with the same team's previous xG difference."""
    rows = MatchData(spark, base).team_xg.withColumn("xg_diff", F.col("xg_for") - F.col("xg_against"))
    return rows.select("game_id", "venue", "team", "date", "xg_diff",
                       previous_value(F.col("xg_diff"), ["team"], ["date", "game_id"])
                       .alias("prev_xg_diff"))


def upcoming_fixture_features(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """Unplayed fixtures with each side's current form from earlier played games."""
    data = MatchData(spark, base)
    fixtures = (schedule_source.unplayed(data.schedule)
                .select("game_id", "league", "season", F.to_date("date").alias("date"),
                        "home_team", "away_team"))
    probes = fixtures.select(
        "date", F.inline(F.array(
            F.struct((F.col("game_id") * 2).alias("_probe_id"), F.col("home_team").alias("team")),
            F.struct((F.col("game_id") * 2 + 1).alias("_probe_id"),
                     F.col("away_team").alias("team")))))
    forms = (as_of_form(data.team_xg, probes, window, name="form")
             .groupBy(F.floor(F.col("_probe_id") / 2).alias("game_id"))
             .agg(F.max(F.when(F.col("_probe_id") % 2 == 0, F.col("form"))).alias("home_form"),
                  F.max(F.when(F.col("_probe_id") % 2 == 1, F.col("form"))).alias("away_form")))
    return (fixtures.join(forms, "game_id", "left")
            .select("game_id", "league", "season", "date", "home_team", "away_team",
                    "home_form", "away_form",
                    (F.col("home_form") - F.col("away_form")).alias("xg_diff_5")))


def season_xg_table(spark: SparkSession, base: str) -> DataFrame:
    """League table with points, goals and xG per league, season and team."""
    return season_table(MatchData(spark, base).schedule)


def team_season_form_table(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """Each team's points and league position beside its form at the end of the season.

    ``position`` is 1 plus the number of teams with more points. ``xg_diff_form``
    is the mean xG difference of the team's last ``window`` games of that season;
    null without any. One grouped pass keeps the last games of a team as an array.
    """
    data = MatchData(spark, base)
    keys = ["league", "season", "team"]
    games = F.sort_array(F.collect_list(F.struct("date", "game_id", xg_diff().alias("diff"))), asc=False)
    form = (data.team_xg.groupBy(*keys).agg(F.slice(games, 1, check_window(window)).alias("last"))
            .select(*keys, F.aggregate("last", F.lit(0.0), lambda total, game: total + game["diff"],
                                       lambda total: total / F.size("last")).alias("xg_diff_form")))
    position = F.rank().over(Window.partitionBy("league", "season").orderBy(F.desc("points")))
    return (season_table(data.schedule).withColumn("position", position).join(form, keys, "left")
            .select(*keys, "played", "points", "position", "xg_diff_form"))


def schedule_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Games whose scrapes differ, with the first and last scrape's values."""
    return schedule_source.schedule_revisions(MatchData(spark, base).xg_schedule)


def postponed_games(spark: SparkSession, base: str) -> DataFrame:
    """Games planned for one day and played on another."""
    return schedule_source.postponed_games(MatchData(spark, base).xg_schedule)


# Reference SQL (DuckDB dialect) stating what the schedule jobs return.
CURRENT_SCHEDULE_CTE = """
current_schedule AS (
  SELECT * FROM xg_schedule
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC) = 1)"""

TEAM_XG_CTE = CURRENT_SCHEDULE_CTE + """,
team_xg AS (
  SELECT game_id, league, season, CAST(date AS DATE) AS date, home_team AS team, 'H' AS venue,
         home_xg AS xg_for, away_xg AS xg_against
  FROM current_schedule WHERE is_result AND home_xg IS NOT NULL AND away_xg IS NOT NULL
  UNION ALL
  SELECT game_id, league, season, CAST(date AS DATE), away_team, 'A', away_xg, home_xg
  FROM current_schedule WHERE is_result AND home_xg IS NOT NULL AND away_xg IS NOT NULL)"""

CURRENT_SCHEDULE_SQL = f"WITH {CURRENT_SCHEDULE_CTE} SELECT * FROM current_schedule"

TEAM_XG_SQL = f"WITH {TEAM_XG_CTE} SELECT * FROM team_xg"

TEAM_ROLLING_FORM_SQL = f"""
WITH {TEAM_XG_CTE},
rolled AS (
  SELECT *, avg(xg_for - xg_against) OVER (PARTITION BY team ORDER BY date, game_id
                                           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS roll
  FROM team_xg)
SELECT game_id, team, date, venue, xg_for - xg_against AS xg_diff,
       first_value(roll) OVER (PARTITION BY team, date ORDER BY game_id) AS xg_diff_roll
FROM rolled"""

TEAM_FORM_BY_SEASON_SQL = f"""
WITH {TEAM_XG_CTE},
rolled AS (
  SELECT *, avg(xg_for - xg_against) OVER (PARTITION BY team, league, season ORDER BY date, game_id
                                           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS roll
  FROM team_xg)
SELECT game_id, team, league, season, date, venue,
       first_value(roll) OVER (PARTITION BY team, league, season, date ORDER BY game_id) AS xg_diff_roll
FROM rolled"""

SCHEDULE_REVISIONS_SQL = """
WITH scrapes AS (
  SELECT * FROM xg_schedule
  QUALIFY row_number() OVER (PARTITION BY game_id, scraped_at) = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY scraped_at) AS first_rank,
         row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC) AS last_rank,
         count(*) OVER (PARTITION BY game_id) AS scrapes
  FROM scrapes),
versions AS (
  SELECT game_id, count(*) AS n_versions
  FROM (SELECT DISTINCT game_id, league, season, date, home_team, away_team, home_goals,
               away_goals, home_xg, away_xg, is_result FROM scrapes)
  GROUP BY game_id)
SELECT f.game_id, f.scrapes, f.scraped_at AS first_scraped_at, l.scraped_at AS last_scraped_at,
       f.date AS first_date, l.date AS last_date, f.home_xg AS first_home_xg,
       l.home_xg AS last_home_xg, f.away_xg AS first_away_xg, l.away_xg AS last_away_xg,
       f.date IS DISTINCT FROM l.date AS date_changed,
       (f.home_xg IS DISTINCT FROM l.home_xg OR f.away_xg IS DISTINCT FROM l.away_xg) AS xg_changed
FROM ranked f
JOIN ranked l ON l.game_id = f.game_id AND l.last_rank = 1
JOIN versions v ON v.game_id = f.game_id
WHERE f.first_rank = 1 AND f.scrapes >= 2 AND v.n_versions >= 2"""

TEAM_LAG_SQL = f"""
WITH {TEAM_XG_CTE}
SELECT game_id, venue, team, date, xg_for - xg_against AS xg_diff,
       lag(xg_for - xg_against) OVER (PARTITION BY team ORDER BY date, game_id) AS prev_xg_diff
FROM team_xg"""

SEASON_XG_TABLE_SQL = f"""
WITH {CURRENT_SCHEDULE_CTE},
sides AS (
  SELECT league, season, home_team AS team, home_goals AS gf, away_goals AS ga,
         home_xg AS xf, away_xg AS xa FROM current_schedule WHERE is_result
  UNION ALL
  SELECT league, season, away_team, away_goals, home_goals, away_xg, home_xg
  FROM current_schedule WHERE is_result)
SELECT league, season, team, count(*) AS played,
       sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END)::BIGINT AS points,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against,
       count(*) FILTER (WHERE xf IS NOT NULL AND xa IS NOT NULL) AS xg_games,
       sum(xf) FILTER (WHERE xf IS NOT NULL AND xa IS NOT NULL) AS xg_for,
       sum(xa) FILTER (WHERE xf IS NOT NULL AND xa IS NOT NULL) AS xg_against
FROM sides GROUP BY league, season, team"""

TEAM_SEASON_FORM_SQL = f"""
WITH {TEAM_XG_CTE},
standing AS ({SEASON_XG_TABLE_SQL}),
latest AS (
  SELECT * FROM team_xg
  QUALIFY row_number() OVER (PARTITION BY league, season, team ORDER BY date DESC, game_id DESC) <= 5),
form AS (
  SELECT league, season, team, avg(xg_for - xg_against) AS xg_diff_form
  FROM latest GROUP BY league, season, team)
SELECT s.league, s.season, s.team, s.played, s.points,
       CAST(1 + (SELECT count(*) FROM standing o WHERE o.league = s.league AND o.season = s.season
                 AND o.points > s.points) AS INT) AS position, f.xg_diff_form
FROM standing s LEFT JOIN form f USING (league, season, team)"""

POSTPONED_GAMES_SQL = """
WITH latest AS (
  SELECT * FROM xg_schedule
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC) = 1),
played AS (
  SELECT game_id, CAST(date AS DATE) AS played_date FROM xg_schedule WHERE is_result
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC) = 1),
planned AS (
  SELECT game_id, CAST(date AS DATE) AS planned_date FROM xg_schedule WHERE NOT is_result
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC) = 1),
moved AS (
  SELECT DISTINCT u.game_id FROM xg_schedule u JOIN played p USING (game_id)
  WHERE NOT u.is_result AND CAST(u.date AS DATE) <> p.played_date)
SELECT l.game_id, l.league, l.season, l.home_team, l.away_team, planned_date, played_date,
       CAST(played_date - planned_date AS INT) AS days_moved
FROM moved JOIN latest l USING (game_id) JOIN played USING (game_id) JOIN planned USING (game_id)"""
