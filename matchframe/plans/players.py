"""Jobs over player match logs.

Players are identified by ``player_id`` only: names are not unique.
Per-match team aggregates describe finished matches; anything used as a
predictor goes through a lagged window first (``player_feature_table``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.form import entity_window, lagged_mean
from matchframe.operators.quantiles import approx_quantiles
from matchframe.operators.ridge import fit_ridge
from matchframe.plans.data import MatchData
from matchframe.plans.teams import TEAM_XG_CTE
from matchframe.session import LEAGUE_SEASON, materialize, rebalanced

WEIGHTED_STATS = ("xg", "progressive_passes", "pressures", "defensive_actions")
FORM_STATS = ("minutes", "xg", "progressive_passes", "pressures", "defensive_actions")
TEAM_FORM_INPUTS = ("xg_w", "progressive_passes_w", "pressures_w", "defensive_actions_w",
                    "depth_gap")

# The logs record xG to two decimals; summing as decimals keeps equal
# totals equal, so rank ties are resolved by player_id as intended.
XG_DECIMAL = "decimal(28,12)"

# Rank error bound for approximate distinct counts (relative standard deviation).
DISTINCT_RSD = 0.01


def ingest_player_match(spark: SparkSession, base: str) -> DataFrame:
    """Validated appearances: one row per player and match, latest scrape."""
    return MatchData(spark, base).appearances


def player_match_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Appearances failing the range checks, with the reason."""
    return MatchData(spark, base).validated_appearances.quarantine


def write_appearances(spark: SparkSession, base: str, out: str) -> None:
    """Write appearances partitioned by league and season, and the quarantine."""
    checked = MatchData(spark, base).validated_appearances
    (rebalanced(checked.rows, LEAGUE_SEASON).write.mode("overwrite").partitionBy(*LEAGUE_SEASON)
     .parquet(f"{out}/appearances"))
    checked.quarantine.write.mode("overwrite").parquet(f"{out}/appearances_quarantine")


def _ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """scale * num / den, null when den is 0 or null."""
    return F.when(den != 0, F.lit(scale) * num / den)


def _weighted(stat: str, cond: Column | None = None) -> tuple[Column, Column]:
    """Sum of stat*minutes and of minutes over rows with the stat (and cond)."""
    has = F.col(stat).isNotNull() if cond is None else (F.col(stat).isNotNull() & cond)
    return (F.sum(F.when(has, F.col(stat) * F.col("minutes"))),
            F.sum(F.when(has, F.col("minutes"))))


def team_minutes_check(spark: SparkSession, base: str) -> DataFrame:
    """Per team and match: appearances, starters, minutes and the opponent's presence."""
    apps = MatchData(spark, base).appearances_by("match_ref")
    per_team = (apps.groupBy("match_ref", "team")
                .agg(F.min("date").alias("date"), F.count(F.lit(1)).alias("players"),
                     F.count(F.when(F.col("starter"), 1)).alias("starters"),
                     F.sum("minutes").cast("long").alias("minutes")))
    teams_in_match = F.count(F.lit(1)).over(Window.partitionBy("match_ref"))
    return (per_team.withColumn("opponent_present", teams_in_match > 1)
            .withColumn("ok", (F.col("starters") == 11) & F.col("minutes").between(900, 1100)
                        & F.col("opponent_present"))
            .select("match_ref", "team", "date", "players", "starters", "minutes",
                    "opponent_present", "ok"))


def player_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Names held by two or more player_ids."""
    pm = MatchData(spark, base).player_match
    distinct = pm.select("player", "player_id", "match_ref", "team").distinct()
    return (distinct.groupBy("player")
            .agg(F.count_distinct("player_id").alias("player_ids"),
                 F.count_distinct("match_ref", "player_id").alias("appearances"),
                 F.count_distinct("team").alias("teams"))
            .where(F.col("player_ids") >= 2))


def player_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Appearances for a different team than the player's previous one."""
    apps = MatchData(spark, base).appearances_by("player_id")
    w = entity_window(["player_id"], ["date", "match_ref"])
    return (apps.select("player_id", "team", "date",
                        F.lag("team").over(w).alias("from_team"),
                        F.lag("date").over(w).alias("last_date_from"))
            .where(F.col("from_team").isNotNull() & (F.col("from_team") != F.col("team")))
            .select("player_id", "from_team", "last_date_from", F.col("team").alias("to_team"),
                    F.col("date").alias("first_date_to")))


def top_players_npxg(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Top players by non-penalty xG per league and season.

    The rank filter sits right above the window, which Spark turns into a
    per-partition group limit before the shuffle.
    """
    apps = MatchData(spark, base).appearances_by("player_id")
    per_player = (apps.groupBy("league", "season", "player_id")
                  .agg(F.sum(F.col("npxg").cast(XG_DECIMAL)).cast("double").alias("npxg"),
                       F.sum("minutes").cast("long").alias("minutes"),
                       F.count(F.lit(1)).alias("appearances"),
                       F.max_by("player", F.struct("date", "scraped_at")).alias("player"))
                  .where(F.col("npxg").isNotNull()))
    w = Window.partitionBy("league", "season").orderBy(F.desc("npxg"), F.asc("player_id"))
    return (per_player.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("league", "season", F.col("rank").cast("int"), "player_id", "player",
                    "npxg", "minutes", "appearances"))


def _team_match_aggregates() -> list[Column]:
    """What every per-match team table takes from the appearances."""
    return [F.min("league").alias("league"), F.min("season").alias("season"), F.min("date").alias("date"),
            F.min("opponent").alias("opponent"), F.min("venue").alias("venue"),
            F.count(F.lit(1)).alias("players"), F.sum("minutes").cast("long").alias("minutes")]


def _weighted_means() -> list[Column]:
    return [_ratio(*_weighted(s)).alias(f"{s}_w") for s in WEIGHTED_STATS]


def _depth_columns() -> list[Column]:
    """Starters' and substitutes' xG per 90 and the gap."""
    starters = _ratio(*_weighted_sum_minutes(F.col("starter")), 90.0)
    bench = _ratio(*_weighted_sum_minutes(~F.col("starter")), 90.0)
    return [starters.alias("starter_xg90"), bench.alias("bench_xg90"), (starters - bench).alias("depth_gap")]


def minutes_weighted_team_stats(apps: DataFrame) -> DataFrame:
    """Per (match_ref, team): minutes-weighted means of the player stats."""
    return apps.groupBy("match_ref", "team").agg(*_team_match_aggregates(), *_weighted_means())


def minutes_weighted_stats(spark: SparkSession, base: str) -> DataFrame:
    """Team-level stats per match, each player weighted by minutes played."""
    return minutes_weighted_team_stats(MatchData(spark, base).appearances_by("match_ref"))


def squad_depth_stats(apps: DataFrame) -> DataFrame:
    """Per (match_ref, team): starters' and substitutes' xG per 90 and the gap."""
    return apps.groupBy("match_ref", "team").agg(F.min("date").alias("date"), *_depth_columns())


def _weighted_sum_minutes(cond: Column) -> tuple[Column, Column]:
    has = F.col("xg").isNotNull() & cond
    return F.sum(F.when(has, F.col("xg"))), F.sum(F.when(has, F.col("minutes")))


def squad_depth(spark: SparkSession, base: str) -> DataFrame:
    """Starters' minus substitutes' xG per 90 for each team and match."""
    return squad_depth_stats(MatchData(spark, base).appearances_by("match_ref"))


def with_player_form(apps: DataFrame, window: int = 5) -> DataFrame:
    """Appearances with ``n_prior`` and the player's mean stats (``*_form``) over the previous ones."""
    keys, order = ["player_id"], ["date", "match_ref"]
    frame = entity_window(keys, order).rowsBetween(-window, -1)
    return apps.withColumns({
        "n_prior": F.count(F.lit(1)).over(frame).cast("int"),
        **{f"{s}_form": lagged_mean(F.col(s), keys, order, window) for s in FORM_STATS}})


def player_form(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """Each appearance with the player's mean stats over the previous five."""
    return with_player_form(MatchData(spark, base).appearances_by("player_id"), window).select(
        "match_ref", "player_id", "date", "team", "n_prior", *[f"{s}_form" for s in FORM_STATS])


def lineup_form(apps: DataFrame, window: int = 5) -> DataFrame:
    """Per (match_ref, team) with a starter: its eleven's own earlier form.

    Each stat is the mean of the starters' form, weighted by the minutes they
    usually play; null when no starter has any. ``known`` counts starters with
    an earlier appearance. Of the match itself only the choice of starters is
    used, so the row can be computed as soon as the line-up is out.
    """
    starters = with_player_form(apps, window).where("starter")
    means = []
    for s in WEIGHTED_STATS:
        has = F.col(f"{s}_form").isNotNull()
        means.append(_ratio(F.sum(F.when(has, F.col(f"{s}_form") * F.col("minutes_form"))),
                            F.sum(F.when(has, F.col("minutes_form")))).alias(f"{s}_lineup"))
    return starters.groupBy("match_ref", "team").agg(
        *[F.min(c).alias(c) for c in ("league", "season", "date", "opponent", "venue")],
        F.count(F.lit(1)).alias("starters"), F.count(F.when(F.col("n_prior") > 0, 1)).alias("known"), *means)


def lineup_form_features(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """Each starting eleven rated by its players' own earlier form."""
    return lineup_form(MatchData(spark, base).appearances_by("player_id"), window)


def write_lineup_form(spark: SparkSession, base: str, out: str) -> None:
    """Write line-up form partitioned by league and season."""
    (rebalanced(lineup_form_features(spark, base), LEAGUE_SEASON).write.mode("overwrite")
     .partitionBy(*LEAGUE_SEASON).parquet(out))


def player_venue_splits(spark: SparkSession, base: str) -> DataFrame:
    """Each appearance with the player's earlier home and away mean xG.

    A range frame over the day number takes every strictly earlier date,
    whatever the number of appearances on one day.
    """
    apps = MatchData(spark, base).appearances_by("player_id").withColumn("_day", F.unix_date("date"))
    earlier = (Window.partitionBy("player_id").orderBy("_day")
               .rangeBetween(Window.unboundedPreceding, -1))

    def venue_xg(venue: str) -> Column:
        return F.when((F.col("venue") == venue) & F.col("xg").isNotNull(), F.col("xg"))

    return apps.select("match_ref", "player_id", "date", "venue",
                       F.avg(venue_xg("Home")).over(earlier).alias("prior_home_xg"),
                       F.count(venue_xg("Home")).over(earlier).alias("prior_home_n"),
                       F.avg(venue_xg("Away")).over(earlier).alias("prior_away_xg"),
                       F.count(venue_xg("Away")).over(earlier).alias("prior_away_n"))


def player_per90_rates(spark: SparkSession, base: str) -> DataFrame:
    """Each player's output per 90 minutes per season."""
    apps = MatchData(spark, base).appearances_by("player_id")
    aggs = [F.count(F.lit(1)).alias("appearances"),
            F.sum("minutes").cast("long").alias("minutes")]
    for s in WEIGHTED_STATS:
        has = F.col(s).isNotNull()
        aggs += [F.sum(F.when(has, F.col(s))).alias(f"_{s}_sum"),
                 F.sum(F.when(has, F.col("minutes"))).alias(f"_{s}_min")]
    out = apps.groupBy("player_id", "season").agg(*aggs)
    return out.select("player_id", "season", "appearances", "minutes",
                      *[_ratio(F.col(f"_{s}_sum"), F.col(f"_{s}_min"), 90.0).alias(f"{s}_per90")
                        for s in WEIGHTED_STATS])


def team_player_form(apps: DataFrame, window: int = 5) -> DataFrame:
    """Lag-safe team form of the minutes-weighted stats and squad depth."""
    stats = apps.groupBy("match_ref", "team").agg(
        F.min("date").alias("date"), F.min("venue").alias("venue"), *_weighted_means(), *_depth_columns())
    keys, order = ["team"], ["date", "match_ref"]
    return stats.select("match_ref", "team", "date", "venue",
                        *[lagged_mean(F.col(c), keys, order, window)
                          .alias(f"{c}_form")
                          for c in TEAM_FORM_INPUTS])


def player_feature_table(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    """Team form of player-level stats per match, from earlier matches only."""
    return team_player_form(MatchData(spark, base).appearances_by("match_ref"), window)


def team_workload(apps: DataFrame, days: int = 28) -> DataFrame:
    """Rest and recent minutes of every side before each match, from earlier dates only."""
    apps = apps.withColumn("_day", F.unix_date("date"))
    earlier = Window.orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    recent = Window.orderBy("_day").rangeBetween(-days, -1)
    played = F.coalesce(F.sum("minutes").over(recent.partitionBy("player_id")), F.lit(0))
    sides = (apps.withColumn("_recent", played).groupBy("match_ref", "team")
             .agg(F.min("date").alias("date"), F.min("venue").alias("venue"), F.min("_day").alias("_day"),
                  F.count(F.when(F.col("starter"), 1)).alias("starters"),
                  F.avg(F.when(F.col("starter"), F.col("_recent"))).alias("starter_minutes")))
    return sides.select(
        "match_ref", "team", "date", "venue",
        (F.col("_day") - F.max("_day").over(earlier.partitionBy("team"))).alias("rest_days"),
        F.count("match_ref").over(recent.partitionBy("team")).alias("recent_matches"), "starters", "starter_minutes")


def workload_features(spark: SparkSession, base: str) -> DataFrame:
    """Each side's rest and its starters' minutes over four weeks before every match, cup matches included.

    A starter's minutes count for whichever team they were played. ``rest_days`` is
    null for a team's first match, ``starter_minutes`` where no starter is recorded.
    """
    return team_workload(MatchData(spark, base).appearances_by("player_id"))


RATING_PENALTY = 100.0
RATING_PRECISION = 1e-7


def rated_matches(apps: DataFrame) -> DataFrame:
    """Matches with one home and one away team that both have xG: players, signed weights, and the xG difference.

    A player's weight is the minutes over 90, negative for the away team.
    """
    home, away = F.col("venue") == "Home", F.col("venue") == "Away"
    sign = F.when(home, 1.0).otherwise(-1.0)
    sides = [F.struct(*[kind(F.when(at, F.col("team"))).alias(name) for name, kind in (("low", F.min), ("high", F.max))],
                      F.sum(F.when(at, F.col("xg"))).alias("xg")) for at in (home, away)]
    h, a = F.col("home"), F.col("away")
    return (apps.groupBy("match_ref")
            .agg(sides[0].alias("home"), sides[1].alias("away"), F.count(F.when(~(home | away), 1)).alias("elsewhere"),
                 F.collect_list(F.struct("player_id", "minutes", (sign * F.col("minutes") / 90.0).alias("weight"))).alias("rows"))
            .where((F.col("elsewhere") == 0) & (h["low"] == h["high"]) & (a["low"] == a["high"])
                   & (h["low"] != a["low"]) & h["xg"].isNotNull() & a["xg"].isNotNull())
            .select("match_ref", F.col("rows.player_id").alias("players"), F.col("rows.weight").alias("weights"),
                    F.col("rows.minutes").alias("minutes"), (h["xg"] - a["xg"]).alias("y")))


def adjusted_player_ratings(spark: SparkSession, base: str) -> DataFrame:
    """How the xG difference moves with each player's minutes, given everyone else on the pitch.

    A ridge regression over all matches: one rating per person, whatever the
    club, and one home advantage. Few minutes keep a rating close to 0.
    """
    rated = materialize(rated_matches(MatchData(spark, base).appearances_by("match_ref")))
    played = (rated.select(F.inline(F.arrays_zip("players", "minutes"))).groupBy(F.col("players").alias("player_id"))
              .agg(F.count(F.lit(1)).alias("matches"), F.sum("minutes").cast("long").alias("minutes")))
    return (played.join(fit_ridge(rated, RATING_PENALTY, RATING_PRECISION), "player_id")
            .select("player_id", "matches", "minutes", "rating"))


def xg_source_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Player logs' team xG against the schedule's team xG on the same day."""
    data = MatchData(spark, base)
    per_team = (data.appearances_by("match_ref").groupBy("match_ref", "team")
                .agg(F.min("date").alias("date"), F.sum("xg").alias("player_xg")))
    txg = data.team_xg.select("team", "date", "game_id", F.col("xg_for").alias("schedule_xg"))
    return (per_team.join(txg, ["team", "date"])
            .select("match_ref", "team", "date", "game_id", "player_xg", "schedule_xg",
                    (F.col("player_xg") - F.col("schedule_xg")).alias("gap")))


def approx_distinct_players(spark: SparkSession, base: str) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct players and matches per league and season."""
    pm = MatchData(spark, base).player_match
    return (pm.groupBy("league", "season")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("player_id", DISTINCT_RSD).alias("players"),
                 F.approx_count_distinct("match_ref", DISTINCT_RSD).alias("matches")))


def approx_player_npxg_quantiles(spark: SparkSession, base: str,
                                 min_minutes: int = 900) -> DataFrame:
    """Quantiles of players' non-penalty xG per 90 within a 1e-4 rank error."""
    apps = MatchData(spark, base).appearances_by("player_id").where(F.col("npxg").isNotNull())
    rates = (apps.groupBy("league", "season", "player_id")
             .agg(F.sum("npxg").alias("_npxg"), F.sum("minutes").alias("_min"))
             .where(F.col("_min") >= min_minutes)
             .withColumn("rate", F.lit(90.0) * F.col("_npxg") / F.col("_min")))
    q = approx_quantiles(rates, "rate", [0.5, 0.9, 0.99], by=["league", "season"])
    return q.select("league", "season", F.col("n").alias("players"),
                    F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                    F.col("_q")[2].alias("q99"))


# Reference SQL (DuckDB dialect) stating what the player jobs return.
APPEARANCES_CTE = """
latest_appearances AS (
  SELECT * FROM player_match
  QUALIFY row_number() OVER (PARTITION BY match_ref, player_id ORDER BY scraped_at DESC) = 1),
appearances AS (
  SELECT * FROM latest_appearances
  WHERE NOT coalesce(minutes < 0 OR minutes > 130, false)
    AND NOT coalesce(shots < 0, false) AND NOT coalesce(touches < 0, false)
    AND NOT coalesce(passes_completed < 0, false) AND NOT coalesce(passes_attempted < 0, false)
    AND NOT coalesce(progressive_passes < 0, false) AND NOT coalesce(pressures < 0, false)
    AND NOT coalesce(defensive_actions < 0, false)
    AND NOT coalesce(passes_completed > passes_attempted, false)
    AND NOT coalesce(xg < 0, false) AND NOT coalesce(npxg < 0, false)
    AND NOT coalesce(npxg > xg, false))"""

TEAM_MINUTES_CHECK_SQL = f"""
WITH {APPEARANCES_CTE},
per_team AS (
  SELECT match_ref, team, min(date) AS date, count(*) AS players,
         count(*) FILTER (WHERE starter) AS starters, sum(minutes)::BIGINT AS minutes
  FROM appearances GROUP BY match_ref, team)
SELECT *, (count(*) OVER (PARTITION BY match_ref)) > 1 AS opponent_present,
       starters = 11 AND minutes BETWEEN 900 AND 1100
         AND (count(*) OVER (PARTITION BY match_ref)) > 1 AS ok
FROM per_team"""

PLAYER_PER90_RATES_SQL = f"""
WITH {APPEARANCES_CTE}
SELECT player_id, season, count(*) AS appearances, sum(minutes)::BIGINT AS minutes,
       90 * sum(xg) / nullif(sum(minutes) FILTER (WHERE xg IS NOT NULL), 0) AS xg_per90,
       90 * sum(progressive_passes)
         / nullif(sum(minutes) FILTER (WHERE progressive_passes IS NOT NULL), 0)
         AS progressive_passes_per90,
       90 * sum(pressures) / nullif(sum(minutes) FILTER (WHERE pressures IS NOT NULL), 0)
         AS pressures_per90,
       90 * sum(defensive_actions)
         / nullif(sum(minutes) FILTER (WHERE defensive_actions IS NOT NULL), 0)
         AS defensive_actions_per90
FROM appearances GROUP BY player_id, season"""

MINUTES_WEIGHTED_STATS_SQL = f"""
WITH {APPEARANCES_CTE}
SELECT match_ref, team, min(league) AS league, min(season) AS season, min(date) AS date,
       min(opponent) AS opponent, min(venue) AS venue, count(*) AS players,
       sum(minutes)::BIGINT AS minutes,
       sum(xg * minutes) / nullif(sum(minutes) FILTER (WHERE xg IS NOT NULL), 0) AS xg_w,
       sum(progressive_passes * minutes)
         / nullif(sum(minutes) FILTER (WHERE progressive_passes IS NOT NULL), 0)
         AS progressive_passes_w,
       sum(pressures * minutes) / nullif(sum(minutes) FILTER (WHERE pressures IS NOT NULL), 0)
         AS pressures_w,
       sum(defensive_actions * minutes)
         / nullif(sum(minutes) FILTER (WHERE defensive_actions IS NOT NULL), 0)
         AS defensive_actions_w
FROM appearances GROUP BY match_ref, team"""

SQUAD_DEPTH_SQL = f"""
WITH {APPEARANCES_CTE},
per_team AS (
  SELECT match_ref, team, min(date) AS date,
         90 * sum(xg) FILTER (WHERE starter)
           / nullif(sum(minutes) FILTER (WHERE starter AND xg IS NOT NULL), 0) AS starter_xg90,
         90 * sum(xg) FILTER (WHERE NOT starter)
           / nullif(sum(minutes) FILTER (WHERE NOT starter AND xg IS NOT NULL), 0) AS bench_xg90
  FROM appearances GROUP BY match_ref, team)
SELECT *, starter_xg90 - bench_xg90 AS depth_gap FROM per_team"""

PLAYER_NAME_COLLISIONS_SQL = """
SELECT player, count(DISTINCT player_id) AS player_ids,
       count(DISTINCT (match_ref, player_id)) AS appearances, count(DISTINCT team) AS teams
FROM player_match GROUP BY player HAVING count(DISTINCT player_id) >= 2"""

TOP_PLAYERS_NPXG_SQL = f"""
WITH {APPEARANCES_CTE},
per_player AS (
  SELECT league, season, player_id, sum(npxg::DECIMAL(18,2))::DOUBLE AS npxg, sum(minutes)::BIGINT AS minutes,
         count(*) AS appearances, arg_max(player, (date, scraped_at)) AS player
  FROM appearances GROUP BY league, season, player_id HAVING sum(npxg) IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY npxg DESC, player_id) AS rank
  FROM per_player)
SELECT league, season, rank::INT AS rank, player_id, player, npxg, minutes, appearances
FROM ranked WHERE rank <= 10"""

PLAYER_FORM_SQL = f"""
WITH {APPEARANCES_CTE}
SELECT match_ref, player_id, date, team,
       CAST(count(*) OVER w AS INTEGER) AS n_prior,
       avg(minutes) OVER w AS minutes_form, avg(xg) OVER w AS xg_form,
       avg(progressive_passes) OVER w AS progressive_passes_form,
       avg(pressures) OVER w AS pressures_form,
       avg(defensive_actions) OVER w AS defensive_actions_form
FROM appearances
WINDOW w AS (PARTITION BY player_id ORDER BY date, match_ref
             ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

PLAYER_VENUE_SPLITS_SQL = f"""
WITH {APPEARANCES_CTE},
days AS (
  SELECT *, date_diff('day', DATE '1970-01-01', date) AS day_no,
         CASE WHEN venue = 'Home' THEN xg END AS home_xg,
         CASE WHEN venue = 'Away' THEN xg END AS away_xg
  FROM appearances)
SELECT match_ref, player_id, date, venue,
       avg(home_xg) OVER w AS prior_home_xg, count(home_xg) OVER w AS prior_home_n,
       avg(away_xg) OVER w AS prior_away_xg, count(away_xg) OVER w AS prior_away_n
FROM days
WINDOW w AS (PARTITION BY player_id ORDER BY day_no
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

PLAYER_TRANSFERS_SQL = f"""
WITH {APPEARANCES_CTE},
ordered AS (
  SELECT player_id, team, date,
         lag(team) OVER w AS from_team, lag(date) OVER w AS last_date_from
  FROM appearances
  WINDOW w AS (PARTITION BY player_id ORDER BY date, match_ref))
SELECT player_id, from_team, last_date_from, team AS to_team, date AS first_date_to
FROM ordered
WHERE from_team IS NOT NULL AND from_team <> team"""

XG_SOURCE_AGREEMENT_SQL = f"""
WITH {APPEARANCES_CTE},
{TEAM_XG_CTE},
per_team AS (
  SELECT match_ref, team, min(date) AS date, sum(xg) AS player_xg
  FROM appearances GROUP BY match_ref, team)
SELECT p.match_ref, p.team, p.date, t.game_id, p.player_xg, t.xg_for AS schedule_xg,
       p.player_xg - t.xg_for AS gap
FROM per_team p JOIN team_xg t ON t.team = p.team AND t.date = p.date"""


LINEUP_FORM_SQL = f"""
WITH {APPEARANCES_CTE},
formed AS (
  SELECT *, count(*) OVER earlier AS n_prior, avg(minutes) OVER earlier AS m, avg(xg) OVER earlier AS x,
         avg(progressive_passes) OVER earlier AS p, avg(pressures) OVER earlier AS r,
         avg(defensive_actions) OVER earlier AS d
  FROM appearances
  WINDOW earlier AS (PARTITION BY player_id ORDER BY date, match_ref ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT match_ref, team, min(league) AS league, min(season) AS season, min(date) AS date,
       min(opponent) AS opponent, min(venue) AS venue, count(*) AS starters,
       count(*) FILTER (WHERE n_prior > 0) AS known,
       sum(x * m) / nullif(sum(m) FILTER (WHERE x IS NOT NULL), 0) AS xg_lineup,
       sum(p * m) / nullif(sum(m) FILTER (WHERE p IS NOT NULL), 0) AS progressive_passes_lineup,
       sum(r * m) / nullif(sum(m) FILTER (WHERE r IS NOT NULL), 0) AS pressures_lineup,
       sum(d * m) / nullif(sum(m) FILTER (WHERE d IS NOT NULL), 0) AS defensive_actions_lineup
FROM formed WHERE starter GROUP BY match_ref, team"""

WORKLOAD_SQL = f"""
WITH {APPEARANCES_CTE},
sides AS (
  SELECT match_ref, team, min(date) AS date, min(venue) AS venue, count(*) FILTER (WHERE starter) AS starters
  FROM appearances GROUP BY match_ref, team),
starter_load AS (
  SELECT s.match_ref, s.team, s.player_id, coalesce(sum(e.minutes), 0) AS played
  FROM appearances s LEFT JOIN appearances e
    ON e.player_id = s.player_id AND date_diff('day', e.date, s.date) BETWEEN 1 AND 28
  WHERE s.starter GROUP BY s.match_ref, s.team, s.player_id),
loads AS (SELECT match_ref, team, avg(played) AS starter_minutes FROM starter_load GROUP BY match_ref, team)
SELECT s.match_ref, s.team, s.date, s.venue,
       CAST(min(date_diff('day', e.date, s.date)) AS INTEGER) AS rest_days,
       count(DISTINCT e.match_ref) FILTER (WHERE date_diff('day', e.date, s.date) <= 28) AS recent_matches,
       s.starters, any_value(l.starter_minutes) AS starter_minutes
FROM sides s LEFT JOIN sides e ON e.team = s.team AND e.date < s.date
LEFT JOIN loads l ON l.match_ref = s.match_ref AND l.team = s.team
GROUP BY s.match_ref, s.team, s.date, s.venue, s.starters"""
