"""xG schedule scrapes: one row per fixture per scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEDULE_COLUMNS = ("game_id", "league", "season", "date", "home_team", "away_team",
                    "home_goals", "away_goals", "home_xg", "away_xg", "is_result",
                    "scraped_at")


def latest_per_key(df: DataFrame, keys: list[str], order_col: str,
                   columns: tuple[str, ...]) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    A grouped ``max_by`` rather than a ranking window: it combines map-side,
    so a key repeated in a third of all rows still reaches the shuffle as one
    row per map task.  Rows tied on the order column must be identical.
    """
    payload = [c for c in columns if c not in keys]
    return (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), F.col(order_col)).alias("_row"))
              .select(*[F.col(k) for k in keys],
                      *[F.col(f"_row.{c}").alias(c) for c in payload])
              .select(*columns))


def current_schedule(xg_schedule: DataFrame) -> DataFrame:
    """One row per game_id: the row of its latest scrape, columns unchanged."""
    return latest_per_key(xg_schedule, ["game_id"], "scraped_at", SCHEDULE_COLUMNS)


def played(schedule: DataFrame) -> DataFrame:
    """Played games only."""
    return schedule.where(F.col("is_result"))


def unplayed(schedule: DataFrame) -> DataFrame:
    """Fixtures not yet played."""
    return schedule.where(~F.col("is_result"))


def schedule_revisions(xg_schedule: DataFrame) -> DataFrame:
    """Games scraped more than once whose scrapes differ in content.

    Repeats of one (game_id, scraped_at) count once.  Reports the first and
    last scrape's date and xG and whether they changed.
    """
    content = [c for c in SCHEDULE_COLUMNS if c not in ("game_id", "scraped_at")]
    scrapes = xg_schedule.select(*SCHEDULE_COLUMNS).dropDuplicates(["game_id", "scraped_at"])
    row = F.struct(*content)
    agg = (scrapes.groupBy("game_id")
           .agg(F.count(F.lit(1)).alias("scrapes"),
                F.min("scraped_at").alias("first_scraped_at"),
                F.max("scraped_at").alias("last_scraped_at"),
                F.min_by(row, "scraped_at").alias("_first"),
                F.max_by(row, "scraped_at").alias("_last"),
                F.min(F.to_json(row)).alias("_lo"),
                F.max(F.to_json(row)).alias("_hi")))
    return (agg.where((F.col("scrapes") >= 2) & (F.col("_lo") != F.col("_hi")))
            .select("game_id", "scrapes", "first_scraped_at", "last_scraped_at",
                    F.col("_first.date").alias("first_date"),
                    F.col("_last.date").alias("last_date"),
                    F.col("_first.home_xg").alias("first_home_xg"),
                    F.col("_last.home_xg").alias("last_home_xg"),
                    F.col("_first.away_xg").alias("first_away_xg"),
                    F.col("_last.away_xg").alias("last_away_xg"),
                    (~F.col("_first.date").eqNullSafe(F.col("_last.date"))).alias("date_changed"),
                    (~(F.col("_first.home_xg").eqNullSafe(F.col("_last.home_xg"))
                       & F.col("_first.away_xg").eqNullSafe(F.col("_last.away_xg"))))
                    .alias("xg_changed")))


def postponed_games(xg_schedule: DataFrame) -> DataFrame:
    """Games with an unplayed scrape on a different day than their played one.

    planned_date is the day of the latest-scraped unplayed row, played_date
    of the latest-scraped played row.
    """
    day = F.to_date("date")
    per_game = (xg_schedule.groupBy("game_id")
                .agg(F.max_by(F.struct("league", "season", "home_team", "away_team"),
                              "scraped_at").alias("_id"),
                     F.max_by(F.when(~F.col("is_result"), day),
                              F.when(~F.col("is_result"), F.col("scraped_at"))).alias("planned_date"),
                     F.max_by(F.when(F.col("is_result"), day),
                              F.when(F.col("is_result"), F.col("scraped_at"))).alias("played_date"),
                     F.min(F.when(~F.col("is_result"), day)).alias("_first_unplayed"),
                     F.max(F.when(~F.col("is_result"), day)).alias("_last_unplayed")))
    return (per_game
            .where(F.col("played_date").isNotNull()
                   & ((F.col("_first_unplayed") != F.col("played_date"))
                      | (F.col("_last_unplayed") != F.col("played_date"))))
            .select("game_id", "_id.league", "_id.season", "_id.home_team", "_id.away_team",
                    "planned_date", "played_date",
                    F.datediff("played_date", "planned_date").alias("days_moved")))
