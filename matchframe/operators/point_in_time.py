"""Team form as it could be known on a day: two time axes, game day and scrape time.

Every scrape of a game holds from the day after it was made until the next one
replaces it. Scrapes and questions of a team are merged into one series by day
and swept once, with the team's games as currently known in memory, so there is
no range join and no pair of a match and a scrape is ever built.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions.columns import nan_to_null
from matchframe.operators.form import check_window

KNOWN_FORM_DDL = "team string, date date, known_form double, last_game date, last_scrape date"


def scrape_changes(xg_schedule: DataFrame) -> DataFrame:
    """What each scrape changes for each team: ``team, day, scraped_at, game_id, kick_off, xg_diff``.

    ``day`` is the first day on which the scrape counts, the one after it was
    made (UTC). ``xg_diff`` is null where the team has no countable game any
    more: unplayed, an xG value missing, or now another team's game.
    """
    scrapes = xg_schedule.select(
        "game_id", "scraped_at", "home_team", "away_team", F.to_date("date").alias("kick_off"),
        F.when(F.col("is_result"), nan_to_null(F.col("home_xg")) - nan_to_null(F.col("away_xg"))).alias("diff"),
    ).dropDuplicates(["game_id", "scraped_at"])
    before = Window.partitionBy("game_id").orderBy("scraped_at")
    sides = [F.struct(F.col("home_team").alias("team"), F.col("diff").alias("xg_diff")),
             F.struct(F.col("away_team").alias("team"), (-F.col("diff")).alias("xg_diff"))]
    for side in ("home_team", "away_team"):
        left = ~F.col(f"last_{side}").isin(F.col("home_team"), F.col("away_team"))
        sides.append(F.struct(F.when(left, F.col(f"last_{side}")).alias("team"),
                              F.lit(None).cast("double").alias("xg_diff")))
    return (scrapes
            .withColumns({f"last_{side}": F.lag(side).over(before) for side in ("home_team", "away_team")})
            .select("game_id", "scraped_at", "kick_off",
                    F.date_from_unix_date((F.floor(F.unix_seconds("scraped_at") / 86400) + 1).cast("int")).alias("day"),
                    F.inline(F.array(*sides)))
            .where(F.col("team").isNotNull()))


def _sweep(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Answers in a team's order of days; the games known so far carry over between batches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, games, order = None, {}, []
        for batch in batches:
            answers = []
            for team, day, asks, game, kick_off, diff, scraped in batch.itertuples(index=False, name=None):
                if team != current:
                    current, games, order = team, {}, []
                if asks:
                    # Games of earlier days only, the latest ones first in line.
                    end = bisect_left(order, (day,))
                    used = [games[key[1]] for key in order[max(0, end - window) : end]]
                    answers.append((team, day, sum(u[1] for u in used) / len(used) if used else None,
                                    max((u[0] for u in used), default=None),
                                    max((u[2] for u in used), default=None)))
                    continue
                if game in games:
                    del order[bisect_left(order, (games.pop(game)[0], game))]
                if diff == diff:
                    games[game] = (kick_off, diff, scraped)
                    insort(order, (kick_off, game))
            yield pd.DataFrame(answers, columns=["team", "day", "known_form", "last_game", "last_scrape"]).astype(
                {"known_form": "float64", "last_game": "Int64", "last_scrape": "Int64"})

    return run


def known_form(xg_schedule: DataFrame, probes: DataFrame, window: int = 5) -> DataFrame:
    """``team, date, known_form, last_game, last_scrape`` for every distinct (team, date) of ``probes``.

    ``known_form`` is the mean xG difference of the team's ``window`` latest
    games before the date, as scrapes made before the date (00:00 UTC) describe
    them; null when there is none. ``last_game`` and ``last_scrape`` are the
    latest day of a game and of a scrape behind it, for audits.
    """
    changes = scrape_changes(xg_schedule).select(
        "team", F.unix_date("day").alias("day"), F.lit(False).alias("asks"), "game_id",
        F.unix_date("kick_off").alias("kick_off"), F.coalesce("xg_diff", F.lit(float("nan"))).alias("xg_diff"),
        (F.unix_date("day") - 1).alias("scraped"), "scraped_at")
    asks = (probes.where("team is not null and date is not null").select("team", "date").distinct()
            .select("team", F.unix_date("date").alias("day"), F.lit(True).alias("asks"),
                    F.lit(0).cast("long").alias("game_id"), F.lit(0).alias("kick_off"),
                    F.lit(0.0).alias("xg_diff"), F.lit(0).alias("scraped"),
                    F.lit(None).cast("timestamp").alias("scraped_at")))
    found = (changes.unionByName(asks).repartition("team")
             .sortWithinPartitions("team", "day", "asks", "scraped_at").drop("scraped_at")
             .mapInPandas(_sweep(check_window(window)),
                          "team string, day int, known_form double, last_game int, last_scrape int"))
    day = lambda column: F.date_from_unix_date(column)
    return found.select("team", day("day").alias("date"), "known_form",
                        day("last_game").alias("last_game"), day("last_scrape").alias("last_scrape"))
