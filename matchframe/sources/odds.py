"""Odds of every bookmaker in the results files, whatever columns a file has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.columns import clean_double
from matchframe.sources.results import (ParsedResults, file_header, latest_fetches, parse_fetches)

ODDS_COLUMNS = ("league", "season", "date", "home_team", "away_team", "result", "bookmaker",
                "odds_home", "odds_draw", "odds_away")


def bookmakers(header: Column) -> Column:
    """Names that a header has with all three endings H, D and A, and where these columns stand (from 1)."""
    place = lambda name, ending: F.array_position(header, F.concat(name, F.lit(ending))).cast("int")
    names = F.array_distinct(F.transform(
        F.filter(header, lambda c: c.endswith("H") & (F.length(c) > 1)),
        lambda c: F.substring(c, F.lit(1), F.length(c) - 1)))
    found = F.transform(names, lambda name: F.struct(
        name.alias("bookmaker"), place(name, "H").alias("home"), place(name, "D").alias("draw"),
        place(name, "A").alias("away")))
    return F.filter(found, lambda b: (b.draw > 0) & (b.away > 0))


def market_odds(result_files: DataFrame, league_codes: DataFrame) -> ParsedResults:
    """One row per results line and bookmaker with at least one odd, and the quarantined lines.

    The columns are found once per file, before its lines are split; a new
    bookmaker in later files appears by itself.
    """
    fetches = latest_fetches(result_files).withColumn("bookmakers", bookmakers(file_header(F.col("content"))))
    parsed = parse_fetches(fetches, league_codes, extra=("fields", "bookmakers"))
    odd = lambda place: clean_double(F.get("fields", F.col(place) - 1))
    rows = (parsed.results
            .select("league", "season", "date", "home_team", "away_team", "result", "fields", F.inline("bookmakers"))
            .withColumns({"odds_home": odd("home"), "odds_draw": odd("draw"), "odds_away": odd("away")})
            .where(F.coalesce("odds_home", "odds_draw", "odds_away").isNotNull())
            .select(*ODDS_COLUMNS))
    return ParsedResults(rows, parsed.quarantine)
