"""Canonical teams for names without an alias, inferred from the fixtures they played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.reconcile import canonical_names, unmapped_names


def fixture_opponents(schedule: DataFrame) -> DataFrame:
    """``date, side, team, opponent``: whom a team met on a day, once however often."""
    return (schedule.where("is_result")
            .select(F.to_date("date").alias("date"), F.inline(F.array(
                F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team"),
                         F.col("away_team").alias("opponent")),
                F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team"),
                         F.col("home_team").alias("opponent")))))
            .distinct())


def suggest_aliases(results: DataFrame, aliases: DataFrame, schedule: DataFrame) -> DataFrame:
    """``alias, team, matches, results_rows, best`` for every name without an alias.

    A results row whose other side is known points to that side's opponents on
    the day. ``matches`` counts the rows that point to ``team``, ``results_rows``
    all rows that hold the name; ``best`` marks the teams with most matches. A
    name that points nowhere has one row without a team. Spelling plays no part.
    """
    unmapped = unmapped_names(results, aliases).where("name <> ''").select(F.col("name").alias("alias"))
    held = (results.select(F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("alias"))
            .groupBy("alias").agg(F.count("*").alias("results_rows")))
    # Rows that say the same are counted before they meet the schedule.
    clues = (canonical_names(results, aliases)
             .where(F.col("home_canon").isNull() != F.col("away_canon").isNull())
             .select("date", F.when(F.col("home_canon").isNull(), "away").otherwise("home").alias("side"),
                     F.coalesce("home_canon", "away_canon").alias("team"),
                     F.when(F.col("home_canon").isNull(), F.col("home_team")).otherwise(F.col("away_team"))
                     .alias("alias"))
             .groupBy("date", "side", "team", "alias").agg(F.count("*").alias("rows")))
    pointed = (clues.join(fixture_opponents(schedule), ["date", "side", "team"])
               .groupBy("alias", F.col("opponent").alias("team")).agg(F.sum("rows").alias("matches")))
    most = pointed.groupBy("alias").agg(F.max("matches").alias("most"))
    matches = F.coalesce("matches", F.lit(0))
    return (unmapped.join(held, "alias").join(pointed, "alias", "left").join(most, "alias", "left")
            .select("alias", "team", matches.alias("matches"), "results_rows",
                    (F.col("team").isNotNull() & (matches == F.coalesce("most", F.lit(-1)))).alias("best")))
