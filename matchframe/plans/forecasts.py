"""Forecasts judged as they would have been made, and forecasts of whole seasons."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.columns import CLASSES, overround_probabilities
from matchframe.operators.metrics import known_result
from matchframe.operators.nested_logistic import fit_nested, own_period_chances
from matchframe.operators.projection import project_seasons
from matchframe.operators.teams import season_table
from matchframe.plans.models import PROBS, TEAM_SET, ModelData, fixture_chances
from matchframe.session import materialize
from matchframe.sources.schedule import unplayed

ODDS = ("B365H", "B365D", "B365A")
BOOK = ("book_home", "book_draw", "book_away")


def _result_class() -> Column:
    return F.array_position(F.array(*map(F.lit, CLASSES)), F.col("result")).cast("int") - 1


def walk_forward(features: DataFrame) -> DataFrame:
    """Feature rows of every month that can be predicted, with probabilities from earlier months.

    ``period`` numbers the calendar months. The models of all months are fitted
    together, one pass over the rows a step; the driver sees one row per month.
    """
    rows = materialize(features.where(F.col("xg_diff_5").isNotNull()).withColumns(
        {"month": F.trunc("date", "month"), "period": F.year("date") * 12 + F.month("date"), "class": _result_class()}))
    train = rows.where(known_result()).select("period", "class", *TEAM_SET)
    months = (rows.groupBy("period").agg(*[F.count(F.when(F.col("result") == c, 1)).alias(c) for c in CLASSES])
              .orderBy("period").collect())
    before = accumulate((tuple(m[c] for c in CLASSES) for m in months),
                        lambda a, b: tuple(x + y for x, y in zip(a, b)), initial=(0,) * len(CLASSES))
    sizes = {m.period: sum(counts) for m, counts in zip(months, before) if all(counts)}
    models = fit_nested(train, TEAM_SET, list(sizes), (1.0,)) if sizes else {}
    trained = features.sparkSession.createDataFrame(list(sizes.items()), "period int, n_train long")
    chances = own_period_chances(rows.join(F.broadcast(trained), "period"), TEAM_SET, models)
    book = overround_probabilities(*map(F.col, ODDS))
    return chances.withColumns({**{p: F.get("chances", F.lit(k)) for k, p in enumerate(PROBS)},
                                **{b: book[p] for b, p in zip(BOOK, PROBS)}})


def walk_forward_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every past match predicted by the model refitted each month on earlier months only.

    A month whose earlier matches lack one of the three results isn't predicted.
    """
    return walk_forward(ModelData(spark, base).features).select(
        "match_id", "league", "season", "date", "result", "month", "n_train", *PROBS, *BOOK)


def value_bets(predicted: DataFrame) -> DataFrame:
    """Returns per league and season of one unit on each outcome that the model holds to be underpriced.

    ``predicted`` has the probabilities, the three odds and the result. An outcome
    is backed when its probability times its odds exceeds 1.
    """
    backed = [F.col(p) * F.col(odd) > 1 for p, odd in zip(PROBS, ODDS)]
    won = [b & (F.col("result") == c) for b, c in zip(backed, CLASSES)]
    total = lambda columns: sum(columns[1:], columns[0])
    rows = predicted.where(known_result() & F.col("book_home").isNotNull())
    return (rows.groupBy("league", "season")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum(total([b.cast("long") for b in backed])).alias("bets"),
                 F.sum(total([w.cast("long") for w in won])).alias("won"),
                 F.sum(total([F.when(w, F.col(odd)).otherwise(0.0) for w, odd in zip(won, ODDS)])).alias("returns"))
            .withColumn("profit", F.col("returns") - F.col("bets"))
            .select("league", "season", "matches", "bets", "won", "profit",
                    F.try_divide("profit", "bets").alias("roi")))


def value_bet_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What backing the monthly refitted model against the bookmaker would have returned."""
    return value_bets(walk_forward(ModelData(spark, base).features))


def season_projection(spark: SparkSession, base: str) -> DataFrame:
    """Final table of every unfinished season, from the predicted outcomes of its remaining fixtures.

    A fixture without a prediction takes the shares of the three results among the
    model's training rows; without any training row, all three are equally likely.
    """
    data = ModelData(spark, base)
    train = data.stable_features.where(known_result() & F.col("xg_diff_5").isNotNull())
    counts = train.agg(*[F.count(F.when(F.col("result") == c, 1)).alias(c) for c in CLASSES]).first()
    shares = [counts[c] / sum(counts) if sum(counts) else 1 / len(CLASSES) for c in CLASSES]
    fixtures = (unplayed(data.schedule).select("game_id", "league", "season", "home_team", "away_team")
                .join(fixture_chances(data).select("game_id", *PROBS), "game_id", "left")
                .withColumns({p: F.coalesce(p, F.lit(share)) for p, share in zip(PROBS, shares)}))
    return project_seasons(season_table(data.schedule), materialize(fixtures))
