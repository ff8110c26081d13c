"""Scoring three-class outcome forecasts (home win, draw, away win)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.functions.columns import PROB_FLOOR


def row_log_loss(p_home: Column, p_draw: Column, p_away: Column, result: Column) -> Column:
    """-ln of the probability given to what happened, floored at 1e-15."""
    p = (F.when(result == "H", p_home).when(result == "D", p_draw)
          .when(result == "A", p_away))
    return -F.log(F.greatest(p, F.lit(PROB_FLOOR)))


def row_brier(p_home: Column, p_draw: Column, p_away: Column, result: Column) -> Column:
    """Sum over the three classes of (p - indicator)^2; ranges 0 to 2."""
    def term(p: Column, cls: str) -> Column:
        return F.pow(p - F.when(result == cls, 1.0).otherwise(0.0), 2)
    return term(p_home, "H") + term(p_draw, "D") + term(p_away, "A")


def likeliest(p_home: Column, p_draw: Column, p_away: Column) -> Column:
    """The most probable class, ties resolved H, then D, then A."""
    return (F.when((p_home >= p_draw) & (p_home >= p_away), "H")
             .when(p_draw >= p_away, "D").otherwise("A"))


def row_correct(p_home: Column, p_draw: Column, p_away: Column, result: Column) -> Column:
    return F.when(likeliest(p_home, p_draw, p_away) == result, 1.0).otherwise(0.0)


def score_aggregates(p_home: str = "p_home", p_draw: str = "p_draw",
                     p_away: str = "p_away", result: str = "result") -> list[Column]:
    """n, log_loss, brier and accuracy as aggregate expressions."""
    ph, pd, pa, r = F.col(p_home), F.col(p_draw), F.col(p_away), F.col(result)
    return [F.count(F.lit(1)).alias("n"),
            F.avg(row_log_loss(ph, pd, pa, r)).alias("log_loss"),
            F.avg(row_brier(ph, pd, pa, r)).alias("brier"),
            F.avg(row_correct(ph, pd, pa, r)).alias("accuracy")]


def score(df: DataFrame, by: list[str] | None = None, **cols: str) -> DataFrame:
    """Score forecast rows, overall or per group."""
    aggs = score_aggregates(**cols)
    return df.groupBy(*(by or [])).agg(*aggs)


def known_result() -> Column:
    return F.col("result").isin("H", "D", "A")
