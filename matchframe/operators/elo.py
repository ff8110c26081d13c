"""Elo ratings: a sequential recurrence, parallel across independent groups.

A match's pre-match ratings depend on every earlier match of both teams, so
no window function expresses Elo.  Teams that never meet, directly or
through a chain of opponents, never influence each other, so the matches
are split by connected component (found with iterative min-label
propagation in DataFrames) of the leagues linked by shared teams, or of the
team graph when no league is given; they are range-partitioned by component and
sorted by (date, match_id) inside each partition.  ``mapInPandas`` then
streams each partition's Arrow batches in order, keeping only the current
rating of each team in memory: the state is bounded by the number of teams,
never by the number of matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.session import ensure_checkpoint_dir

# Rating rule: every team starts at 1500, K factor 20, logistic scale 400,
# draw scores 0.5, no home advantage.
START_RATING = 1500.0
K_FACTOR = 20.0
SCALE = 400.0
SCORES = {"H": 1.0, "D": 0.5, "A": 0.0}

# Propagation rounds between lineage cuts.
CHECKPOINT_EVERY = 4

ELO_SCHEMA = ("_component long, _seq long, match_id string, date date, home_team string, "
              "away_team string, result string, home_elo double, away_elo double, "
              "home_expected double, home_post double, away_post double")


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for an undirected graph, by min-label propagation.

    ``nodes`` has a string column ``node``; ``edges`` has ``a`` and ``b``.
    Each round every node takes the least label among itself and its
    neighbours; rounds stop when no label changes, after as many rounds as
    the graph's diameter.
    """
    spark = nodes.sparkSession
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = (edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
             .distinct().cache())
    labels = (nodes.where(F.col("node").isNotNull()).distinct()
              .select("node", F.xxhash64("node").alias("label")))
    round_no = 0
    while True:
        round_no += 1
        proposals = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                     .groupBy("a").agg(F.min("label").alias("_best")))
        updated = (labels.join(proposals, labels["node"] == proposals["a"], "left")
                   .select("node", F.least("label", F.coalesce("_best", "label")).alias("label")))
        if round_no % CHECKPOINT_EVERY == 0:
            ensure_checkpoint_dir(spark)
            updated = updated.checkpoint()
        else:
            updated = updated.cache()
        # A full count (not limit(1)) computes every partition of the
        # cached round, so releasing the previous round costs no recompute.
        changed = (updated.join(labels.withColumnRenamed("label", "_old"), "node")
                   .agg(F.count(F.when(F.col("label") != F.col("_old"), 1)).alias("n"))
                   .first()["n"])
        labels.unpersist()
        labels = updated
        if changed == 0:
            break
    edges.unpersist()
    return labels.withColumnRenamed("label", "component")


def team_components(matches: DataFrame) -> DataFrame:
    """(team, component): teams linked by playing each other."""
    sides = matches.select(F.col("home_team").alias("a"), F.col("away_team").alias("b"))
    nodes = sides.select(F.explode(F.array("a", "b")).alias("node"))
    return connected_labels(nodes, sides).withColumnRenamed("node", "team")


def league_components(matches: DataFrame) -> DataFrame:
    """(league, component): leagues linked by a team that played in both.

    Every team's matches lie in the leagues of one component, so rating a
    whole component in one ordered stream gives each team's true rating
    history; the graph has one node per league, so it converges in a round
    or two however many matches there are.
    """
    member = (matches
              .select("league", F.explode(F.array("home_team", "away_team")).alias("team"))
              .where(F.col("team").isNotNull() & F.col("league").isNotNull())
              .distinct())
    other = member.select("team", F.col("league").alias("b"))
    links = (member.join(other, "team").where(F.col("league") < F.col("b"))
             .select(F.col("league").alias("a"), "b"))
    nodes = member.select(F.col("league").alias("node"))
    return connected_labels(nodes, links).withColumnRenamed("node", "league")


def rating_stream(start: float = START_RATING, k: float = K_FACTOR, scale: float = SCALE,
                  scores: dict[str, float] | None = None):
    """Build the per-partition function that applies the rating rule.

    Built by a factory so the function travels to Python workers by value
    and needs nothing but pandas there.
    """
    points = dict(SCORES if scores is None else scores)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, float] = {}
        for batch in batches:
            home_elo, away_elo, expected, home_post, away_post = [], [], [], [], []
            for home, away, result in zip(batch["home_team"], batch["away_team"],
                                          batch["result"]):
                rh = ratings.get(home, start)
                ra = ratings.get(away, start)
                exp_h = 1.0 / (1.0 + 10.0 ** ((ra - rh) / scale))
                score = points.get(result)
                if score is not None:
                    delta = k * (score - exp_h)
                    ratings[home] = rh + delta
                    ratings[away] = ra - delta
                home_elo.append(rh)
                away_elo.append(ra)
                expected.append(exp_h)
                home_post.append(ratings.get(home, rh))
                away_post.append(ratings.get(away, ra))
            yield batch.assign(home_elo=home_elo, away_elo=away_elo, home_expected=expected,
                               home_post=home_post, away_post=away_post)

    return apply


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Pre-match ratings for every matches row, plus internal ordering columns.

    With a ``league`` column, matches are grouped by components of leagues
    that share teams (few nodes, few rounds); without one, by components of
    the team graph.

    Returns the match columns with ``home_elo``, ``away_elo``,
    ``home_expected``, the post-match ratings and ``_component``/``_seq``
    (position within the component's order).
    """
    if "league" in matches.columns:
        matches = matches.select("match_id", "date", "home_team", "away_team", "result",
                                 "league").cache()
        comps = league_components(matches)
        rows = matches.join(comps.withColumnRenamed("component", "_component"), "league", "left")
    else:
        matches = matches.select("match_id", "date", "home_team", "away_team", "result").cache()
        comps = team_components(matches)
        rows = (matches
                .join(comps.select(F.col("team").alias("home_team"),
                                   F.col("component").alias("_component")), "home_team", "left"))
    rows = rows.withColumn("_component", F.coalesce("_component", F.lit(0).cast("long")))
    # One range partition per component, so independent components are rated
    # in parallel; an explicit count keeps adaptive execution from merging
    # small components into one task.
    n_components = max(1, comps.select("component").distinct().count())
    ordered = (rows.repartitionByRange(n_components, "_component")
               .sortWithinPartitions("_component", "date", "match_id")
               .withColumn("_seq", F.monotonically_increasing_id()))
    ordered = ordered.select("_component", "_seq", "match_id", "date", "home_team",
                             "away_team", "result",
                             F.lit(None).cast("double").alias("home_elo"),
                             F.lit(None).cast("double").alias("away_elo"),
                             F.lit(None).cast("double").alias("home_expected"),
                             F.lit(None).cast("double").alias("home_post"),
                             F.lit(None).cast("double").alias("away_post"))
    return ordered.mapInPandas(rating_stream(), ELO_SCHEMA)
