"""Final league tables from the chances of the fixtures still to be played."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 40_000  # the error of a chance is then 0.0025 at most, as a standard deviation
BLOCK = 2_000

_COLUMNS = ("league string, season string, team string, points long, remaining long, expected_points double, "
            "mean_position double, p_top double")


def _play_out(key: tuple, teams: pd.DataFrame, fixtures: pd.DataFrame) -> pd.DataFrame:
    """One league season, its remaining fixtures drawn ``DRAWS`` times."""
    teams = teams.sort_values("team", ignore_index=True)
    fixtures = fixtures.sort_values("game_id", ignore_index=True)
    places = pd.Index(teams["team"])
    home, away = places.get_indexer(fixtures["home_team"]), places.get_indexer(fixtures["away_team"])
    win, draw, loss = (fixtures[c].to_numpy(float) for c in ("p_home", "p_draw", "p_away"))
    size, points = len(teams), teams["points"].to_numpy(np.int64)
    side = np.eye(size, dtype=np.float32)
    random = np.random.default_rng(zlib.crc32("\n".join(key).encode()))
    positions, top = np.zeros(size), np.zeros(size)
    for _ in range(DRAWS // BLOCK):
        chance = random.random((BLOCK, len(fixtures)))
        home_points = np.where(chance < win, 3, np.where(chance < win + draw, 1, 0)).astype(np.float32)
        away_points = np.where(chance < win, 0, np.where(chance < win + draw, 1, 3)).astype(np.float32)
        final = points + (home_points @ side[home] + away_points @ side[away]).astype(np.int64)
        # A team's position is 1 plus the number of teams above it.
        order = np.sort(final, axis=1)
        for k in range(size):
            above = size - (order <= final[:, k : k + 1]).sum(axis=1)
            positions[k] += (above + 1).sum()
            top[k] += (above == 0).sum()
    expected = (points + np.bincount(home, 3 * win + draw, minlength=size)
                + np.bincount(away, 3 * loss + draw, minlength=size))
    remaining = np.bincount(home, minlength=size) + np.bincount(away, minlength=size)
    return pd.DataFrame({"league": key[0], "season": key[1], "team": teams["team"], "points": points,
                         "remaining": remaining, "expected_points": expected,
                         "mean_position": positions / DRAWS, "p_top": top / DRAWS})


def project_seasons(standings: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Expected points, mean final position and chance of finishing top of every team.

    ``standings`` has league, season, team and points; ``fixtures`` has game_id,
    league, season, home_team, away_team and p_home, p_draw and p_away, which sum
    to 1. Seasons without fixtures are finished and have no rows; a team without
    points so far begins with 0. Fixtures are independent. Teams level at the top
    all count as top. The draws follow from the names of league and season, so
    reruns agree. A task holds one league season: its teams and fixtures, whose
    number the competition's format bounds.
    """
    keys = ["league", "season"]
    sides = fixtures.select(*keys, F.explode(F.array("home_team", "away_team")).alias("team"), F.lit(0).alias("points"))
    open_seasons = fixtures.select(*keys).distinct()
    teams = (standings.select(*keys, "team", "points").join(open_seasons, keys, "left_semi").union(sides)
             .groupBy(*keys, "team").agg(F.sum("points").cast("long").alias("points")))
    fixtures = fixtures.toDF(*fixtures.columns)  # columns of its own, as both sides come from one table
    return teams.groupBy(*keys).cogroup(fixtures.groupBy(*keys)).applyInPandas(_play_out, _COLUMNS)
