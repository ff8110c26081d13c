"""As-of lookups (form before a fixture, last rows before a match) against loops."""

import pandas as pd
import pytest

from matchframe.plans import matches, teams
from tests import brute
from tests.helpers import sf


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upcoming_fixture_form(spark, folder):
    base = sf(folder)
    txg = brute.team_xg(base)
    txg["diff"] = txg["xg_for"] - txg["xg_against"]
    got = teams.upcoming_fixture_features(spark, base).toPandas()
    assert got["game_id"].is_unique
    cur = brute.current_schedule(base)
    assert len(got) == int((~cur["is_result"]).sum())
    by_team = {t: g.sort_values(["date", "game_id"]) for t, g in txg.groupby("team")}

    def form(team, day):
        g = by_team.get(team)
        if g is None:
            return None
        prior = g[g["date"] < day]
        if prior.empty:
            return None
        # Ties at the window's edge are left open; skip them.
        if len(prior) > 5 and prior["date"].iloc[-5] == prior["date"].iloc[-6]:
            return "open"
        return prior["diff"].iloc[-5:].mean()

    for r in got.itertuples():
        for team, value in ((r.home_team, r.home_form), (r.away_team, r.away_form)):
            want = form(team, r.date)
            if want == "open":
                continue
            if want is None:
                assert pd.isna(value)
            else:
                assert value == pytest.approx(want, abs=1e-9)


def test_prior_matches_brute_force(spark):
    base = sf("sf0.01")
    txg = brute.team_xg(base)
    feats = matches.build_rolling_features(spark, base).where("xg_diff_5 is not null").toPandas()
    got = matches.prior_matches(spark, base).toPandas()
    expected = []
    for r in feats.itertuples():
        for side, team in (("home", r.home_team), ("away", r.away_team)):
            prior = (txg[(txg["team"] == team) & (txg["date"] < r.date)]
                     .sort_values(["date", "game_id"], ascending=False).head(5))
            for rank, p in enumerate(prior.itertuples(), start=1):
                expected.append((r.match_id, side, rank, p.game_id, p.xg_for))
    actual = sorted(zip(got["match_id"], got["side"], got["rank"], got["source_game_id"],
                        got["xg_for"]))
    assert actual == sorted(expected)
