"""Aggregate jobs against their reference SQL, run in DuckDB on the same tables."""

import pytest

from matchframe.plans import players, shots, teams
from tests.helpers import assert_same_rows, duck, sf

CASES = [
    (shots.shot_finishing, shots.SHOT_FINISHING_SQL, ("shots",)),
    (shots.shot_profile, shots.SHOT_PROFILE_SQL, ("shots",)),
    (shots.shot_map_grid, shots.SHOT_MAP_GRID_SQL, ("shots",)),
    (shots.xg_timeline, shots.XG_TIMELINE_SQL, ("shots",)),
    (shots.shot_xg_reconciliation, shots.SHOT_XG_RECONCILIATION_SQL, ("shots", "xg_schedule")),
    (teams.ingest_xg_schedule, teams.CURRENT_SCHEDULE_SQL, ("xg_schedule",)),
    (teams.build_team_xg, teams.TEAM_XG_SQL, ("xg_schedule",)),
    (teams.team_rolling_form, teams.TEAM_ROLLING_FORM_SQL, ("xg_schedule",)),
    (teams.team_lag, teams.TEAM_LAG_SQL, ("xg_schedule",)),
    (teams.team_form_by_season, teams.TEAM_FORM_BY_SEASON_SQL, ("xg_schedule",)),
    (teams.season_xg_table, teams.SEASON_XG_TABLE_SQL, ("xg_schedule",)),
    (teams.team_season_form_table, teams.TEAM_SEASON_FORM_SQL, ("xg_schedule",)),
    (teams.postponed_games, teams.POSTPONED_GAMES_SQL, ("xg_schedule",)),
    (teams.schedule_revisions, teams.SCHEDULE_REVISIONS_SQL, ("xg_schedule",)),
    (players.team_minutes_check, players.TEAM_MINUTES_CHECK_SQL, ("player_match",)),
    (players.player_per90_rates, players.PLAYER_PER90_RATES_SQL, ("player_match",)),
    (players.minutes_weighted_stats, players.MINUTES_WEIGHTED_STATS_SQL, ("player_match",)),
    (players.squad_depth, players.SQUAD_DEPTH_SQL, ("player_match",)),
    (players.player_name_collisions, players.PLAYER_NAME_COLLISIONS_SQL, ("player_match",)),
    (players.top_players_npxg, players.TOP_PLAYERS_NPXG_SQL, ("player_match",)),
    (players.player_form, players.PLAYER_FORM_SQL, ("player_match",)),
    (players.player_venue_splits, players.PLAYER_VENUE_SPLITS_SQL, ("player_match",)),
    (players.player_transfers, players.PLAYER_TRANSFERS_SQL, ("player_match",)),
    (players.xg_source_agreement, players.XG_SOURCE_AGREEMENT_SQL,
     ("player_match", "xg_schedule")),
    (players.lineup_form_features, players.LINEUP_FORM_SQL, ("player_match",)),
    (players.workload_features, players.WORKLOAD_SQL, ("player_match",)),
    (shots.link_shots_to_players, shots.SHOT_PLAYERS_SQL, ("shots", "player_match")),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, tables):
    base = sf(folder)
    actual = job(spark, base)
    expected = duck(base, sql, tables)
    assert_same_rows(actual, expected, actual.columns)


def test_sorted_team_xg_is_ordered_and_complete(spark):
    base = sf("odd")
    rows = teams.build_team_xg(spark, base, sort=True).collect()
    keys = [(r["date"], r["team"], r["game_id"]) for r in rows]
    assert keys == sorted(keys)
    expected = duck(base, teams.TEAM_XG_SQL, ("xg_schedule",))
    assert_same_rows(teams.build_team_xg(spark, base, sort=True), expected, list(rows[0].asDict()))
