"""Physical plans: the era join broadcasts, filters and column pruning reach
the Parquet scans, and only accent folding leaves the JVM among the
read-only jobs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from hoopframe import jobs
from hoopframe.operators.schedule import selected_games
from hoopframe.sources.tables import read_table, restrict_to_keys


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_era_join_broadcasts_with_the_year_range(spark, sf001):
    plan = _plan(jobs.game_teams(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "_homeFrom" in plan and "_awayTill" in plan
    assert "SortMergeJoin" not in plan


def test_view_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.detailed_player_stats(spark, sf001))
    games_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "hometeamId" in line]
    assert games_scan and "attendance" not in games_scan[0] and "arenaId" not in games_scan[0]
    players_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "firstName" in line]
    assert players_scan and "birthDate" not in players_scan[0]


def test_wanted_games_reach_the_page_scan(spark, sf001):
    wanted = selected_games(read_table(spark, sf001, "league_schedule"), dt.date(2027, 1, 9), "tomorrow")
    plan = _plan(restrict_to_keys(read_table(spark, sf001, "game_pages"), wanted, "gameId"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "In(gameId" in pushed[0]


READ_ONLY = [
    "team_season_records", "player_season_averages", "player_career_totals", "scoring_leaders",
    "player_game_highs", "double_doubles", "head_to_head", "home_advantage_by_season", "coach_records",
    "coach_season_records", "arena_attendance", "points_quantiles_by_season", "approx_distinct_players",
    "team_recent_form", "longest_streaks", "back_to_back_games", "rest_days_split", "comeback_wins",
    "overtime_by_season", "player_team_stints", "schedule_window", "schedule_conflicts", "page_outcomes",
    "latest_usable_pages", "fetch_run_report", "live_game_timeline", "game_facts", "team_box_scores",
    "player_box_scores", "player_rejects", "roster_union", "distinct_teams", "first_seen_players",
    "player_profiles", "player_match_split", "clean_player_info", "duplicate_biographies", "game_teams",
    "detailed_games", "detailed_team_stats", "detailed_player_stats", "date_bounds", "team_history_coverage",
    "box_score_consistency", "stat_sanity_violations", "team_line_pairing", "franchise_era_gaps",
    "player_rejects_by_game",
]
USES_PYTHON = {"player_profiles", "clean_player_info"}


@pytest.mark.parametrize("name", READ_ONLY)
def test_only_accent_folding_calls_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert ("ArrowEvalPython" in plan) == (name in USES_PYTHON)
