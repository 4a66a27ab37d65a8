"""Each report with a reference SQL must equal that SQL's result on DuckDB,
on the regular tables and on the small tables full of odd rows."""

from __future__ import annotations

import pytest

from hoopframe import jobs
from hoopframe.operators import analytics as A
from hoopframe.operators import profiles as PR
from hoopframe.operators import quality as Q
from hoopframe.operators import schedule as S
from hoopframe.operators import strength as ST
from hoopframe.operators import views as V
from tests.oracle import assert_same

CASES = {
    "team_season_records": A.TEAM_SEASON_RECORDS_SQL,
    "daily_standings": A.DAILY_STANDINGS_SQL,
    "home_advantage_by_season": A.HOME_ADVANTAGE_BY_SEASON_SQL,
    "head_to_head": A.HEAD_TO_HEAD_SQL,
    "overtime_by_season": A.OVERTIME_BY_SEASON_SQL,
    "arena_attendance": A.ARENA_ATTENDANCE_SQL,
    "coach_records": A.COACH_RECORDS_SQL,
    "coach_season_records": A.COACH_SEASON_RECORDS_SQL,
    "player_season_averages": A.PLAYER_SEASON_AVERAGES_SQL,
    "player_career_totals": A.PLAYER_CAREER_TOTALS_SQL,
    "scoring_leaders": A.SCORING_LEADERS_SQL,
    "player_game_highs": A.PLAYER_GAME_HIGHS_SQL,
    "double_doubles": A.DOUBLE_DOUBLES_SQL,
    "team_recent_form": A.TEAM_RECENT_FORM_SQL,
    "longest_streaks": A.LONGEST_STREAKS_SQL,
    "back_to_back_games": A.BACK_TO_BACK_GAMES_SQL,
    "rest_days_split": A.REST_DAYS_SPLIT_SQL,
    "comeback_wins": A.COMEBACK_WINS_SQL,
    "player_team_stints": A.PLAYER_TEAM_STINTS_SQL,
    "pregame_features": ST.PREGAME_FEATURES_SQL,
    "coach_history": A.COACH_HISTORY_SQL,
    "team_efficiency_by_season": A.TEAM_EFFICIENCY_BY_SEASON_SQL,
    "stat_coverage_by_season": Q.STAT_COVERAGE_BY_SEASON_SQL,
    "team_history_coverage": Q.TEAM_HISTORY_COVERAGE_SQL,
    "franchise_era_gaps": Q.FRANCHISE_ERA_GAPS_SQL,
    "box_score_consistency": Q.BOX_SCORE_CONSISTENCY_SQL,
    "stat_sanity_violations": Q.STAT_SANITY_VIOLATIONS_SQL,
    "orphan_references": Q.ORPHAN_REFERENCES_SQL,
    "team_line_pairing": Q.TEAM_LINE_PAIRING_SQL,
    "schedule_window": S.SCHEDULE_WINDOW_SQL,
    "schedule_conflicts": S.SCHEDULE_CONFLICTS_SQL,
    "duplicate_biographies": PR.DUPLICATE_BIOGRAPHIES_SQL,
    "game_teams": V.GAME_TEAMS_SQL,
    "detailed_games": V.DETAILED_GAMES_SQL,
    "detailed_team_stats": V.DETAILED_TEAM_STATS_SQL,
    "detailed_player_stats": V.DETAILED_PLAYER_STATS_SQL,
    "date_bounds": V.DATE_BOUNDS_SQL,
    "date_slices": V.DATE_SLICES_SQL,
    "table_page": V.TABLE_PAGE_SQL,
    "table_row_counts": V.TABLE_ROW_COUNTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, CASES[name])
