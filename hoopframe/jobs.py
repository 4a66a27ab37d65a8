"""Runnable jobs: each takes a session and the folder holding the tables
(one ``<name>.parquet`` per table) and returns the job's result DataFrame.

Read-only reports live here; jobs that write tables are in ``hoopframe.plans``
and ``hoopframe.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hoopframe.operators import analytics as A
from hoopframe.operators import corrections as C
from hoopframe.operators import flatten as FL
from hoopframe.operators import forecasts as FC
from hoopframe.operators import lineups as LU
from hoopframe.operators import live as L
from hoopframe.operators import merge as M
from hoopframe.operators import names as N
from hoopframe.operators import profiles as PR
from hoopframe.operators import quality as Q
from hoopframe.operators import ratings as R
from hoopframe.operators import schedule as S
from hoopframe.operators import similar as SI
from hoopframe.operators import strength as ST
from hoopframe.operators import views as V
from hoopframe.session import reliable_checkpoint
from hoopframe.sources import pages as P
from hoopframe.sources.tables import read_table

# The nightly run the stored tables were last refreshed for.
AS_OF = dt.date(2027, 1, 9)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_usable_docs(_t(spark, data_dir, "game_pages"))


def _game_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.game_teams(_t(spark, data_dir, "games"), _t(spark, data_dir, "team_histories"))


# ---- landed pages -----------------------------------------------------------

def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_outcomes(_t(spark, data_dir, "game_pages"))


def latest_usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.latest_usable_pages(_t(spark, data_dir, "game_pages"))


def page_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.page_retry_list(_t(spark, data_dir, "league_schedule"), _t(spark, data_dir, "game_pages"))


def null_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.null_key_rejects(_docs(spark, data_dir))


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.fetch_run_report(_t(spark, data_dir, "game_pages"))


# ---- flattening ---------------------------------------------------------------

def game_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.game_facts(_docs(spark, data_dir))


def team_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.team_box_scores(_docs(spark, data_dir))


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.player_box_scores(_docs(spark, data_dir))


def player_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.player_rejects(_docs(spark, data_dir))


def roster_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.roster_union(_docs(spark, data_dir))


def distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.distinct_teams(_docs(spark, data_dir))


def first_seen_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.first_seen_players(FL.roster_union(_docs(spark, data_dir)))


def batch_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = reliable_checkpoint(FL.player_box_scores(_docs(spark, data_dir)), "player-lines")
    _, violations = M.resolve_batch(lines, ["personId", "gameId"])
    return violations


def game_fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.game_fact_drift(_t(spark, data_dir, "games"), FL.game_facts(_docs(spark, data_dir)))


def box_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.box_score_drift(_t(spark, data_dir, "player_box"), FL.player_box_scores(_docs(spark, data_dir)))


# ---- player dimension ------------------------------------------------------------

def _first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.first_seen_players(FL.roster_union(_docs(spark, data_dir)))


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.player_profiles(_first_seen(spark, data_dir), _t(spark, data_dir, "player_info"))


def player_match_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.player_match_split(_first_seen(spark, data_dir), _t(spark, data_dir, "player_info"))


def profile_length_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.profile_length_rejects(player_profiles(spark, data_dir))


def clean_player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.clean_player_info(_t(spark, data_dir, "player_info"))


def duplicate_biographies(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.duplicate_biographies(_t(spark, data_dir, "player_info"))


# ---- schedule ----------------------------------------------------------------------

def schedule_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.schedule_window(_t(spark, data_dir, "league_schedule"), AS_OF)


def pending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pending_games(_t(spark, data_dir, "league_schedule"), _t(spark, data_dir, "game_pages"), AS_OF)


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.schedule_conflicts(_t(spark, data_dir, "league_schedule"))


# ---- published views -----------------------------------------------------------------

def game_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _game_teams(spark, data_dir)


def detailed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.detailed_games(_game_teams(spark, data_dir), _t(spark, data_dir, "games"))


def detailed_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.detailed_team_stats(_game_teams(spark, data_dir), _t(spark, data_dir, "team_box"))


def detailed_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.detailed_player_stats(_game_teams(spark, data_dir), _t(spark, data_dir, "player_box"),
                                   _t(spark, data_dir, "players"))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.date_bounds(_game_teams(spark, data_dir))


def date_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.date_slices(_game_teams(spark, data_dir))


def newest_first_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.newest_first_games(detailed_games(spark, data_dir))


def table_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.table_page(_t(spark, data_dir, "players"))


PLAIN_TABLES = ["players", "player_info", "team_histories", "league_schedule", "arenas", "coaches"]


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.table_row_counts({n: _t(spark, data_dir, n) for n in PLAIN_TABLES})


# ---- checks ------------------------------------------------------------------------------

def team_history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.team_history_coverage(_t(spark, data_dir, "games"), _t(spark, data_dir, "team_histories"))


def box_score_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.box_score_consistency(_t(spark, data_dir, "team_box"), _t(spark, data_dir, "player_box"))


def stat_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.stat_sanity_violations(_t(spark, data_dir, "player_box"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["player_box", "team_box", "games", "players", "teams", "coaches", "arenas"]
    return Q.orphan_references({n: _t(spark, data_dir, n) for n in names})


def team_line_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.team_line_pairing(_t(spark, data_dir, "games"), _t(spark, data_dir, "team_box"))


# ---- analytics -------------------------------------------------------------------------------

def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.team_season_records(_t(spark, data_dir, "games"))


def home_advantage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.home_advantage_by_season(_t(spark, data_dir, "games"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.head_to_head(_t(spark, data_dir, "games"))


def overtime_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.overtime_by_season(_t(spark, data_dir, "games"))


def arena_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.arena_attendance(_t(spark, data_dir, "games"), _t(spark, data_dir, "arenas"))


def coach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.coach_records(_t(spark, data_dir, "team_box"), _t(spark, data_dir, "coaches"))


def player_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.player_season_averages(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.player_career_totals(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def scoring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.scoring_leaders(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def player_game_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.player_game_highs(_t(spark, data_dir, "player_box"))


def double_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.double_doubles(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def points_quantiles_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.points_quantiles_by_season(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_players(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.team_recent_form(_t(spark, data_dir, "team_box"), _t(spark, data_dir, "games"))


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.longest_streaks(_t(spark, data_dir, "team_box"), _t(spark, data_dir, "games"))


def back_to_back_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.back_to_back_games(_t(spark, data_dir, "games"))


def rest_days_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rest_days_split(_t(spark, data_dir, "team_box"), _t(spark, data_dir, "games"))


def comeback_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.comeback_wins(_t(spark, data_dir, "team_box"))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.player_team_stints(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.win_probability_model(_t(spark, data_dir, "games"), _t(spark, data_dir, "team_box"))


def coach_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.coach_season_records(_t(spark, data_dir, "team_box"), _t(spark, data_dir, "games"),
                                  _t(spark, data_dir, "coaches"))


def live_game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.live_game_timeline(_t(spark, data_dir, "game_pages"))


def franchise_era_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.franchise_era_gaps(_t(spark, data_dir, "team_histories"), _t(spark, data_dir, "games"))


def player_rejects_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.player_rejects_by_game(_docs(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.schedule_adjusted_ratings(_t(spark, data_dir, "games"))


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.pregame_features(_t(spark, data_dir, "games"))


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stat_corrections(_t(spark, data_dir, "game_pages"))


def stat_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.stat_coverage_by_season(
        _t(spark, data_dir, "team_box"), _t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def coach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coach history table, written under the work folder."""
    return reliable_checkpoint(A.coach_history(
        _t(spark, data_dir, "team_box"), _t(spark, data_dir, "games"), _t(spark, data_dir, "coaches")), "coach-history")


def team_efficiency_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.team_efficiency_by_season(_t(spark, data_dir, "team_box"), _t(spark, data_dir, "games"))


def biography_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.biography_name_matches(_first_seen(spark, data_dir), _t(spark, data_dir, "player_info"))


def season_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.season_load_gaps(_t(spark, data_dir, "league_schedule"), _t(spark, data_dir, "game_pages"),
                              _t(spark, data_dir, "games"), AS_OF)


def daily_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_standings(_t(spark, data_dir, "games"), _t(spark, data_dir, "teams"))


def player_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return LU.player_starts(_docs(spark, data_dir))


def frequent_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return LU.frequent_lineups(_t(spark, data_dir, "player_box"))


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return LU.teammate_distance(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def game_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.game_forecasts(_t(spark, data_dir, "games"))


def similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return SI.similar_player_seasons(_t(spark, data_dir, "player_box"), _t(spark, data_dir, "games"))


def season_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.season_projection(_t(spark, data_dir, "games"), _t(spark, data_dir, "league_schedule"), _t(spark, data_dir, "teams"))
