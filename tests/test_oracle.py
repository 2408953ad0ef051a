"""Each job against the same result stated in SQL and run by DuckDB."""

import os

import pytest

from pitlane.plans import audit, backtest, consistency, loading, results, scoring, training
from tests.conftest import data_root
from tests.oracle import assert_matches

RELATIONAL = [
    (results, n) for n in (
        "race_winners", "valid_races", "entries_with_driver", "entries_with_winner_label",
        "driver_mean_finish", "latest_constructor_training", "latest_constructor_all",
        "driver_mean_lap", "latest_race", "races_since_year", "parse_race_dates",
        "extract_first_int", "extract_grouped_int", "nullify_marker_text",
        "driver_display_names", "team_display_names", "lap_estimates_fallback")
] + [
    (scoring, n) for n in (
        "resolve_race_requests", "match_tier_report", "race_entrants",
        "driver_history_for_requests", "active_entrants", "uniform_probability",
        "score_leaderboards_uniform", "formatted_leaderboard", "driver_history_all_races",
        "leaderboards_all_races", "model_choice_resolution")
] + [
    (audit, n) for n in (
        "results_table_summary", "column_fill_profile", "row_validity_summary",
        "invalid_row_examples", "non_numeric_positions", "preview_rows",
        "first_distinct_values", "audit_results_feed")
] + [(loading, "load_race_tables"), (backtest, "driver_form_rolling"),
     (backtest, "leaderboard_backtest"), (backtest, "team_history_all_races"),
     (audit, "lap_time_outliers"), (consistency, "cross_table_checks")]


def _ids(cases):
    return [f"{m.__name__.rsplit('.', 1)[-1]}.{n}" for m, n in cases]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", RELATIONAL, ids=_ids(RELATIONAL))
def test_relational_job_matches_sql(spark, module, name, folder):
    tables = os.path.join(data_root(), folder)
    assert_matches(getattr(module, name)(spark, tables), getattr(module, name.upper() + "_SQL"),
                   tables)
