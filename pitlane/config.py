"""Tunable constants of the training and scoring jobs, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # training scope
    cutoff_year: int = 2015
    min_rows_per_driver: int = 2
    min_drivers_per_race: int = 2
    min_rows_per_label: int = 2
    test_fraction: float = 0.25
    seed: int = 42
    # scoring
    active_year_min: int = 2018
    top_n: int = 20
    fallback_lap_sec: float = 95.0
    fallback_laps: int = 50
    missing_grid: float = 99.0
    missing_finish: float = 99.0
    form_races: int = 5
    unknown_class_prob: float = 1e-6
    min_pred_lap_sec: float = 20.0
    min_pred_laps: int = 1
    # models
    knn_k: int = 7
    forest_trees: int = 300
    forest_depth: int = 14
    boost_rounds: int = 200
    boost_depth: int = 6
    boost_rate: float = 0.1
    calibration_folds: int = 3
    lap_time_trees: int = 200
    lap_time_depth: int = 14
    lap_count_trees: int = 200
    lap_count_depth: int = 12
    min_regression_rows: int = 21
    feature_order: tuple = field(
        default=("grid", "driver_mean_prev_finish", "constructor_enc", "circuit_enc"))


DEFAULTS = Settings()
