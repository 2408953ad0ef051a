"""Win forecasts that are trained on earlier races and judged on later ones."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.config import DEFAULTS, Settings
from pitlane.operators.entries import distinct_entries, race_dates, race_winners, valid_races
from pitlane.operators.history import history_for_targets, recent_form, team_record
from pitlane.operators.win_choice import choice_chances, fit_choice
from pitlane.session import run_dir, staged
from pitlane.sources.tables import RaceTables

FEATURES = ["grid_place", "front_row", "past_finish", "form", "team_finish", "newcomer"]
_LAST = 30.0        # places beyond this, and missing ones, count as this


def race_fields(t: RaceTables, races: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drivers of (race_id, race_date) with what is known before the start, and who won.

    Known are the grid, and the records of driver and team from races of earlier days.
    """
    entries = distinct_entries(t.results.filter(F.col("driver_id").isNotNull())).join(races, "race_id")
    teams = team_record(t.races, t.results, settings.missing_finish).select(
        "race_id", "constructor_id", F.col("mean_finish").alias("team"))
    # A pit-lane start (0) is behind the whole grid.
    place = F.when(F.col("grid") > 0, F.least("grid", F.lit(_LAST)))
    drivers = entries.join(teams, ["race_id", "constructor_id"], "left").groupBy(
        "race_id", "driver_id", F.col("race_date").alias("target_date")).agg(
        F.coalesce(F.min(place), F.lit(_LAST)).alias("grid"), F.min("team").alias("team"))
    known = history_for_targets(t.races, t.results, drivers, settings.missing_finish).join(
        recent_form(t.races, t.results, settings.form_races, settings.missing_finish),
        ["race_id", "driver_id"], "left")
    winners = race_winners(t.results).select("race_id", "winner_driver_id")

    def place_log(column: str):
        return F.log(F.least(F.coalesce(column, F.lit(_LAST)), F.lit(_LAST)))

    return known.join(winners, "race_id").select(
        "race_id", "driver_id", F.col("target_date").alias("race_date"),
        (F.col("driver_id") == F.col("winner_driver_id")).alias("won"),
        F.log("grid").alias("grid_place"), (F.col("grid") <= 2).cast("double").alias("front_row"),
        place_log("mean_finish").alias("past_finish"), place_log("form_finish").alias("form"),
        place_log("team").alias("team_finish"),
        (F.col("appearances") == 0).cast("double").alias("newcomer"))


def holdout_start(races: DataFrame, share: float = 0.75) -> datetime.date | None:
    """Date of the race with number floor(share * n) + 1, by date, among (race_id, race_date)."""
    days = races.groupBy("race_date").agg(F.count(F.lit(1)).alias("races")).orderBy("race_date").collect()
    left = int(share * sum(d.races for d in days))            # one row per calendar day
    for day in days:
        left -= day.races
        if left < 0:
            return day.race_date
    return None


def forecast_winners_holdout(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                             settings: Settings = DEFAULTS) -> DataFrame:
    """Win chances of the latest quarter of races from a model of the earlier ones.

    The fitted model is written to ``model_path``, or to a new run folder.
    """
    t = RaceTables(spark, tables_dir)
    races = staged(valid_races(t.races, t.results, settings.cutoff_year, settings.min_drivers_per_race)
                   .select("race_id").join(race_dates(t.races), "race_id")
                   .filter(F.col("race_date").isNotNull()), "dated-races")
    start = holdout_start(races)
    if start is None or races.filter(F.col("race_date") < start).isEmpty():
        raise ValueError("no race is left to train on")
    fields = staged(race_fields(t, races, settings), "race-fields")
    path = model_path or f"{run_dir(spark, 'win-forecast')}/model"
    fit_choice(fields.filter(F.col("race_date") < start), FEATURES).write.parquet(path)
    chances = choice_chances(fields.filter(F.col("race_date") >= start), spark.read.parquet(path))
    return chances.select("race_id", "driver_id", "prob", "won")
