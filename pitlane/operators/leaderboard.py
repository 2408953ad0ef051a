"""Entrants of requested races, activity filter, fallback estimates and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.functions.names import driver_display_name, team_display_name
from pitlane.operators.entries import driver_mean_lap, latest_constructor

MODEL_NAMES = {"best": "Best", "xgb": "GradientBoosting", "rf": "RandomForest", "knn": "KNN"}
MODEL_KEYS = ("best", "xgb", "rf", "knn")


def race_fields(results: DataFrame) -> DataFrame:
    """Distinct (race_id, driver_id) pairs with both ids present."""
    return (results.filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
            .select("race_id", "driver_id").distinct())


def race_entrants(targets: DataFrame, results: DataFrame) -> DataFrame:
    """Drivers to rank for each target race.

    ``targets`` has a ``race_id`` column (plus any keys, kept).  A race with no
    results borrows the field of the highest race id in ``results``; the
    ``borrowed`` flag marks it, and the target keeps its own race id.
    Targets with a null race id give no rows.
    """
    fields = race_fields(results)
    raced = fields.select("race_id").distinct().withColumn("_has", F.lit(True))
    latest = results.agg(F.max("race_id")).scalar()  # scalar subquery: the latest race id
    tgt = (targets.filter(F.col("race_id").isNotNull())
           .join(raced, "race_id", "left")
           .withColumn("borrowed", F.col("_has").isNull())
           .withColumn("_field", F.when(F.col("borrowed"), latest)
                       .otherwise(F.col("race_id")))
           .drop("_has"))
    return (tgt.join(fields.withColumnRenamed("race_id", "_field"), "_field")
            .drop("_field"))


def mark_active(entrants: DataFrame, key: str = "request_id",
                threshold_col: str = "active_year_min", default_year: int = 2018) -> DataFrame:
    """Add ``kept``: whether an entrant was active since the threshold year.

    All entrants are kept when none was active.  The threshold is
    ``threshold_col`` (null means ``default_year``; 0 or less turns the filter
    off).  An entrant with a null ``last_year`` counts as active.  The window
    spans one race's field, so it stays small.
    """
    a = F.coalesce(F.col(threshold_col), F.lit(default_year))
    active = (a <= 0) | F.col("last_year").isNull() | (F.col("last_year") >= a)
    return (entrants.withColumn("_active", active)
            .withColumn("kept", F.col("_active")
                        | ~F.bool_or("_active").over(Window.partitionBy(key)))
            .drop("_active"))


def keep_active(entrants: DataFrame, key: str = "request_id",
                threshold_col: str = "active_year_min", default_year: int = 2018) -> DataFrame:
    """Only the entrants that ``mark_active`` keeps."""
    return mark_active(entrants, key, threshold_col, default_year).filter("kept").drop("kept")


def uniform_probability(kept: DataFrame, key: str = "request_id") -> DataFrame:
    """Each kept entrant of a request gets 1 / (number of kept entrants)."""
    return kept.withColumn("prob", 1.0 / F.count(F.lit(1)).over(Window.partitionBy(key)))


def lap_estimates(results: DataFrame, lap_times: DataFrame, fallback_lap=95.0,
                  fallback_laps=50) -> DataFrame:
    """Per driver in results: mean lap seconds (else the fallback) and lap count."""
    drivers = results.filter(F.col("driver_id").isNotNull()).select("driver_id").distinct()
    means = driver_mean_lap(lap_times).select("driver_id", "mean_lap_sec")
    return drivers.join(means, "driver_id", "left").select(
        "driver_id",
        F.coalesce("mean_lap_sec", F.lit(float(fallback_lap))).alias("pred_lap"),
        F.lit(int(fallback_laps)).cast("long").alias("pred_laps"))


def driver_names(drivers: DataFrame) -> DataFrame:
    return drivers.select("driver_id", driver_display_name().alias("driver"))


def team_names(constructors: DataFrame) -> DataFrame:
    return constructors.select("constructor_id", team_display_name().alias("team"))


def attach_names(scored: DataFrame, results: DataFrame, drivers: DataFrame,
                 constructors: DataFrame) -> DataFrame:
    """Add ``driver`` and ``team`` display names.

    The team is the driver's latest non-null team over all results.  Misses
    give ``Driver <id>`` and ``Team <id>``; a driver with no team at all gets
    ``Unknown``.
    """
    teams = (latest_constructor(results)
             .join(team_names(constructors), "constructor_id", "left")
             .select("driver_id", "constructor_id", "team"))
    out = (scored.join(driver_names(drivers), "driver_id", "left")
           .join(teams, "driver_id", "left"))
    return (out.withColumn("driver", F.coalesce(
                F.col("driver"), F.concat(F.lit("Driver "), F.col("driver_id").cast("string"))))
            .withColumn("team", F.when(F.col("constructor_id").isNull(), F.lit("Unknown"))
                        .otherwise(F.coalesce(F.col("team"), F.concat(
                            F.lit("Team "), F.col("constructor_id").cast("string")))))
            .drop("constructor_id"))


def rank_and_cut(scored: DataFrame, key: str = "request_id", top_n_col: str = "top_n",
                 default_top_n: int = 20, by_prob: bool = False) -> DataFrame:
    """Rank 1, 2, ... per request and keep ranks up to ``top_n``.

    Order is descending probability then driver id when ``by_prob``, else
    driver id.  A null ``top_n`` means ``default_top_n``.
    """
    order = [F.col("prob").desc(), F.col("driver_id")] if by_prob else [F.col("driver_id")]
    w = Window.partitionBy(key).orderBy(*order)
    limit = F.coalesce(F.col(top_n_col), F.lit(default_top_n))
    return (scored.withColumn("rank", F.row_number().over(w).cast("long"))
            .filter(F.col("rank") <= limit))


def resolve_model_choice(requests: DataFrame, present=MODEL_KEYS) -> DataFrame:
    """Which saved model answers each request.

    An exact ``best``, ``xgb``, ``rf`` or ``knn`` choice picks that model when
    present; a null choice means ``best``; anything else, or an absent model,
    takes the first present of best, xgb, rf, knn.  ``model_key`` is null when
    no model is present, and ``model`` is the display name or ``None``.
    """
    present = [k for k in MODEL_KEYS if k in set(present)]
    choice = F.coalesce(F.col("model_choice"), F.lit("best"))
    fallback = F.lit(present[0]) if present else F.lit(None).cast("string")
    key = (F.when(choice.isin(*present), choice).otherwise(fallback)
           if present else fallback)
    name = F.lit("None")
    for k, v in MODEL_NAMES.items():
        name = F.when(F.col("model_key") == k, F.lit(v)).otherwise(name)
    return (requests.select("request_id", key.alias("model_key"))
            .withColumn("model", name))
