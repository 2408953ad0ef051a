"""Race entries: de-duplicated results, winners, valid races and per-driver figures.

The results feed re-delivers some rows as exact copies sharing a
``result_id``; every operator here counts an entry once.  Aggregations by
driver rely on Spark's partial (map-side) aggregation, so the driver who is
entered in almost every race is pre-aggregated in each task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.functions.text import decimal_number, iso_date

MIN_LONG = -(2 ** 63)


def distinct_entries(results: DataFrame) -> DataFrame:
    """One row per ``result_id``; re-delivered copies are identical."""
    return results.dropDuplicates(["result_id"])


def with_pos(entries: DataFrame, position_col: str = "position") -> DataFrame:
    """Add ``pos``: the position text read as a decimal number, else null."""
    return entries.withColumn("pos", decimal_number(position_col))


def races_since_year(races: DataFrame, cutoff: int = 2015) -> DataFrame:
    """Races of seasons from ``cutoff`` on; a null year counts as season 0."""
    if cutoff > 0:
        # a plain comparison drops null years and pushes down to the scan
        return races.filter(F.col("year") >= F.lit(cutoff))
    return races.filter(F.coalesce(F.col("year"), F.lit(0)) >= F.lit(cutoff))


def race_dates(races: DataFrame) -> DataFrame:
    """``race_id`` with its date text parsed as an ISO date (null if malformed)."""
    return races.select("race_id", iso_date("date").alias("race_date"))


def race_winners(results: DataFrame) -> DataFrame:
    """One winner per race from its entries placed first.

    The winner is the driver of the first-placed entry with the highest
    ``result_id``; ``pos1_entries`` counts first-placed entries (above 1 for
    dead heats and shared drives).  Races need not be listed in ``races``.
    """
    firsts = with_pos(results).filter(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull() & (F.col("pos") == 1.0))
    return (firsts.groupBy("race_id")
            .agg(F.max_by("driver_id", "result_id").alias("winner_driver_id"),
                 F.count_distinct("result_id").alias("pos1_entries")))


def recent_entries(races: DataFrame, results: DataFrame, cutoff: int = 2015) -> DataFrame:
    """Entries with a driver, of races from ``cutoff`` on, with ``pos``."""
    recent = races_since_year(races, cutoff).select("race_id")
    entries = distinct_entries(results.filter(F.col("driver_id").isNotNull()))
    return with_pos(entries.join(recent, "race_id", "left_semi"))


def race_fields(entries: DataFrame) -> DataFrame:
    """Per race: distinct drivers, entries, and the winner among pos-1 entries."""
    return (entries.groupBy("race_id")
            .agg(F.count_distinct("driver_id").alias("drivers"),
                 F.count(F.lit(1)).alias("entries"),
                 F.max_by("driver_id", F.when(F.col("pos") == 1.0, F.col("result_id")))
                 .alias("winner"),
                 F.max((F.col("pos") == 1.0).cast("int")).alias("has_winner")))


def valid_races(races: DataFrame, results: DataFrame, cutoff: int = 2015,
                min_drivers: int = 2) -> DataFrame:
    """Recent races with a first-placed entry and at least ``min_drivers`` drivers."""
    fields = race_fields(recent_entries(races, results, cutoff))
    return (fields.filter((F.col("drivers") >= min_drivers) & (F.col("has_winner") == 1))
            .select("race_id", "drivers", "entries", "winner"))


def valid_race_entries(races: DataFrame, results: DataFrame, cutoff: int = 2015,
                       min_drivers: int = 2) -> DataFrame:
    """Entries of valid races, each labelled with its race's winner.

    The race-level figures come from a window over ``race_id`` rather than a
    join back to an aggregate: a race holds one field of cars, so the frame
    is small, and the plan needs a single shuffle on ``race_id``.
    """
    entries = recent_entries(races, results, cutoff)
    w = Window.partitionBy("race_id")
    labelled = (entries
                .withColumn("_drivers", F.size(F.collect_set("driver_id").over(w)))
                .withColumn("label_winner", F.max_by(
                    "driver_id", F.when(F.col("pos") == 1.0, F.col("result_id"))).over(w)))
    return (labelled.filter((F.col("_drivers") >= min_drivers)
                            & F.col("label_winner").isNotNull())
            .drop("_drivers"))


def entries_with_winner_label(results: DataFrame) -> DataFrame:
    """Every entry of a race with a first-placed entry, labelled with the winner."""
    entries = with_pos(distinct_entries(
        results.filter(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())))
    w = Window.partitionBy("race_id")
    return (entries
            .withColumn("label_winner", F.max_by(
                "driver_id", F.when(F.col("pos") == 1.0, F.col("result_id"))).over(w))
            .filter(F.col("label_winner").isNotNull())
            .select("result_id", "race_id", "driver_id", "label_winner"))


def driver_mean_finish(entries: DataFrame) -> DataFrame:
    """Per driver: mean of non-null ``pos`` (null if none) and how many there are."""
    return (entries.groupBy("driver_id")
            .agg(F.avg("pos").alias("mean_finish"), F.count("pos").alias("finishes")))


def latest_constructor(entries: DataFrame) -> DataFrame:
    """Per driver: team of the entry with the highest race id, then result id.

    Entries without a team are skipped; a null race id ranks below every id.
    Race ids, not dates, define latest.
    """
    order = F.struct(F.coalesce(F.col("race_id"), F.lit(MIN_LONG)), F.col("result_id"))
    return (entries.filter(F.col("constructor_id").isNotNull()
                           & F.col("driver_id").isNotNull())
            .groupBy("driver_id")
            .agg(F.max_by("constructor_id", order).alias("constructor_id")))


def driver_mean_lap(lap_times: DataFrame) -> DataFrame:
    """Per driver: distinct timed laps, mean lap in milliseconds and seconds.

    Exact duplicate rows count once; absurd lap times are kept.
    """
    timed = lap_times.filter(F.col("milliseconds").isNotNull()).distinct()
    return (timed.groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("laps"),
                 F.avg("milliseconds").alias("mean_lap_ms"))
            .withColumn("mean_lap_sec", F.col("mean_lap_ms") / 1000.0))


def latest_race_ids(races: DataFrame, results: DataFrame) -> DataFrame:
    """Two rows: the highest race id in ``races`` and in ``results``."""
    a = races.agg(F.max("race_id").alias("race_id")).select(
        F.lit("races").alias("source"), "race_id")
    b = results.agg(F.max("race_id").alias("race_id")).select(
        F.lit("results").alias("source"), "race_id")
    return a.unionByName(b)
