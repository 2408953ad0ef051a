"""A driver's record in races dated strictly before a given day.

Prior-only history is a range condition (race date < target date) for every
(driver, target) pair.  Instead of a range join, results are pre-aggregated
to one row per (driver, race day) and merged with probe rows (driver, target
day) into one per-driver timeline; running sums over that timeline give every
probe its history in a single windowed pass.  Because timeline rows are
per day, a driver's partition holds at most one row per calendar day plus
one per probed day, whatever the number of results, so even a driver entered
in every race stays a bounded window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.operators.entries import distinct_entries, race_dates, with_pos

_SUMS = ("sum_pos", "n_pos", "sum_ms", "n_ms", "sum_grid", "n_grid")


def dated_entries(races: DataFrame, results: DataFrame) -> DataFrame:
    """Entries with a driver whose race has a valid ISO date, with ``pos``."""
    dates = race_dates(races).filter(F.col("race_date").isNotNull())
    entries = distinct_entries(results.filter(F.col("driver_id").isNotNull()
                                              & F.col("race_id").isNotNull()))
    return with_pos(entries).join(dates, "race_id")


def daily_totals(entries: DataFrame) -> DataFrame:
    """Per (driver, race day): sums and counts behind the history means."""
    return (entries.groupBy("driver_id", "race_date")
            .agg(F.sum("pos").alias("sum_pos"), F.count("pos").alias("n_pos"),
                 F.sum("milliseconds").cast("double").alias("sum_ms"),
                 F.count("milliseconds").alias("n_ms"),
                 F.sum("grid").cast("double").alias("sum_grid"),
                 F.count("grid").alias("n_grid"),
                 F.max("race_id").alias("max_race_id")))


def history_before(entries: DataFrame, probes: DataFrame) -> DataFrame:
    """Running totals of each probe's driver over days strictly before its day.

    ``probes`` holds ``driver_id`` and ``probe_date``; the result has one row
    per distinct probe with the sums and counts of ``daily_totals`` and
    ``max_race_id`` over earlier days (nulls when there are none).
    """
    daily = daily_totals(entries).select(
        "driver_id", F.col("race_date").alias("day"), F.lit(1).alias("kind"),
        *_SUMS, "max_race_id")
    probe_rows = (probes.select("driver_id", F.col("probe_date").alias("day"))
                  .filter(F.col("day").isNotNull()).distinct()
                  .select("driver_id", "day", F.lit(0).alias("kind"),
                          *[F.lit(None).cast("double" if s.startswith("sum") else "long")
                            .alias(s) for s in _SUMS],
                          F.lit(None).cast("long").alias("max_race_id")))
    # probes sort before the same day's results, so a ROWS frame ending at the
    # current row covers exactly the earlier days
    w = (Window.partitionBy("driver_id").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = daily.unionByName(probe_rows)
    return (timeline.select(
        "driver_id", "day", "kind",
        *[F.sum(s).over(w).alias(s) for s in _SUMS],
        F.max("max_race_id").over(w).alias("max_race_id"))
        .filter(F.col("kind") == 0)
        .select("driver_id", F.col("day").alias("probe_date"), *_SUMS, "max_race_id"))


def history_figures(hist: DataFrame, races: DataFrame, finish_default=99.0,
                    lap_default=95.0, grid_default=99.0) -> DataFrame:
    """Turn running totals into means with newcomer defaults and ``last_year``.

    ``last_year`` is the season of the highest prior race id.
    """
    years = races.select(F.col("race_id").alias("max_race_id"),
                         F.col("year").alias("last_year"))
    return (hist.join(years, "max_race_id", "left")
            .select(
                "*",
                F.coalesce(F.col("sum_pos") / F.col("n_pos"), F.lit(float(finish_default)))
                .alias("mean_finish"),
                F.coalesce(F.col("sum_ms") / F.col("n_ms") / 1000.0, F.lit(float(lap_default)))
                .alias("mean_lap_sec"),
                F.coalesce(F.col("sum_grid") / F.col("n_grid"), F.lit(float(grid_default)))
                .alias("mean_grid"),
                F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("appearances")))


def history_for_targets(races: DataFrame, results: DataFrame, targets: DataFrame,
                        finish_default=99.0, lap_default=95.0,
                        grid_default=99.0) -> DataFrame:
    """History of each target row's driver before its ``target_date``.

    ``targets`` has ``driver_id`` and ``target_date`` (null when the target race
    has no valid date, which gives newcomer defaults) plus any other columns,
    which are kept.  Adds mean_finish, mean_lap_sec, mean_grid, appearances
    and last_year.
    """
    entries = dated_entries(races, results)
    probes = targets.select("driver_id", F.col("target_date").alias("probe_date"))
    hist = history_figures(history_before(entries, probes), races,
                           finish_default, lap_default, grid_default)
    hist = hist.select("driver_id", F.col("probe_date").alias("target_date"),
                       "mean_finish", "mean_lap_sec", "mean_grid", "appearances",
                       "last_year")
    joined = targets.join(hist, ["driver_id", "target_date"], "left")
    return joined.select(
        *[c for c in targets.columns],
        F.coalesce("mean_finish", F.lit(float(finish_default))).alias("mean_finish"),
        F.coalesce("mean_lap_sec", F.lit(float(lap_default))).alias("mean_lap_sec"),
        F.coalesce("mean_grid", F.lit(float(grid_default))).alias("mean_grid"),
        F.coalesce("appearances", F.lit(0)).cast("long").alias("appearances"),
        F.col("last_year").cast("long").alias("last_year"))


def recent_form(races: DataFrame, results: DataFrame, last: int = 5,
                finish_default=99.0) -> DataFrame:
    """Mean finish over each driver's ``last`` latest races of earlier days.

    One row per (race, driver) of a dated race.  Of races on one day the higher
    race id is the later.  The window holds one row per race of a driver.
    """
    raced = (dated_entries(races, results).groupBy("driver_id", "race_date", "race_id")
             .agg(F.sum("pos").alias("sum_pos"), F.count("pos").alias("n_pos")))
    before = (Window.partitionBy("driver_id").orderBy("race_date", "race_id")
              .rowsBetween(-last, -1))
    # the first race of a day sees earlier days only, and speaks for the whole day
    day = Window.partitionBy("driver_id", "race_date").orderBy("race_id")
    return (raced.withColumn("_sum", F.sum("sum_pos").over(before))
            .withColumn("_n", F.coalesce(F.sum("n_pos").over(before), F.lit(0)))
            .withColumn("_races", F.count(F.lit(1)).over(before))
            .select("race_id", "driver_id",
                    *[F.first(c).over(day).alias(c) for c in ("_sum", "_n", "_races")])
            .select("race_id", "driver_id",
                    F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))
                    .otherwise(F.lit(float(finish_default))).alias("form_finish"),
                    F.col("_races").alias("form_races"), F.col("_n").alias("form_finishes")))


def team_record(races: DataFrame, results: DataFrame, finish_default=99.0) -> DataFrame:
    """Each team's mean finish, entries and wins before every dated race it entered.

    Entries without a driver count.  The window holds one row per race of a team.
    """
    dates = race_dates(races).filter(F.col("race_date").isNotNull())
    entries = with_pos(distinct_entries(results.filter(
        F.col("constructor_id").isNotNull() & F.col("race_id").isNotNull())))
    raced = (entries.join(dates, "race_id").groupBy("constructor_id", "race_date", "race_id")
             .agg(F.sum("pos").alias("sum_pos"), F.count("pos").alias("n_pos"),
                  F.count(F.lit(1)).alias("n"), F.max((F.col("pos") == 1).cast("int")).alias("won")))
    earlier = (Window.partitionBy("constructor_id").orderBy(F.unix_date("race_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    return raced.select(
        "race_id", "constructor_id",
        F.coalesce(F.try_divide(F.sum("sum_pos").over(earlier), F.sum("n_pos").over(earlier)),
                   F.lit(float(finish_default))).alias("mean_finish"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("entries"),
        F.coalesce(F.sum("won").over(earlier), F.lit(0)).alias("wins"))
