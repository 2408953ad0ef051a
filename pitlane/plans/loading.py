"""Load raw race tables once: parse numbers and dates and write typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.text import decimal_number, iso_date
from pitlane.operators.entries import distinct_entries
from pitlane.operators.leaderboard import driver_names, team_names
from pitlane.plans.results import DATE_SQL, POS_SQL
from pitlane.session import run_dir
from pitlane.sources.tables import RaceTables


def typed_tables(t: RaceTables) -> dict:
    """Typed views of the raw tables: parsed dates and positions, entries de-duplicated."""
    return {
        "races": t.races.withColumn("race_date", iso_date("date")),
        "results": distinct_entries(t.results).withColumn("position_num",
                                                          decimal_number("position")),
        "lap_times": t.lap_times,
        "drivers": t.drivers,
        "constructors": t.constructors,
    }


def write_typed_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Write the typed tables as Parquet under ``out_dir``; returns the folder."""
    out = out_dir or f"{run_dir(spark, 'typed')}/tables"
    for name, df in typed_tables(RaceTables(spark, tables_dir)).items():
        df.write.parquet(f"{out}/{name}.parquet")
    return out


def load_race_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed tables, then return typed results with their race's year, circuit, date."""
    typed = write_typed_tables(spark, tables_dir, out_dir)
    results = spark.read.parquet(f"{typed}/results.parquet")
    races = spark.read.parquet(f"{typed}/races.parquet").select(
        "race_id", F.col("year").alias("race_year"), "circuit_id", "race_date")
    return results.join(races, "race_id", "left").select(
        "result_id", "race_id", "driver_id", "constructor_id", "grid",
        F.col("position_num").alias("position"), "laps", "milliseconds", "points",
        "race_year", "circuit_id", "race_date")


def loaded_entries(t: RaceTables) -> DataFrame:
    """One row per entry of a loaded folder, with its race's year and date and display names."""
    typed = typed_tables(t)
    races = typed["races"].select("race_id", F.col("year").alias("race_year"), "race_date")
    driver_id, team_id = F.col("driver_id").cast("string"), F.col("constructor_id").cast("string")
    return (typed["results"].join(races, "race_id", "left")
            .join(driver_names(typed["drivers"]), "driver_id", "left")
            .join(team_names(typed["constructors"]), "constructor_id", "left")
            .select("result_id", "race_id", "driver_id", "constructor_id",
                    F.col("position_num").alias("position"), "race_year", "race_date",
                    F.coalesce("driver", F.concat(F.lit("Driver "), driver_id)).alias("driver"),
                    F.coalesce("team", F.concat(F.lit("Team "), team_id),
                               F.lit("Unknown")).alias("team")))


LOAD_RACE_TABLES_SQL = f"""
SELECT DISTINCT r.result_id, r.race_id, r.driver_id, r.constructor_id, r.grid,
       {POS_SQL.replace('position', 'r.position')} AS position, r.laps, r.milliseconds,
       r.points, ra.year AS race_year, ra.circuit_id,
       {DATE_SQL.replace('date', 'ra.date')} AS race_date
FROM results r LEFT JOIN races ra ON ra.race_id = r.race_id"""
