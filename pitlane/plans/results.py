"""Jobs over the results, races, laps, drivers and teams tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.config import DEFAULTS, Settings
from pitlane.functions.text import first_int, grouped_int, null_if_marker
from pitlane.operators import entries as E
from pitlane.operators.leaderboard import driver_names, lap_estimates, team_names
from pitlane.sources.tables import RaceTables

# SQL building blocks shared by the reference queries of this package.
POS_SQL = ("CASE WHEN regexp_full_match(regexp_replace(position, '^\\s+|\\s+$', '', 'g'), "
           "'[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(regexp_replace(position, "
           "'^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
DATE_SQL = ("CASE WHEN regexp_full_match(regexp_replace(date, '^\\s+|\\s+$', '', 'g'), "
            "'[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(regexp_replace(date, "
            "'^\\s+|\\s+$', '', 'g') AS DATE) END")
ENTRIES_SQL = f"SELECT DISTINCT ON (result_id) *, {POS_SQL} AS pos FROM results"
VALID_ENTRIES_SQL = f"""
WITH e AS (SELECT * FROM ({ENTRIES_SQL}) WHERE driver_id IS NOT NULL
             AND race_id IN (SELECT race_id FROM races WHERE year >= 2015)),
     v AS (SELECT race_id, arg_max(driver_id, CASE WHEN pos = 1 THEN result_id END) AS w
           FROM e GROUP BY race_id
           HAVING count(DISTINCT driver_id) >= 2 AND bool_or(pos = 1))
SELECT e.*, v.w AS label_winner FROM e JOIN v USING (race_id)"""


def race_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One winner per race among its first-placed entries."""
    return E.race_winners(RaceTables(spark, tables_dir).results)


RACE_WINNERS_SQL = f"""
SELECT race_id, arg_max(driver_id, result_id) AS winner_driver_id,
       count(*)::BIGINT AS pos1_entries
FROM ({ENTRIES_SQL}) WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND pos = 1
GROUP BY race_id"""


def valid_races(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Recent races fit for training: a winner and at least two drivers."""
    t = RaceTables(spark, tables_dir)
    return E.valid_races(t.races, t.results, settings.cutoff_year,
                         settings.min_drivers_per_race).select("race_id", "drivers", "entries")


VALID_RACES_SQL = f"""
SELECT race_id, count(DISTINCT driver_id)::BIGINT AS drivers, count(*)::BIGINT AS entries
FROM ({ENTRIES_SQL}) WHERE driver_id IS NOT NULL
  AND race_id IN (SELECT race_id FROM races WHERE year >= 2015)
GROUP BY race_id HAVING count(DISTINCT driver_id) >= 2 AND bool_or(pos = 1)"""


def entries_with_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results rows that name a driver, one per entry."""
    r = RaceTables(spark, tables_dir).results
    return (E.distinct_entries(r.filter(F.col("driver_id").isNotNull()))
            .select("result_id", "race_id", "driver_id"))


ENTRIES_WITH_DRIVER_SQL = """
SELECT DISTINCT result_id, race_id, driver_id FROM results WHERE driver_id IS NOT NULL"""


def entries_with_winner_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of a race with a winner, labelled with the winner's id."""
    return E.entries_with_winner_label(RaceTables(spark, tables_dir).results)


ENTRIES_WITH_WINNER_LABEL_SQL = f"""
WITH e AS (SELECT * FROM ({ENTRIES_SQL}) WHERE race_id IS NOT NULL AND driver_id IS NOT NULL),
     w AS (SELECT race_id, arg_max(driver_id, result_id) AS label_winner
           FROM e WHERE pos = 1 GROUP BY race_id)
SELECT result_id, race_id, driver_id, label_winner FROM e JOIN w USING (race_id)"""


def driver_mean_finish(spark: SparkSession, tables_dir: str,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Each driver's mean finishing place over the valid recent races."""
    t = RaceTables(spark, tables_dir)
    return E.driver_mean_finish(E.valid_race_entries(
        t.races, t.results, settings.cutoff_year, settings.min_drivers_per_race))


DRIVER_MEAN_FINISH_SQL = f"""
SELECT driver_id, avg(pos) AS mean_finish, count(pos)::BIGINT AS finishes
FROM ({VALID_ENTRIES_SQL}) GROUP BY driver_id"""


def latest_constructor_training(spark: SparkSession, tables_dir: str,
                                settings: Settings = DEFAULTS) -> DataFrame:
    """Each driver's latest team over the valid recent races."""
    t = RaceTables(spark, tables_dir)
    return E.latest_constructor(E.valid_race_entries(
        t.races, t.results, settings.cutoff_year, settings.min_drivers_per_race))


LATEST_CONSTRUCTOR_TRAINING_SQL = f"""
SELECT driver_id, arg_max(constructor_id, (race_id, result_id)) AS constructor_id
FROM ({VALID_ENTRIES_SQL}) WHERE constructor_id IS NOT NULL GROUP BY driver_id"""


def latest_constructor_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's latest team over all results."""
    return E.latest_constructor(RaceTables(spark, tables_dir).results)


LATEST_CONSTRUCTOR_ALL_SQL = """
SELECT driver_id,
       arg_max(constructor_id, (coalesce(race_id, -9223372036854775808), result_id))
         AS constructor_id
FROM (SELECT DISTINCT * FROM results)
WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL GROUP BY driver_id"""


def driver_mean_lap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's mean lap over the whole lap table, duplicates once."""
    return E.driver_mean_lap(RaceTables(spark, tables_dir).lap_times)


DRIVER_MEAN_LAP_SQL = """
SELECT driver_id, count(*)::BIGINT AS laps, avg(milliseconds) AS mean_lap_ms,
       avg(milliseconds) / 1000.0 AS mean_lap_sec
FROM (SELECT DISTINCT * FROM lap_times) WHERE milliseconds IS NOT NULL GROUP BY driver_id"""


def latest_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest race id in races and in results."""
    t = RaceTables(spark, tables_dir)
    return E.latest_race_ids(t.races, t.results)


LATEST_RACE_SQL = """
SELECT 'races' AS source, max(race_id) AS race_id FROM races
UNION ALL SELECT 'results', max(race_id) FROM results"""


def races_since_year(spark: SparkSession, tables_dir: str, cutoff: int = 2015) -> DataFrame:
    """Races of seasons from ``cutoff`` on."""
    return E.races_since_year(RaceTables(spark, tables_dir).races, cutoff).select("race_id", "year")


RACES_SINCE_YEAR_SQL = "SELECT race_id, year FROM races WHERE year >= 2015"


def parse_race_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each race's date text as a date, null when malformed."""
    return E.race_dates(RaceTables(spark, tables_dir).races)


PARSE_RACE_DATES_SQL = f"SELECT race_id, {DATE_SQL} AS race_date FROM races"


def extract_first_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First signed integer in each entry's position text."""
    r = E.distinct_entries(RaceTables(spark, tables_dir).results)
    return r.select("result_id", "position", first_int("position").alias("position_int"))


EXTRACT_FIRST_INT_SQL = """
SELECT DISTINCT result_id, position,
       TRY_CAST(regexp_extract(position, '-?[0-9]+', 0) AS BIGINT) AS position_int
FROM results"""


def extract_grouped_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First signed integer in each entry's position text, commas removed first."""
    r = E.distinct_entries(RaceTables(spark, tables_dir).results)
    return r.select("result_id", "position", grouped_int("position").alias("position_int"))


EXTRACT_GROUPED_INT_SQL = """
SELECT DISTINCT result_id, position,
       TRY_CAST(regexp_extract(replace(position, ',', ''), '-?[0-9]+', 0) AS BIGINT)
         AS position_int
FROM results"""


def nullify_marker_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring reader's null dialect applied to the text columns of results."""
    r = E.distinct_entries(RaceTables(spark, tables_dir).results)
    return r.select("result_id", *[null_if_marker(c).alias(c)
                                   for c in ("position", "position_text", "time", "status")])


_MARKERS_SQL = ("'\\N', '', 'NA', 'N/A', 'n/a', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', "
                "'null', 'NaN', '-NaN', 'nan', '-nan', 'None', '1.#IND', '-1.#IND', "
                "'1.#QNAN', '-1.#QNAN'")
NULLIFY_MARKER_TEXT_SQL = "SELECT DISTINCT result_id, " + ", ".join(
    f"CASE WHEN {c} IN ({_MARKERS_SQL}) THEN NULL ELSE {c} END AS {c}"
    for c in ("position", "position_text", "time", "status")) + " FROM results"


def driver_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's display name with fallbacks."""
    return driver_names(RaceTables(spark, tables_dir).drivers)


DRIVER_DISPLAY_NAMES_SQL = """
SELECT driver_id, coalesce(
  nullif(regexp_replace(coalesce(forename, '') || ' ' || coalesce(surname, ''),
                        '^\\s+|\\s+$', '', 'g'), ''),
  nullif(driver_ref, ''), 'Driver ' || driver_id) AS driver
FROM drivers"""


def team_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's display name with fallbacks."""
    return team_names(RaceTables(spark, tables_dir).constructors)


TEAM_DISPLAY_NAMES_SQL = """
SELECT constructor_id, coalesce(nullif(name, ''), nullif(constructor_ref, ''),
                                'Team ' || constructor_id) AS team
FROM constructors"""


def lap_estimates_fallback(spark: SparkSession, tables_dir: str,
                           settings: Settings = DEFAULTS) -> DataFrame:
    """Each driver's fallback lap time and lap count."""
    t = RaceTables(spark, tables_dir)
    return lap_estimates(t.results, t.lap_times, settings.fallback_lap_sec,
                         settings.fallback_laps)


LAP_ESTIMATES_FALLBACK_SQL = """
WITH m AS (SELECT driver_id, avg(milliseconds) / 1000.0 AS s
           FROM (SELECT DISTINCT * FROM lap_times) WHERE milliseconds IS NOT NULL
           GROUP BY driver_id)
SELECT d.driver_id, coalesce(m.s, 95.0) AS pred_lap, 50::BIGINT AS pred_laps
FROM (SELECT DISTINCT driver_id FROM results WHERE driver_id IS NOT NULL) d
LEFT JOIN m USING (driver_id)"""
