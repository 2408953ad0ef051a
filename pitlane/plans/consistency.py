"""Cross-table check job: do the race tables agree with each other before training?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.consistency import CHECKS, checked_keys
from pitlane.plans.results import DATE_SQL
from pitlane.session import run_dir, staged
from pitlane.sources.tables import RaceTables


def cross_table_checks(spark: SparkSession, tables_dir: str,
                       report_dir: str | None = None) -> DataFrame:
    """Items examined and failing per check; failing keys are written to ``report_dir``.

    The report has a row per check and key: the ids that fail and the number of items with
    them.  Results that were delivered twice count once, as do repeated lap rows.
    """
    t = RaceTables(spark, tables_dir)
    keys = staged(checked_keys(t.races, t.results, t.lap_times, t.drivers, t.constructors),
                  "checked-keys")
    keys.filter("failed > 0").select("check", "race_id", "driver_id", "constructor_id",
                                     F.col("failed").alias("items")).write.parquet(
        report_dir or run_dir(spark, "cross-table-failures"))
    none = spark.createDataFrame([(c, 0, 0) for c in CHECKS], "check string, checked long, failed long")
    return keys.select("check", "checked", "failed").union(none).groupBy("check").agg(
        F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))


CROSS_TABLE_CHECKS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (result_id) * FROM results),
l AS (SELECT DISTINCT * FROM lap_times),
d AS (SELECT year, year({DATE_SQL}) AS season FROM races),
driven AS (SELECT race_id, driver_id, count(DISTINCT lap) AS n FROM l GROUP BY ALL),
single AS (SELECT race_id, driver_id, any_value(laps) AS laps FROM r GROUP BY ALL
           HAVING count(*) = 1 AND count(laps) = 1),
pairs AS (SELECT laps, n FROM single JOIN driven USING (race_id, driver_id))
SELECT 'unknown_race' AS "check", count(*) AS checked,
       count(*) FILTER (race_id NOT IN (SELECT race_id FROM races)) AS failed
FROM r WHERE race_id IS NOT NULL
UNION ALL SELECT 'unknown_driver', count(*),
       count(*) FILTER (driver_id NOT IN (SELECT driver_id FROM drivers))
FROM r WHERE driver_id IS NOT NULL
UNION ALL SELECT 'unknown_team', count(*),
       count(*) FILTER (constructor_id NOT IN (SELECT constructor_id FROM constructors))
FROM r WHERE constructor_id IS NOT NULL
UNION ALL SELECT 'race_without_results', count(*),
       count(*) FILTER (race_id NOT IN (SELECT race_id FROM r WHERE race_id IS NOT NULL)) FROM races
UNION ALL SELECT 'lap_without_result', count(*), count(*) FILTER (e.race_id IS NULL)
FROM l LEFT JOIN (SELECT DISTINCT race_id, driver_id FROM r) e
     ON l.race_id = e.race_id AND l.driver_id = e.driver_id
UNION ALL SELECT 'lap_count_differs', count(*), count(*) FILTER (laps <> n) FROM pairs
UNION ALL SELECT 'season_differs', count(*), count(*) FILTER (year <> season)
FROM d WHERE year IS NOT NULL AND season IS NOT NULL"""
