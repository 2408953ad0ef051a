"""Audit jobs over the raw results feed, as stored (re-delivered copies count)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.text import is_whole_int_text
from pitlane.operators import audit as A
from pitlane.session import run_dir
from pitlane.sources.tables import RaceTables

MAPPED_COLUMNS = ("race_id", "driver_id", "constructor_id", "position", "grid")


def _named_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results feed with its race, driver, team, position and grid columns found by header."""
    return A.with_standard_names(RaceTables(spark, tables_dir).results)


def results_table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts, and the column each logical field maps to."""
    return A.table_summary(RaceTables(spark, tables_dir).results)


RESULTS_TABLE_SUMMARY_SQL = """
SELECT f.field, f.mapped_column, (SELECT count(*) FROM results)::BIGINT AS total_rows,
       14::BIGINT AS total_columns
FROM (VALUES ('race', 'race_id'), ('driver', 'driver_id'), ('constructor', 'constructor_id'),
             ('position', 'position'), ('grid', 'grid')) f(field, mapped_column)"""


def column_fill_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank and non-blank counts for every column of results."""
    return A.column_fill_profile(RaceTables(spark, tables_dir).results)


_RESULT_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "grid", "position",
                   "position_text", "position_order", "points", "laps", "time",
                   "milliseconds", "status", "loaded_at")
_TEXT_COLUMNS = ("position", "position_text", "time", "status")
COLUMN_FILL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    + (f"count_if({c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')"
       if c in _TEXT_COLUMNS else f"count_if({c} IS NULL)")
    + "::BIGINT AS blank, "
    + (f"count_if(NOT ({c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = ''))"
       if c in _TEXT_COLUMNS else f"count({c})")
    + "::BIGINT AS non_blank FROM results" for c in _RESULT_COLUMNS)


def row_validity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per first validity failure, all statuses present."""
    return A.row_validity_summary(_named_results(spark, tables_dir))


_STATUS_SQL = ("CASE WHEN driver_id IS NULL THEN 'no_driver' WHEN constructor_id IS NULL "
               "THEN 'no_constructor' WHEN race_id IS NULL THEN 'no_race' ELSE 'ok' END")
ROW_VALIDITY_SUMMARY_SQL = f"""
SELECT s.status, count(r.s)::BIGINT AS rows
FROM (VALUES ('ok'), ('no_driver'), ('no_constructor'), ('no_race')) s(status)
LEFT JOIN (SELECT {_STATUS_SQL} AS s FROM results) r ON r.s = s.status GROUP BY s.status"""


def invalid_row_examples(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first rejected raw rows with reason and 0-based row index."""
    return A.invalid_row_examples(_named_results(spark, tables_dir), n).select(
        "index", "reason", "result_id", "race_id", "driver_id", "constructor_id", "grid",
        "position")


INVALID_ROW_EXAMPLES_SQL = f"""
WITH o AS (SELECT *, (row_number() OVER (ORDER BY result_id) - 1)::BIGINT AS index,
                  {_STATUS_SQL} AS reason FROM results)
SELECT index, reason, result_id, race_id, driver_id, constructor_id, grid, position
FROM o WHERE reason <> 'ok' ORDER BY index LIMIT 10"""


def non_numeric_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw position values that are not whole integers, with counts."""
    return A.non_numeric_values(_named_results(spark, tables_dir), "position")


NON_NUMERIC_POSITIONS_SQL = r"""
SELECT position AS value, count(*)::BIGINT AS rows, min(result_id) AS first_result_id
FROM results WHERE NOT coalesce(regexp_full_match(position, '\s*-?[0-9]+\s*'), false)
GROUP BY position"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first raw rows as stored."""
    return A.preview_rows(RaceTables(spark, tables_dir).results, n)


PREVIEW_ROWS_SQL = "SELECT * FROM results ORDER BY result_id LIMIT 10"


def first_distinct_values(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First distinct values of each mapped column in order of appearance."""
    return A.first_distinct_values(_named_results(spark, tables_dir), MAPPED_COLUMNS, n)


FIRST_DISTINCT_VALUES_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{c}' AS column_name,
  row_number() OVER (ORDER BY min(result_id))::BIGINT AS ordinal, CAST({c} AS VARCHAR) AS value
  FROM results GROUP BY {c} QUALIFY ordinal <= 20)""" for c in MAPPED_COLUMNS)


def audit_results_feed(spark: SparkSession, tables_dir: str, report_dir: str | None = None,
                       n_examples: int = 10, n_values: int = 20) -> DataFrame:
    """Full audit of the results feed; returns the one-row summary.

    Also writes every part of the audit as a Parquet table under
    ``report_dir`` (a fresh folder under the checkpoint root by default):
    summary, field_map, fill_profile, invalid_examples, non_numeric_values,
    preview and first_values.
    """
    raw = RaceTables(spark, tables_dir).results
    out = report_dir or run_dir(spark, "audit")
    named = A.with_standard_names(raw)
    parts = {
        "summary": audit_summary(named),
        "field_map": A.table_summary(raw),
        "fill_profile": A.column_fill_profile(raw),
        "invalid_examples": A.invalid_row_examples(named, n_examples),
        "non_numeric_values": A.first_non_numeric(named, "position", n_values),
        "preview": A.preview_rows(raw, n_examples),
        "first_values": A.first_distinct_values(named, MAPPED_COLUMNS, n_values),
    }
    for name, df in parts.items():
        df.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/summary")


def audit_summary(raw: DataFrame) -> DataFrame:
    """One row: total rows, rows per first failing check, non-numeric positions."""
    status = F.coalesce(A.validity_reason(), F.lit("ok"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(status == s).alias(s) for s in A.STATUSES],
        F.count_if(~is_whole_int_text("position")).alias("non_numeric_positions"),
    ).select(*[F.col(c).cast("long") for c in
               ("total_rows", "ok", "no_driver", "no_constructor", "no_race",
                "non_numeric_positions")])


AUDIT_RESULTS_FEED_SQL = rf"""
SELECT count(*)::BIGINT AS total_rows,
       count_if({_STATUS_SQL} = 'ok')::BIGINT AS ok,
       count_if({_STATUS_SQL} = 'no_driver')::BIGINT AS no_driver,
       count_if({_STATUS_SQL} = 'no_constructor')::BIGINT AS no_constructor,
       count_if({_STATUS_SQL} = 'no_race')::BIGINT AS no_race,
       count_if(NOT coalesce(regexp_full_match(position, '\s*-?[0-9]+\s*'), false))::BIGINT
         AS non_numeric_positions
FROM results"""


def lap_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of implausible lap times per race and driver."""
    return A.lap_outliers(RaceTables(spark, tables_dir).lap_times)


LAP_TIME_OUTLIERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL),
m AS (SELECT *, median(milliseconds) OVER (PARTITION BY race_id, driver_id) AS med FROM l),
d AS (SELECT *, median(abs(milliseconds - med)) OVER (PARTITION BY race_id, driver_id) AS mad
      FROM m)
SELECT race_id, driver_id, count(*)::BIGINT AS laps, first(med)::DOUBLE AS median_ms,
       count_if(milliseconds < 1000)::BIGINT AS under_second,
       count_if(milliseconds >= 3600000)::BIGINT AS hour_or_more,
       count_if(milliseconds >= 1000 AND milliseconds < 3600000 AND mad > 0
                AND abs(milliseconds - med) > 3.5 * 1.4826 * mad)::BIGINT AS far_from_median
FROM d GROUP BY race_id, driver_id"""
