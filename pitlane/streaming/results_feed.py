"""Stream landing results files into an accepted and a quarantine table.

Rows that lack a driver, team or race id go to quarantine with the first reason found; all
others are accepted.  Both tables are keyed by ``result_id`` and merged on read, where the
row loaded last wins, so files may land late, again or in any order.  A row that is sent
again with its ids filled in leaves quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.text import decimal_number
from pitlane.operators.audit import validity_reason
from pitlane.sources.tables import stream_table
from pitlane.streaming.tables import read_merged, write_batch

COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "grid", "position", "points",
           "laps", "milliseconds", "loaded_at")


def typed_results(rows: DataFrame) -> DataFrame:
    """The kept columns of a results feed, its position as a number, and why a row is rejected."""
    return rows.withColumn("position", decimal_number("position")).select(
        *COLUMNS, validity_reason().alias("reason"))


def start_results_feed(stream: DataFrame, work_dir: str, available_now: bool = True):
    """Start sorting a stream of results into ``accepted`` and ``quarantine`` under ``work_dir``."""
    def sort_rows(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("result_id").agg(F.max_by(
            F.struct(*batch.columns), "loaded_at").alias("row")).select("row.*").persist()
        try:
            write_batch(latest.filter("reason is null"), batch_id, f"{work_dir}/accepted")
            write_batch(latest.filter("reason is not null"), batch_id, f"{work_dir}/quarantine")
        finally:
            latest.unpersist()

    writer = typed_results(stream).writeStream.foreachBatch(sort_rows).option(
        "checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_results_feed(spark: SparkSession, work_dir: str, schema) -> DataFrame:
    """Every result once, accepted (``reason`` is null) or not, as last loaded."""
    both = [read_merged(spark, f"{work_dir}/{table}", "result_id", "loaded_at", schema)
            for table in ("accepted", "quarantine")]
    return both[0].union(both[1]).groupBy("result_id").agg(F.max_by(
        F.struct(*schema.names), F.struct("loaded_at", F.col("reason").isNull())).alias("row")
    ).select("row.*")


def take_in_results(spark: SparkSession, feed_dir: str, work_dir: str,
                    max_files_per_trigger: int = 8) -> DataFrame:
    """Take in all results files of ``feed_dir`` that ``work_dir`` has not seen; return the result."""
    stream = stream_table(spark, feed_dir, "results", max_files_per_trigger)
    start_results_feed(stream, work_dir).awaitTermination()
    return read_results_feed(spark, work_dir, typed_results(stream).schema)
