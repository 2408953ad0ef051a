"""Stream the results feed into a table keyed by ``result_id``.

Re-deliveries share a ``result_id`` and replace the stored row (the one
loaded last wins); rows loaded long after their race are applied like any
other, since no watermark drops them.  Progress lives in the stream's
checkpoint folder, so a stopped job resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import run_dir
from pitlane.sources.tables import stream_table
from pitlane.streaming.tables import read_merged, write_batch


def start_results_ingest(spark: SparkSession, source: str, table_dir: str,
                         checkpoint_dir: str, schema, max_files_per_trigger: int = 1,
                         available_now: bool = True):
    """Start the ingest stream from Parquet files at ``source`` (a folder or file glob)."""
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source))
    return ingest(stream, table_dir, checkpoint_dir, available_now)


def ingest(stream: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start writing a stream of results to the keyed table."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        # copies inside one batch collapse to the row loaded last
        latest = (batch.groupBy("result_id")
                  .agg(F.max_by(F.struct(*batch.columns), F.col("loaded_at")).alias("_r"))
                  .select("_r.*"))
        write_batch(latest, batch_id, table_dir)

    writer = (stream.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_results_table(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    return read_merged(spark, table_dir, "result_id", "loaded_at", schema)


def results_ingest_stream(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Ingest the results table of ``tables_dir`` as a stream; return the keyed table."""
    work = work_dir or run_dir(spark, "results-ingest")
    results = stream_table(spark, tables_dir, "results")
    ingest(results, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return read_results_table(spark, f"{work}/table", results.schema)
