"""Keyed tables fed by micro-batches: append-only batch folders, merged on read.

Each micro-batch is written to its own ``batch_id=<n>`` folder with
overwrite, so a batch that Spark replays after a restart replaces its own
earlier attempt instead of adding rows: together with the stream's
checkpoint this gives exactly-once results without a transactional table
format.  Reading keeps, per key, the row ordered last by ``order_col``, and of
equal ones the latest batch's, which is an upsert by key that late batches with
older rows cannot undo.
``compact`` rewrites the merged table as one snapshot batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, table_dir: str, empty_schema) -> DataFrame:
    """All rows of all batches; a folder that does not exist yet is an empty table."""
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], empty_schema)


def read_merged(spark: SparkSession, table_dir: str, key: str, order_col: str | None = None,
                schema=None) -> DataFrame:
    """The table with one row per ``key``: greatest ``order_col``, then the latest batch's.

    A folder that does not exist yet is an empty table if ``schema`` is given.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        raw = reader.parquet(table_dir)
    except AnalysisException as problem:
        if schema is None or problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    cols = [c for c in raw.columns if c != "batch_id"]
    order = ([F.col(order_col)] if order_col else []) + [F.col("batch_id")]
    latest = (raw.groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")))
    return latest.select("_row.*")


def compact(spark: SparkSession, table_dir: str, key: str, out_dir: str,
            order_col: str | None = None) -> DataFrame:
    """Write the merged table as a single snapshot batch under ``out_dir``."""
    merged = read_merged(spark, table_dir, key, order_col)
    write_batch(merged, 0, out_dir)
    return read_merged(spark, out_dir, key, order_col)
