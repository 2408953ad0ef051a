"""Streaming jobs: same table after a stop and restart as after one run."""

import os
import tempfile

from pyspark.sql import functions as F
from pitlane.streaming.results_ingest import read_results_table, start_results_ingest


def _feed(spark, df, parts, col):
    """Land a table as several files in arrival order, like a feed folder."""
    folder = tempfile.mkdtemp(prefix="pitlane-feed-")
    ordered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ordered.filter(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return folder, paths


def _files(path):
    return [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".parquet")]


def test_results_ingest_restart(spark, odd):
    results = spark.read.parquet(os.path.join(odd, "results.parquet"))
    _, paths = _feed(spark, results, 3, "loaded_at")
    inbox = tempfile.mkdtemp(prefix="pitlane-inbox-")
    work = tempfile.mkdtemp(prefix="pitlane-work-")
    for i, p in enumerate(paths):
        for j, f in enumerate(_files(p)):
            os.link(f, os.path.join(inbox, f"r{i}_{j}.parquet"))
        q = start_results_ingest(spark, inbox, f"{work}/table", f"{work}/ckpt", results.schema)
        q.awaitTermination()  # stop after each landed part, then resume
    got = sorted(tuple(r) for r in read_results_table(spark, f"{work}/table").collect())
    want = sorted(tuple(r) for r in results.distinct().collect())
    assert got == want


def test_older_row_in_a_later_batch_does_not_win(spark, tmp_path):
    from pitlane.streaming.tables import read_merged, write_batch
    table = str(tmp_path / "table")
    schema = "result_id long, points int, loaded_at int"
    assert read_merged(spark, table, "result_id", "loaded_at", schema).count() == 0
    write_batch(spark.createDataFrame([(1, 25, 200), (2, 8, 100)], schema), 0, table)
    write_batch(spark.createDataFrame([(1, 18, 100), (2, 10, 300)], schema), 1, table)
    merged = read_merged(spark, table, "result_id", "loaded_at", schema)
    assert sorted((r.result_id, r.points) for r in merged.collect()) == [(1, 25), (2, 10)]
