"""Cluster integer vectors around centroids, with distances read from lookup tables.

Vectors of small integers take few values per dimension.  For a block of vectors, a table
holds the squared difference between every value that occurs in a dimension and that
dimension of every centroid.  The distance of a vector to all centroids is then a sum of
table rows, without any multiplication per vector.

1. Components are scaled and rounded down to integers, and the table is written once.
2. The first centroids are the vectors whose ids have the smallest seeded SHA-256.
3. In each round the tasks assign their vectors and return sums per cluster, so only
   k x dimensions sums reach the driver.  Sums and means are exact integers.

Defined cases: vectors that are null, have another length, or hold a null or non-finite
component are left out.  Equal distances go to the centroid with the smaller number.  A
centroid without vectors stays where it is; with fewer vectors than ``k`` there are fewer
centroids.  Components beyond 2 ** 27 after scaling count as 2 ** 27, which keeps distances
within a long.  Repeated ids are separate vectors; null ids come last among the seeds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.session import staged

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
BLOCK_ROWS = 8192
_LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int = DIMENSIONS,
                    scale: int = SCALE) -> DataFrame:
    """Usable vectors as (id, v), each component x turned into floor(scale * x)."""
    limit = float(_LARGEST)
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-limit), F.least(
        F.lit(limit), F.floor(x.cast("double") * scale).cast("double"))).cast("int"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    return vectors.filter((F.size(vector) == dimensions) & usable).select(
        F.col(key).alias("id"), whole.alias("v"))


def distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``block`` to every centroid, from lookup tables."""
    total = np.zeros((len(block), len(centroids)), dtype=np.int64)
    for column, places in zip(block.T, centroids.T):
        values, at = np.unique(column, return_inverse=True)
        table = (values[:, None].astype(np.int64) - places[None, :]) ** 2
        total += table[at]
    return total


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple]:
    """Record batches cut into (slice, matrix of its vectors)."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            yield part, part.column("v").flatten().to_numpy().reshape(-1, dimensions)


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "v").select("v").limit(k).collect()
    return np.array([r.v for r in rows], dtype=np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the rounded-down mean of the vectors nearest to each."""
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for _, block in _blocks(batches, dimensions):
            nearest = distances(block, centroids).argmin(axis=1)
            rows += np.bincount(nearest, minlength=k)
            for c in np.unique(nearest):
                total[c] += block[nearest == c].sum(axis=0, dtype=np.int64)
        cluster, place = np.divmod(np.arange(k * dimensions), dimensions)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(place), pa.array(total.ravel()),
             pa.array(rows[cluster])], ["cluster", "place", "total", "rows"])

    moved = centroids.copy()
    found = vectors.select("v").mapInArrow(
        sums, "cluster long, place long, total long, rows long").groupBy("cluster", "place").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("rows").alias("rows"))
    for r in found.filter("rows > 0").collect():
        moved[r.cluster, r.place] = int(r.total) // r.rows
    return moved


def cluster_vectors(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """Cluster (id, v) rows; returns (id, cluster, distance) rows and the final centroids.

    ``vectors`` is read once per round, so it should be a written table.
    """
    centroids = _first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias(
            "distance")), centroids
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, centroids.shape[1]):
            all_distances = distances(block, centroids)
            nearest = all_distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(nearest, pa.int32()),
                 pa.array(all_distances[np.arange(len(block)), nearest])],
                ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"id {kind}, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with each cluster's and the whole summed distance and the centroid's digest."""
    most = (1 << 63) - 1
    sums = dict(assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)"))).collect())        # one row per centroid
    report = [(c, min(int(s), most), min(int(sum(sums.values())), most), hashlib.sha256(
        ",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, s in sums.items()]
    report = assigned.sparkSession.createDataFrame(
        report, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(report), "cluster")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every usable vector of ``embeddings``."""
    vectors = staged(integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"),
                                     "vec_id", "embedding"), "integer-vectors")
    assigned, centroids = cluster_vectors(vectors)
    return with_inertia(staged(assigned, "assigned"), centroids).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        "centroid_sha256")
