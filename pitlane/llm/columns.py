"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.session import staged


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def fold_of(key: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of the key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def unit_hash(*cols: Column | str, seed: int | Column) -> Column:
    """A number in [0, 1) that depends only on the values and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(seed.cast("int"), *cols), F.lit(1 << 40)) / float(1 << 40)


def sample_per_class(df: DataFrame, label: str, text: str, per_class: int, seed: int,
                     most_labels: int = 0) -> DataFrame:
    """About ``per_class`` rows of each label value, or all where there are fewer.

    A row is kept or not by a hash of its text, so reruns pick the same rows.  Up to
    ``most_labels`` label counts are sent to the texts, which then need no shuffle.
    """
    sizes = df.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_rows"))
    if most_labels:
        sizes = staged(sizes, "label-sizes")
        if sizes.count() <= most_labels:
            sizes = F.broadcast(sizes)
    picked = df.select(F.col(label).alias("_label"), F.col(text).alias("_text")).join(
        sizes, "_label").filter(unit_hash("_text", seed=seed) * F.col("_rows") < per_class)
    return picked.select(F.col("_label").alias("label"), F.col("_text").alias("text"))
