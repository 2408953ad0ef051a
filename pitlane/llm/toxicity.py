"""Toxicity scores from a linear model on character n-grams scaled by naive Bayes ratios.

Texts are described by how often they hold hashed five-character sequences.  The sequences
that tell toxic from other texts best are kept and scaled by their log-count ratio, the
naive Bayes weight, before a ridge-penalised logistic regression is fitted on them.  The
scaling lets the few telling sequences speak up among thousands of chance ones.

Defined cases: null, empty and very short texts get the score of a text without any known
sequence.  Without labelled texts of both kinds every score is 0.  Class sizes in the
sample are evened out by weights, then set back by the intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.columns import fold_of, sample_per_class
from pitlane.llm.words import Block, blocks, mix
from pitlane.session import staged

SLOTS = 1 << 20
GRAM = 5
PER_CLASS = 3000
_ROWS = 1024
# Letters are folded to lower case, bytes of other scripts stay, the rest is a gap.
_CHARS = np.full(256, 32, dtype=np.uint64)
_CHARS[97:123] = _CHARS[65:91] = np.arange(97, 123)
_CHARS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class ToxicityModel:
    """Known slots in ascending order, the weight of each, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def gram_slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed slot and row of every character sequence inside a row."""
    c = _CHARS[block.data]
    n = len(c) - GRAM + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    code = c[:n].copy()
    for i in range(1, GRAM):
        code = (code << np.uint64(8)) | c[i:n + i]
    rows = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    inside = rows[:n] == rows[GRAM - 1:]
    return (mix(code)[inside] >> np.uint64(44)).astype(np.int64), rows[:n][inside]


def _design(texts: pa.ChunkedArray, slots: np.ndarray) -> np.ndarray:
    """Rows x known slots, damped counts."""
    place = np.full(SLOTS, -1, dtype=np.int64)
    place[slots] = np.arange(len(slots))
    parts = []
    for block in blocks(texts, max_rows=_ROWS):
        at, rows = gram_slots(block)
        at = place[at]
        known = at >= 0
        parts.append(np.log1p(np.bincount(
            rows[known] * len(slots) + at[known], minlength=block.rows * len(slots)
        ).reshape(block.rows, len(slots))).astype(np.float32))
    return np.concatenate(parts)


def _fit(texts: pa.ChunkedArray, toxic: np.ndarray, features: int, ridge: float,
         rounds: int = 12) -> tuple[np.ndarray, np.ndarray, float]:
    present = np.zeros((2, SLOTS))
    for block in blocks(texts, max_rows=_ROWS):
        at, rows = gram_slots(block)
        seen = np.unique(rows * SLOTS + at)
        for kind in (0, 1):
            mine = toxic[block.first + seen // SLOTS] == kind
            present[kind] += np.bincount(seen[mine] % SLOTS, minlength=SLOTS)
    sizes = np.array([(toxic == 0).sum(), (toxic == 1).sum()], dtype=float)
    share = (present + 0.5) / (sizes[:, None] + 1)
    pooled = (present.sum(axis=0) + 1) / (sizes.sum() + 2)
    telling = np.abs(share[1] - share[0]) / np.sqrt(pooled * (1 - pooled))
    slots = np.sort(np.argsort(-telling, kind="stable")[:features])
    ratio = np.log(share[1, slots] / share[0, slots]).astype(np.float32)
    x = np.concatenate([_design(texts, slots) * ratio, np.ones((len(toxic), 1), np.float32)], axis=1)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):                 # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * np.maximum(p * (1 - p), 1e-6)) @ x + np.diag(penalty),
                               x.T @ (p - toxic) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return slots, w[:-1] * ratio, float(w[-1])


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", *,
                 per_class: int = PER_CLASS, features: int = 800, ridge: float = 1.0,
                 seed: int = 3) -> ToxicityModel | None:
    """Fit on at most about ``per_class`` texts of each label (0 and 1); None without both.

    The sample has that fixed bound, so one task fits it.
    """
    known = labelled.filter(F.col(label).isin(0, 1) & F.col(text).isNotNull())
    sample = sample_per_class(known.withColumn(label, F.col(label).cast("int")), label, text,
                              per_class, seed)

    def fit(group: pa.Table) -> pa.Table:
        toxic = group.column("label").to_numpy()
        if toxic.min() == toxic.max():
            return pa.table({"slots": pa.array([], pa.list_(pa.int64())),
                             "weights": pa.array([], pa.list_(pa.float64())),
                             "intercept": pa.array([], pa.float64())})
        slots, weights, intercept = _fit(group.column("text"), toxic, features, ridge)
        return pa.table({"slots": [slots], "weights": [weights.astype(np.float64)],
                         "intercept": [intercept]})

    rows = sample.withColumn("model", F.lit("toxic")).groupBy("model").applyInArrow(
        fit, "slots array<long>, weights array<double>, intercept double").collect()
    if not rows:
        return None
    return ToxicityModel(np.array(rows[0].slots), np.array(rows[0].weights), rows[0].intercept)


def toxicity_of(text: Column, model: ToxicityModel | None) -> Column:
    """Score from 0 to 1 for a text column."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        place = np.full(SLOTS, -1, dtype=np.int32)
        place[model.slots] = np.arange(len(model.slots))
        out = [np.zeros(0)]
        for block in blocks(texts, max_rows=_ROWS):
            at, rows = gram_slots(block)
            at = place[at]
            cells = (rows * len(model.slots) + at)[at >= 0]
            cells, counts = np.unique(cells, return_counts=True)
            sums = np.bincount(cells // len(model.slots), minlength=block.rows, weights=np.log1p(
                counts) * model.weights[cells % len(model.slots)])
            out.append(1 / (1 + np.exp(-np.clip(sums + model.intercept, -30, 30))))
        return pa.array(np.concatenate(out))

    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = fold_of("doc_id", 3) == 1
    # The sample is drawn from the labels alone: it has a fixed bound, so it goes to the texts.
    chosen = sample_per_class(labels.filter(~held_out), "toxic", "doc_id", PER_CLASS, seed=3).select(
        F.col("text").alias("doc_id"), F.col("label").alias("toxic"))
    model = fit_toxicity(staged(
        docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample"))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
