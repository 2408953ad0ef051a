"""Language identification by the nearest of several TF-IDF centroids per language.

A text becomes a vector of hashed letter trigrams, weighted by inverse document
frequency and scaled to length one.  Each language is described by a few centroids,
found by spherical k-means, so that prose, lists and short notes of one language need
not share a single mean.  The predicted language owns the centroid with the highest
cosine.  A text far from every centroid, compared with the texts that formed it, is
marked as not accepted.

Defined cases: null texts, empty texts and texts without a letter get language ``und``,
similarity 0 and are not accepted.  With no labelled text at all every row gets ``und``.
Ties go to the language that comes first by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.columns import fold_of, free_name, sample_per_class
from pitlane.llm.words import Block, blocks
from pitlane.session import staged

FEATURES = 4096
BANDS = 13              # text lengths of 1, 2, 4 ... 4096 trigrams and more
MOST_LANGUAGES = 10_000
UNDETERMINED = "und"
_ROWS = 256
# Byte classes: letters are folded to lower case, bytes of other scripts stay, the rest is a gap.
_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each) with their languages and lowest accepted cosines by text length."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: np.ndarray
    weights: np.ndarray


def trigram_counts(block: Block) -> np.ndarray:
    """Rows x FEATURES counts of hashed trigrams; gaps next to gaps count for nothing."""
    b = _LETTERS[block.data]
    rows = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    if len(b) < 3:
        return np.zeros((block.rows, FEATURES), dtype=np.float32)
    codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    slots = ((codes * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    used = (rows[:-2] == rows[2:]) & (b[1:-1] != 32)
    cells = (rows[:-2] * FEATURES + slots)[used]
    return np.bincount(cells, minlength=block.rows * FEATURES).reshape(
        block.rows, FEATURES).astype(np.float32)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped counts times weights, scaled to length one (all zero without trigrams)."""
    v = np.log1p(counts) * weights
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _centroids(x: np.ndarray, k: int, rounds: int, seed: int) -> np.ndarray:
    """Centres of spherical k-means."""
    rng = np.random.default_rng(seed)
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        best = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[best == j].sum(axis=0) if (best == j).any() else centres[j]
                         for j in range(len(centres))], dtype=np.float64)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def _band(counts: np.ndarray) -> np.ndarray:
    """Length band of rows of trigram counts; a band ends at twice the length where it begins."""
    return np.clip(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(np.int64), 0, BANDS - 1)


def _shortened(block: Block, size: int) -> Block:
    """The first ``size`` bytes of every row."""
    lengths = np.diff(block.offsets)
    place = np.arange(len(block.data)) - np.repeat(block.offsets[:-1], lengths)
    return Block(block.first, np.concatenate([[0], np.cumsum(np.minimum(lengths, size))]),
                 block.data[place < size])


def _floors(texts: pa.Array, centres: np.ndarray, weights: np.ndarray, slack: float) -> np.ndarray:
    """Lowest accepted cosine per length band, from texts of the language and their beginnings."""
    bands, scores = [], []
    for block in blocks(texts, max_rows=_ROWS):
        for size in [1 << i for i in range(3, BANDS)] + [len(block.data) + 1]:
            counts = trigram_counts(_shortened(block, size))
            bands.append(_band(counts))
            scores.append((vectors(counts, weights) @ centres.T).max(axis=1))
    bands, scores = np.concatenate(bands), np.concatenate(scores)
    low = [np.quantile(scores[bands == i], 0.03) if (bands == i).sum() >= 5 else 0.0
           for i in range(BANDS)]
    return slack * np.maximum.accumulate(low)           # longer texts come nearer to their centroid


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", *,
                  per_language: int = 800, clusters: int = 4, rounds: int = 8,
                  slack: float = 0.75, seed: int = 7) -> LanguageModel:
    """Learn the centroids from at most about ``per_language`` texts of each language.

    A fifth of them is kept out of the centroids and sets the rejection distance: a text is
    accepted if its cosine is at least ``slack`` times what nearly all such texts of the
    language, cut to about the same length, reach.
    """
    known = docs.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sample = staged(sample_per_class(known, lang, text, per_language, seed,
                                     MOST_LANGUAGES), "language-sample")

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES), 0
        for batch in batches:
            for block in blocks(batch.column("text"), max_rows=_ROWS):
                seen += (trigram_counts(block) > 0).sum(axis=0)
                n += block.rows
        yield pa.RecordBatch.from_pydict({"slot": np.arange(-1, FEATURES),
                                          "n": np.concatenate([[float(n)], seen])})

    frequency = dict(sample.select("text").mapInArrow(presence, "slot long, n double")
                     .groupBy("slot").agg(F.sum("n")).collect())
    total = frequency.get(-1, 0.0)
    weights = np.array([np.log((1 + total) / (1 + frequency.get(i, 0.0))) + 0.05
                        for i in range(FEATURES)], dtype=np.float32)

    def cluster(group: pa.Table) -> pa.Table:
        texts = group.sort_by("text").column("text").combine_chunks()
        kept_out = np.arange(len(texts)) % 5 == 4
        x = np.concatenate([vectors(trigram_counts(b), weights)
                            for b in blocks(texts.filter(pa.array(~kept_out)), max_rows=_ROWS)])
        centres = _centroids(x, clusters, rounds, seed)
        low = _floors(texts.filter(pa.array(kept_out)) if kept_out.any() else texts, centres, weights, slack)
        return pa.table({"label": [group.column("label")[0].as_py()] * len(centres),
                         "centre": list(centres.astype(np.float32)), "low": [low] * len(centres)})

    rows = (sample.groupBy("label").applyInArrow(
        cluster, "label string, centre array<float>, low array<double>").collect())
    rows.sort(key=lambda r: r.label)
    return LanguageModel(tuple(r.label for r in rows),
                         np.array([r.centre for r in rows], dtype=np.float32).reshape(-1, FEATURES),
                         np.array([r.low for r in rows]).reshape(-1, BANDS), weights)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct column (lang, similarity, accepted) for a text column."""
    languages = np.array(model.languages, dtype=object)

    @F.arrow_udf("lang string, similarity double, accepted boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        lang, similarity, accepted = [], [], []
        for block in blocks(texts, max_rows=_ROWS):
            counts = trigram_counts(block)
            scores = vectors(counts, model.weights) @ model.centroids.T
            best = scores.argmax(axis=1)
            top = scores[np.arange(len(best)), best].astype(np.float64)
            lang.append(languages[best])
            similarity.append(np.clip(top, 0.0, 1.0))
            accepted.append(top >= model.floors[best, _band(counts)])
        if not lang:
            lang, similarity, accepted = [languages[:0]], [np.zeros(0)], [np.zeros(0, dtype=bool)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(lang), pa.string()), pa.array(np.concatenate(similarity)),
             pa.array(np.concatenate(accepted))], ["lang", "similarity", "accepted"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("similarity"),
                       F.lit(False).alias("accepted"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), nearest(text)).otherwise(nothing)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text lies near enough to some language, columns unchanged."""
    mark = free_name(docs, "language")
    return docs.withColumn(mark, language_of(F.col(text), model)).filter(
        F.col(mark)["accepted"]).drop(mark)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = fold_of("doc_id", 5) == 0
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language_of(F.col("text"), model).alias("language"))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                        F.col("language.similarity").alias("score"),
                        F.col("language.accepted").alias("accepted"))
