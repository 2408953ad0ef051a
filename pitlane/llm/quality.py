"""Quality rules: repetition counts, and distance from the usual shape of a language.

Every text gets plain counts (words, symbols, repeated lines and phrases) with two fixed
rules on them.  Texts that pass are compared with references, one per language: the shares
of character classes and of common words over all texts of that language.  Both are
compared by Jensen-Shannon distance, and each distance has its own limit.

A short text is further from any reference than a long one.  Limits are therefore taken
from all texts of the language that have about the same length: the upper quartile of their
distances, three times the distance between their quartiles, and some slack.  Character
classes get more slack, as one long number or key changes them in a short text.  A text is
usual if it keeps both limits of one language, so word lists, random letters, tables and
symbol noise stand out while prose of any known language stays.  Below ``min_words`` there
is no verdict.

Defined cases: null, empty and blank texts have zero counts and fail the base rules.
Without any reference, texts that pass the base rules are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.llm.words import SPACE, Block, Words, blocks, count_in_rows, ngrams, split_words
from pitlane.session import staged

CLASSES = 8             # lower, upper, digit, white space, end marks, other marks, symbols, other scripts
LENGTHS = 48            # half powers of two words
_LOW = np.uint64(0xFFFF)
_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[10] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CLASS = np.full(256, 5, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[SPACE] = 3
_CLASS[list(b".,;:!?")] = 4
_CLASS[list(b"#*$%&|<>@=+^~_{}[]\\/")] = 6
_CLASS[128:] = 7

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeats(hashes: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Per row, how many of its hashes equal an earlier one of that row."""
    keys = np.sort((hashes & ~_LOW) | rows.astype(np.uint64))
    again = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount((again & _LOW).astype(np.int64), minlength=count)


def base_counts(block: Block) -> tuple[Words, list[np.ndarray]]:
    """The counts of COUNTS for every row of a block."""
    w = split_words(block, fold_case=False)
    letters = ~SPACE[block.data] & ((block.data & 0xC0) != 0x80)
    lines = split_words(block, fold_case=False, separators=_NEWLINE)
    filled = np.searchsorted(w.starts, lines.ends) > np.searchsorted(w.starts, lines.starts)
    grams, first = ngrams(w, 3)
    keys = (grams & ~_LOW) | w.rows[first].astype(np.uint64)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(w.starts) + 2, dtype=bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        hits = first[twice[at] == keys]
        for i in range(3):
            repeated[hits + i] = True
    return w, [np.diff(w.bounds), count_in_rows(letters, block.offsets),
               count_in_rows(_SYMBOL[block.data], block.offsets),
               _repeats(lines.hashes[filled], lines.rows[filled], block.rows),
               count_in_rows(repeated[:len(w.starts)], w.bounds)]


def base_failed(n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray):
    """Fixed rules: fewer than 50 words, or more than half of them in repeated phrases."""
    return (n_words < 50) | (n_repeat_words * 100 > n_words * 50)


@dataclass
class Usual:
    """What texts of each language look like, and how far from that they usually are."""

    languages: list[str]
    common: np.ndarray      # sorted hashes of the common words of all languages
    classes: np.ndarray     # languages x character classes: shares
    words: np.ndarray       # languages x common words and, last, all others: shares
    limits: np.ndarray      # (classes, words) x languages x lengths: largest usual distances


def shape_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Characters by class and words by hash, counted over all texts: (lang, class, word, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for block in blocks(batch.column(1), max_rows=2048):
                w = split_words(block)
                mine = names[block.first:block.first + block.rows]
                for name in set(mine):
                    ours = mine == name
                    chars = block.data[np.repeat(ours, np.diff(block.offsets))]
                    words, n = np.unique(w.hashes[ours[w.rows]], return_counts=True)
                    none = [None]
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([name] * (CLASSES + len(words)), pa.string()),
                        "class": pa.array([*range(CLASSES)] + none * len(words), pa.int32()),
                        "word": pa.array(none * CLASSES + words.view(np.int64).tolist(), pa.int64()),
                        "n": np.concatenate([np.bincount(_CLASS[chars], minlength=CLASSES), n])})

    return (docs.select(lang, text).filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
            .mapInArrow(count, "lang string, class int, word long, n long")
            .groupBy("lang", "class", "word").agg(F.sum("n").alias("n")))


def language_references(counts: DataFrame, common_words: int = 60) -> Usual:
    """Shares of character classes and of each language's most frequent words, without limits.

    Words are counted exactly; only ``common_words`` of them per language reach the driver.
    """
    counts = staged(counts, "shape-counts")
    words = counts.filter("word is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = words.withColumn("rank", rank).filter(F.col("rank") <= common_words)
    shared = words.join(F.broadcast(top.select("word").distinct()), "word").collect()
    classes = counts.filter("word is null").collect()
    totals = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({r.lang for r in classes})
    common = np.unique(np.array([r.word for r in shared], dtype=np.int64).view(np.uint64))
    by_class = np.zeros((len(languages), CLASSES))
    by_word = np.zeros((len(languages), len(common) + 1))
    for r in classes:
        by_class[languages.index(r.lang), r["class"]] = r.n
    for r in shared:
        place = np.searchsorted(common, np.array([r.word], dtype=np.int64).view(np.uint64))[0]
        by_word[languages.index(r.lang), place] = r.n
    by_word[:, -1] = [totals.get(lang, 0) for lang in languages] - by_word.sum(axis=1)
    return Usual(languages, common, by_class / np.maximum(by_class.sum(axis=1, keepdims=True), 1),
                 by_word / np.maximum(by_word.sum(axis=1, keepdims=True), 1),
                 np.ones((2, len(languages), LENGTHS)))


def jensen_shannon(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Rows x references: Jensen-Shannon distance (0 to 1) of the counts' shares."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.maximum(x, 1e-300))).sum(axis=-1)

    out = np.empty((len(p), len(references)))
    for i, q in enumerate(references):
        out[:, i] = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(np.clip(out, 0, 1))


def _length(n_words: np.ndarray) -> np.ndarray:
    """Number of the length step of texts with so many words."""
    return np.minimum(2 * np.log2(np.maximum(n_words, 1)), LENGTHS - 1).astype(np.int64)


def _distances(block: Block, usual: Usual) -> np.ndarray:
    """(classes, words) x rows x languages: distances of every text from every reference."""
    w = split_words(block)
    rows = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    classes = np.bincount(rows * CLASSES + _CLASS[block.data], minlength=block.rows * CLASSES)
    width = len(usual.common) + 1
    number = np.searchsorted(usual.common, w.hashes)
    if width > 1:
        number[usual.common[np.minimum(number, width - 2)] != w.hashes] = width - 1
    words = np.bincount(w.rows * width + number, minlength=block.rows * width)
    return np.stack([jensen_shannon(classes.reshape(block.rows, CLASSES), usual.classes),
                     jensen_shannon(words.reshape(block.rows, width), usual.words)])


def fit_usual(docs: DataFrame, text: str = "text", lang: str = "lang", *, min_texts: int = 20,
              slack: tuple[float, float] = (0.07, 0.02)) -> Usual:
    """References and limits of every language, from all texts that have a language.

    Lengths with fewer than ``min_texts`` texts take the limits of the nearest length that has
    enough; a language without any has no limits.  ``slack`` is for (classes, words).
    """
    usual = language_references(shape_counts(docs, text, lang))

    @F.arrow_udf("length int, classes double, words double")
    def own_distances(texts: pa.Array, langs: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0))]
        at = np.array([usual.languages.index(x) for x in langs.to_pylist()], dtype=np.int64)
        for block in blocks(texts, max_rows=2048):
            _, counts = base_counts(block)
            mine = at[block.first:block.first + block.rows]
            own = _distances(block, usual)[:, np.arange(block.rows), mine]
            length = np.where(base_failed(counts[0], counts[4]), -1, _length(counts[0]))
            parts.append(np.vstack([length, own]))
        length, classes, words = np.concatenate(parts, axis=1)
        return pa.StructArray.from_arrays([pa.array(length.astype(np.int32)), pa.array(classes),
                                           pa.array(words)], ["length", "classes", "words"])

    labelled = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    far = labelled.select(F.col(lang).alias("lang"), own_distances(text, lang).alias("far"))
    quartiles = far.filter("far.length >= 0").groupBy("lang", "far.length").agg(
        F.count(F.lit(1)).alias("texts"), *[F.percentile_approx(f"far.{c}", [0.25, 0.75], 1000).alias(c)
                                            for c in ("classes", "words")])
    known: dict[str, dict[int, list[float]]] = {}
    for r in quartiles.filter(F.col("texts") >= min_texts).collect():
        known.setdefault(r.lang, {})[r.length] = [
            high + 3 * (high - low) + more for (low, high), more in zip((r.classes, r.words), slack)]
    for name, limits in known.items():
        for length in range(LENGTHS):
            nearest = min(limits, key=lambda x: (abs(x - length), x))
            usual.limits[:, usual.languages.index(name), length] = limits[nearest]
    return usual


def quality_of(text: Column, usual: Usual, *, min_words: int = 50) -> Column:
    """Struct column: the counts of COUNTS, the distance and whether the shape is usual.

    The distance is the mean of both distances from the nearest reference.
    """
    @F.arrow_udf(f"{COUNTS}, distance double, usual boolean")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [[np.zeros(0, dtype=np.int64)] * 5 + [np.zeros(0), np.zeros(0, dtype=bool)]]
        for block in blocks(texts, max_rows=2048):
            _, counts = base_counts(block)
            distance, within = np.zeros(block.rows), np.ones(block.rows, dtype=bool)
            if usual.languages:
                far = _distances(block, usual)
                distance = far.mean(axis=0).min(axis=1)
                limits = usual.limits[:, :, _length(counts[0])].transpose(0, 2, 1)
                within = (far <= limits).all(axis=0).any(axis=1) | (counts[0] < min_words)
            parts.append([*counts, distance, within])
        *counts, distance, within = (np.concatenate(c) for c in zip(*parts))
        return pa.StructArray.from_arrays(
            [pa.array(c.astype(np.int64)) for c in counts] + [pa.array(distance), pa.array(within)],
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distance",
             "usual"])

    return judge(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; references come from all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    q = docs.select("doc_id", quality_of(F.col("text"), fit_usual(docs)).alias("q")).select(
        "doc_id", "q.*")
    return q.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.col("usual")).alias("kept"), "distance")
