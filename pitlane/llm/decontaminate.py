"""Find benchmark passages in documents by greedy string tiling.

A benchmark item and a document are compared only if they share seeds, runs of a few equal
words.  Then the longest common runs of words are marked again and again, none overlapping
another, until no run of the least length is left.  Karp-Rabin hashes of all windows of one
length find the runs.  The share of the item's words under tiles decides, so a passage is
also found when its sentences were put in another order.

The benchmark goes to every task.  To keep that bounded for any benchmark, it is taken in
blocks of at most ``block_bytes`` of text, each compared with all documents.

Words are runs of letters, digits and non-ASCII characters, compared without case.

Defined cases: null or empty texts on either side match nothing; items with fewer words than
a seed match nothing; items with equal texts are reported each; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.columns import free_name
from pitlane.llm.words import blocks, ngram_hashes, ngrams, split_words

SEED_WORDS = 5
MIN_COVERAGE = 0.6
_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_FLAGS = 1 << 22


def tiles(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word-hash arrays: (item start, document start, length), longest first.

    Windows of one length are matched through their hashes.  A match is widened as far as
    unmarked words agree; the longest is marked first, ties by item, then document position.
    """
    free_item, free_doc = np.ones(len(item), dtype=bool), np.ones(len(doc), dtype=bool)
    found: list[tuple[int, int, int]] = []
    length = max(least, min(len(item), len(doc)))
    while length >= least:
        runs = _runs(item, doc, free_item, free_doc, length)
        marked = False
        for n, i, j in sorted(runs, key=lambda r: (-r[0], r[1], r[2])):
            if free_item[i:i + n].all() and free_doc[j:j + n].all():
                free_item[i:i + n] = free_doc[j:j + n] = False
                found.append((i, j, n))
                marked = True
        if marked and length > least:
            continue                        # pieces of blocked runs may still be this long
        length = max(least, length // 2) if length > least else (length if marked else 0)
    return found


def _runs(item, doc, free_item, free_doc, length) -> list[tuple[int, int, int]]:
    """Maximal common runs of unmarked words of at least ``length``: (length, i, j)."""
    def windows(words, free):
        taken = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(taken[length:] == taken[:-length])
        return ngram_hashes(words, length)[at], at

    (hi, at_i), (hj, at_j) = windows(item, free_item), windows(doc, free_doc)
    order = np.argsort(hi, kind="stable")
    hi, at_i = hi[order], at_i[order]
    low, high = np.searchsorted(hi, hj, "left"), np.searchsorted(hi, hj, "right")
    runs, seen = [], set()
    for j in np.flatnonzero(high > low):
        for i in at_i[low[j]:high[j]]:
            a, b = int(i), int(at_j[j])
            if (a - 1, b - 1) in seen:      # part of the run before it
                seen.add((a, b))
                continue
            seen.add((a, b))
            n = length
            while (a + n < len(item) and b + n < len(doc) and free_item[a + n]
                   and free_doc[b + n] and item[a + n] == doc[b + n]):
                n += 1
            runs.append((n, a, b))
    return runs


def _search(items: list[tuple[object, np.ndarray]], seed_words: int, min_coverage: float):
    """Task function that compares every document with the items of one block."""
    seeds = [np.unique(ngram_hashes(w, seed_words)) for _, w in items]
    hashes = np.concatenate(seeds)
    owners = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    flags = np.zeros(_FLAGS, dtype=bool)
    flags[(hashes & np.uint64(_FLAGS - 1)).astype(np.int64)] = True

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block in blocks(batch.column(1)):
                w = split_words(block, separators=_GAPS)
                grams, first = ngrams(w, seed_words)
                maybe = np.flatnonzero(flags[(grams & np.uint64(_FLAGS - 1)).astype(np.int64)])
                low = np.searchsorted(hashes, grams[maybe], "left")
                high = np.searchsorted(hashes, grams[maybe], "right")
                hits = np.flatnonzero(high > low)
                pairs: dict[tuple[int, int], int] = {}
                for h in hits:
                    row = int(w.rows[first[maybe[h]]])
                    for item in owners[low[h]:high[h]]:
                        pairs[row, int(item)] = pairs.get((row, int(item)), 0) + 1
                for (row, item), shared in sorted(pairs.items()):
                    name, words = items[item]
                    # Even apart from each other, the shared seeds must be able to cover enough.
                    if shared * seed_words < min_coverage * len(words):
                        continue
                    parts = tiles(words, w.hashes[w.bounds[row]:w.bounds[row + 1]], seed_words)
                    covered = sum(n for _, _, n in parts) / len(words)
                    if covered >= min_coverage:
                        out.append((block.first + row, name, covered, len(parts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in out], pa.int64())),
                 pa.array([r[1] for r in out], pa.string()),
                 pa.array([r[2] for r in out], pa.float64()),
                 pa.array([r[3] for r in out], pa.int32())],
                ["key", "item", "coverage", "tiles"])
    return compare


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                      text: str = "text", item: str = "item_id", item_text: str = "text", *,
                      seed_words: int = SEED_WORDS, min_coverage: float = MIN_COVERAGE,
                      block_bytes: int = 8 << 20) -> DataFrame:
    """Documents that hold at least ``min_coverage`` of an item: (key, item, coverage, tiles).

    Items are returned as text, keys with their own type.
    """
    tests = benchmark.select(F.col(item).cast("string").alias("item"),
                             F.lower(item_text).alias("text")).filter("text is not null")
    total = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = -(-total // block_bytes) * 2 if total > block_bytes else 1
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(F.col(key), F.lower(text).alias("text"))
    found = []
    for number in range(count):
        part = tests if count == 1 else tests.filter(
            F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number)
        rows = part.collect()
        items = []
        for block in blocks(pa.array([r.text for r in rows], pa.string())):
            w = split_words(block, separators=_GAPS)
            items += [(rows[block.first + i].item, w.hashes[w.bounds[i]:w.bounds[i + 1]])
                      for i in range(block.rows) if w.bounds[i + 1] - w.bounds[i] >= seed_words]
        if items:
            found.append(source.mapInArrow(
                _search(items, seed_words, min_coverage),
                f"key {kind}, item string, coverage double, tiles int"))
    if not found:
        return source.limit(0).select(F.col(key).alias("key"), F.lit("").alias("item"),
                                      F.lit(0.0).alias("coverage"), F.lit(0).alias("tiles"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                      text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged.

    Documents are told apart by their text, so ``key`` may be null or repeated.
    """
    content, found = free_name(docs, "content"), free_name(docs, "found")
    marked = docs.withColumn(content, F.xxhash64(text))
    hits = benchmark_matches(marked, benchmark, content, text, **options).select(
        F.col("key").alias(found)).distinct()
    return marked.join(hits, F.col(content) == F.col(found), "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and its coverage."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_matches(docs, benchmark).select(
        F.col("key").alias("doc_id"), F.col("item").cast("long").alias("item_id"),
        "coverage", "tiles")
