"""Exact similarity join on word shingles by T-occurrence search.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at
least 0.75.  Then they share at least T = 0.75 * n of the n shingles of either one.  The
search follows DivideSkip: of a document's inverted lists, the T - 1 longest are set aside,
so that every partner must occur in one of the remaining, short lists.  Only the short
lists are merged; the long ones are never read, but probed by binary search in the set of
each candidate.

How the work is spread:

1. Tasks hash the shingles of whole texts and send them, packed, to ranges of hash values.
   Each range finds the shingles that occur in two documents or more, with their number
   of documents, which is the length of the inverted list.  Shingles of one document
   cannot count towards T and go no further.
2. A document with fewer than T shared shingles has no partner.  The others keep their
   shared shingles, sorted by list length.  Of documents with equal shared shingles and equal
   set sizes, such as letters from one form, only the first is compared with others.
3. In every short list, each member is compared with the member that shares most of its
   set.  Only members that fail this are compared with the rest of their list, and only
   where the set sizes still allow a link.  A group of n near copies thus costs about n
   comparisons, not n * n.

Defined cases: words are runs of bytes other than ASCII white space, with A-Z folded; a
text of one to four words has one shingle, the whole sequence; null, empty and blank texts
have none and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.columns import free_name
from pitlane.llm.components import connected_components
from pitlane.llm.words import blocks, mix, ngrams, split_words
from pitlane.session import staged

WORDS = 5
PERCENT = 75
_LOW = np.uint64(0xFFFF)
_BITS = np.uint64(16)
_SIZES = -1     # range number of the rows that only carry set sizes


def _shingle_keys(texts: pa.Array, words: int) -> np.ndarray:
    """Sorted distinct keys: 48 bits of shingle hash above 16 bits of row number."""
    parts = []
    for block in blocks(texts):
        w = split_words(block)
        hashes, first = ngrams(w, words)
        found, owners = [hashes], [w.rows[first]]
        counts = np.diff(w.bounds)
        for n in range(1, words):
            rows = np.flatnonzero(counts == n)
            whole = np.full(len(rows), n, dtype=np.uint64)
            for i in range(n):
                whole = mix(whole) + w.hashes[w.bounds[rows] + i]
            found.append(mix(whole))
            owners.append(rows)
        keys = (np.concatenate(found) & ~_LOW) | (
            np.concatenate(owners) + block.first).astype(np.uint64)
        keys.sort()
        parts.append(keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))])
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, dtype=np.uint64)


def _to_ranges(ranges: int, words: int):
    """Task function: texts to packed shingles per hash range, and set sizes per row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = (1 << 64) // ranges + 1
        limits = np.array([i * step for i in range(1, ranges)], dtype=np.uint64)
        for whole in batches:
            for start in range(0, whole.num_rows, 1 << 16):
                batch = whole.slice(start, 1 << 16)
                ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                keys = _shingle_keys(batch.column("text"), words)
                rows = (keys & _LOW).astype(np.int64)
                sizes = np.bincount(rows, minlength=len(ids))
                out = [(_SIZES - int(ids[0]) % ranges, ids.tobytes(), sizes.tobytes())]
                cuts = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
                for i in np.flatnonzero(np.diff(cuts)):
                    part, mine = keys[cuts[i]:cuts[i + 1]], rows[cuts[i]:cuts[i + 1]]
                    present = np.flatnonzero(np.bincount(mine, minlength=len(ids)))
                    place = np.zeros(len(ids), dtype=np.uint64)
                    place[present] = np.arange(len(present))
                    out.append((int(i), ids[present].tobytes(),
                                ((part & ~_LOW) | place[mine]).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in out], pa.int64()),
                     pa.array([r[1] for r in out], pa.binary()),
                     pa.array([r[2] for r in out], pa.binary())], ["part", "ids", "keys"])
    return pack


_SHARED = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("shared", pa.int64())])


def _find_shared(group: pa.Table) -> pa.Table:
    """Shingles of one hash range held by two rows or more, once for each of these rows.

    A shared shingle is written as its number of rows (15 bits, clipped) above its 48-bit
    hash, so that sorting puts the short inverted lists first.
    """
    ids = [np.frombuffer(x, dtype=np.int64) for x in group.column("ids").to_pylist()]
    keys = [np.frombuffer(x, dtype=np.uint64) for x in group.column("keys").to_pylist()]
    if group.column("part")[0].as_py() < 0:
        n = np.concatenate([k.view(np.int64) for k in keys])
        return pa.table([np.concatenate(ids), n, pa.nulls(len(n), _SHARED.field(2).type)],
                        schema=_SHARED)
    base = np.cumsum([0] + [len(x) for x in ids[:-1]])
    owner = np.concatenate([(k & _LOW).astype(np.int64) + b for k, b in zip(keys, base)])
    hashes = np.concatenate(keys) >> _BITS
    order = np.argsort(hashes)
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    length = np.diff(np.append(first, len(hashes)))
    shared = np.repeat(length > 1, length)
    value = np.repeat(np.minimum(length, 0x7FFF).astype(np.int64) << 48, length)[shared]
    value += hashes[shared].astype(np.int64)
    return pa.table([np.concatenate(ids)[owner[shared]], pa.nulls(len(value), pa.int64()), value],
                    schema=_SHARED)


def shingle_sets(docs: DataFrame, key: str, text: str, words: int = WORDS,
                 percent: int = PERCENT) -> DataFrame:
    """Set size n of every row and, where a partner is possible, its sorted shared shingles."""
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        _to_ranges(ranges, words), "part long, ids binary, keys binary")
    found = packed.groupBy("part").applyInArrow(
        _find_shared, "id long, n long, shared long")
    sets = found.groupBy("id").agg(F.max("n").alias("n"),
                                   F.collect_list("shared").alias("shared"))
    possible = F.size("shared") * 100 >= F.col("n") * percent
    return sets.select("id", "n", F.when(possible & (F.col("n") > 0),
                                         F.sort_array("shared")).alias("shared"))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether members x and y of one short list could still share enough shingles.

    A list holds at most the shingles of x from its place on, and the same for y, if it is
    the first list that they share.
    """
    left = F.least(F.col(f"{x}.s") - F.col(f"{x}.place"), F.col(f"{y}.s") - F.col(f"{y}.place"))
    return left * 100 >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n") - left)


def overlap(a: Column, b: Column) -> Column:
    """Size of the intersection of two sorted arrays, by binary probes of the longer one."""
    @F.arrow_udf("long")
    def probe(left: pa.Array, right: pa.Array) -> pa.Array:
        (lo, lv), (ro, rv) = [(x.offsets.to_numpy(), x.values.to_numpy()) for x in (left, right)]
        out = np.zeros(len(left), dtype=np.int64)
        for i in range(len(left)):
            short, long = lv[lo[i]:lo[i + 1]], rv[ro[i]:ro[i + 1]]
            if len(short) > len(long):
                short, long = long, short
            at = np.minimum(np.searchsorted(long, short), len(long) - 1)
            out[i] = np.count_nonzero(long[at] == short)
        return pa.array(out)
    return probe(a, b)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (a, b) whose similarity reaches the threshold."""
    x = sets.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("shared").alias("sa"))
    y = sets.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("shared").alias("sb"))
    both = pairs.join(x, "a").join(y, "b").withColumn("both", overlap(F.col("sa"), F.col("sb")))
    return both.filter(F.col("both") * 100 >= percent * (F.col("na") + F.col("nb") - F.col("both"))
                       ).select("a", "b")


def _among_distinct(sets: DataFrame, percent: int) -> DataFrame:
    """Measure the inverted lists again now that each set occurs once; drop what stands alone."""
    rows = sets.select("id", "n", F.explode("shared").alias("shingle"))
    lengths = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    value = F.shiftleft(F.least("length", F.lit(0x7FFF)), 48) + F.col("shingle").bitwiseAND(
        F.lit((1 << 48) - 1))
    return rows.join(lengths, "shingle").groupBy("id").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(value)).alias("shared")).filter(
        F.size("shared") * 100 >= F.col("n") * percent)


def similar_pairs(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) that join every group of similar sets; ``sets`` has distinct sets."""
    sets = staged(_among_distinct(sets, percent), "distinct-shared")
    size = F.size("shared")
    kept = size - F.ceil(F.col("n") * percent / 100) + 1
    lists = staged(sets.select("id", "n", size.alias("s"), F.posexplode(
        F.slice("shared", 1, kept.cast("int"))).alias("place", "shingle")).select(
        "shingle", F.struct((F.col("s") / F.col("n")).alias("part"), (-F.col("id")).alias("order"),
                            "id", "n", "s", "place").alias("m")), "short-lists")
    heads = lists.groupBy("shingle").agg(F.max("m").alias("h"), F.count(F.lit(1)).alias("rows")
                                         ).filter("rows > 1").drop("rows")
    led = staged(lists.join(heads, "shingle").filter("m.id <> h.id"), "led-lists")
    tried = led.filter(_may_link("m", "h", percent)).select(
        F.col("m.id").alias("a"), F.col("h.id").alias("b")).distinct()
    links = staged(_linked(tried, sets, percent), "links")
    # Members in another group than the head of a list still have to meet the rest of that list.
    groups = connected_components(links)
    led = led.join(groups.select(F.col("node").alias("id"), F.col("component").alias("g")),
                   F.col("m.id") == F.col("id"), "left").select(
        "shingle", "m", "h", F.coalesce("g", F.col("m.id")).alias("g"))
    of_head = groups.select(F.col("node").alias("id"), F.col("component").alias("hg"))
    led = led.join(of_head, F.col("h.id") == F.col("id"), "left").select(
        "shingle", "m", "g", F.coalesce("hg", F.col("h.id")).alias("hg"))
    apart = led.filter("g <> hg").select("shingle", "m", "g")
    others = led.select("shingle", F.col("m").alias("o"), F.col("g").alias("og"))
    rest = apart.join(others, "shingle").filter("g <> og").filter(
        _may_link("m", "o", percent)).select(
        F.least("m.id", "o.id").alias("a"), F.greatest("m.id", "o.id").alias("b")).distinct()
    return links.union(_linked(rest, sets, percent))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", *,
                   words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Every key with its set size and the smallest key that links reach from it.

    ``key`` must be a unique integer column.  Returns (id, n, component).
    """
    sets = staged(shingle_sets(docs, key, text, words, percent), "shingle-sets")
    usable = sets.filter(F.col("shared").isNotNull())
    # Shingles of one document alone link nothing.  Documents with equal shared shingles and equal
    # set sizes therefore have the same links, and one of them stands for all.
    content = F.struct("n", F.size("shared"), F.xxhash64("shared"), F.xxhash64(F.lit(1), "shared"))
    together = F.size("shared") * 100 >= percent * (2 * F.col("n") - F.size("shared"))
    classes = usable.select("id", content.alias("content"), together.alias("together"))
    firsts = staged(classes.groupBy("content").agg(F.min("id").alias("first")), "classes")
    members = staged(classes.join(firsts, "content").select("id", "first", "together"), "members")
    distinct_sets = staged(usable.join(members.filter("id = first").select("id"), "id", "left_semi"),
                           "distinct-sets")
    labels = connected_components(similar_pairs(distinct_sets, percent))
    reached = members.join(labels.withColumnRenamed("node", "first"), "first", "left").select(
        "id", F.coalesce("component", F.when(F.col("together"), F.col("first"))).alias("component"))
    return sets.select("id", "n").join(reached, "id", "left").select(
        "id", "n", F.coalesce("component", "id").alias("component"))


def _with_row_ids(docs: DataFrame, key: str, row: str) -> DataFrame:
    """``docs`` with a unique number ``row``, without rows that repeat another in every column.

    The number is the key; where that is null or repeated, it is a hash of the whole row,
    above any usual key.
    """
    again = free_name(docs, "again")
    repeated = staged(docs.groupBy(F.col(key).alias(again)).agg(F.count(F.lit(1)).alias("_rows")).filter(
        (F.col("_rows") > 1) | F.col(again).isNull()).select(again), "repeated-keys")
    by_key = F.col(key).cast("long")
    if repeated.isEmpty():
        return docs.withColumn(row, by_key)
    same = docs[key].eqNullSafe(F.col(again))
    content = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    others = docs.join(repeated, same, "left_semi").withColumn(
        row, F.shiftrightunsigned(content, 2).bitwiseOR(F.lit(1 << 62))).dropDuplicates([row])
    return docs.join(repeated, same, "left_anti").withColumn(row, by_key).unionByName(others)


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of similar texts, the one with the smallest key.

    Of equal rows one stays; different texts stay even if their keys are null or equal.
    """
    row, gone, columns = free_name(docs, "row"), free_name(docs, "gone"), docs.columns
    docs = _with_row_ids(docs, key, row)
    dropped = similar_groups(docs, row, text).filter("component <> id").select(
        F.col("id").alias(gone))
    return docs.join(dropped, F.col(row) == F.col(gone), "left_anti").select(*columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_groups(docs).select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                                       F.col("component").alias("component_id"))
