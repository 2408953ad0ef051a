"""Group spelling variants: words that differ by one letter, led by their frequent form.

The vocabulary is a finite-state acceptor.  Composed with a transducer that makes one edit,
and with the acceptor again, it accepts exactly the pairs of words that are one inserted,
deleted or replaced letter apart.  The composed machine first reads equal letters, then makes
its edit where the two words first differ, and then reads equal letters to the end.

The pairs are divided by how the machine starts, so that no task sees the whole vocabulary:

- A prefix held by at most ``PART_WORDS`` words is one partition.  A task builds the minimised
  acceptor of its words and walks the composed machine from the prefix on.
- For longer partitions the edit may come right behind the prefix, or later.  Later edits
  belong to prefixes that are one letter longer.  Behind an edit only equal letters follow,
  so edits right behind a prefix are found by grouping the words by what remains.  Such a
  group has at most one word per letter of the alphabet, and one more.

Every pair is found once, at the place where its words first differ.

Defined cases: null texts have no words; runs of any length are words; words of equal count
are ordered by code point.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.words import mix
from pitlane.session import staged

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10
PART_WORDS = 20_000
_END = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(word: Column) -> Column:
    """``word`` with A to Z in lower case and all other letters as they are."""
    return F.when(F.lower(word) == word, word).otherwise(
        F.translate(word, _CAPITALS, _CAPITALS.lower()))


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text",
                min_letters: int = MIN_LETTERS) -> DataFrame:
    """Every unbroken run of letters in the texts, as (id, word) rows."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_letters},}}"), 0)
    rows = docs.select(F.col(key).alias("id"), F.explode(runs).alias("run"))
    return rows.select("id", fold_ascii(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS,
               min_count: int = MIN_COUNT) -> DataFrame:
    """Words that are long and frequent enough, with their number n."""
    return words.filter(F.length("word") >= min_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


@dataclass
class Acceptor:
    """Minimal acceptor of sorted words.

    State s has edges ``first[s]`` to ``first[s + 1]``, ordered by letter.  ``skipped`` is the
    number of words of the source state that come before the edge, so the sum along a path is
    the number of its word.  ``prefixes`` lists (state, first word) of every distinct prefix.
    """

    final: np.ndarray
    first: np.ndarray
    letter: np.ndarray
    target: np.ndarray
    skipped: np.ndarray
    edge_of: np.ndarray
    prefixes: tuple[np.ndarray, np.ndarray]


def minimal_acceptor(words: list[str]) -> Acceptor:
    """Build the acceptor of distinct words in code-point order, from their ends backwards."""
    size = np.array([len(w) for w in words])
    start = np.cumsum(size) - size
    letters, text = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32),
                              return_inverse=True)
    shared = np.zeros(len(words), dtype=np.int64)         # letters shared with the word before
    shared[0] = -1
    open_, depth = np.arange(1, len(words)), 0
    while len(open_):
        open_ = open_[size[open_ - 1] > depth]
        open_ = open_[text[start[open_ - 1] + depth] == text[start[open_] + depth]]
        depth += 1
        shared[open_] = depth
    values, finals, firsts, edges = [], [], [], []
    below, below_value, nodes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), 0
    for depth in range(int(size.max()), -1, -1):
        here = np.flatnonzero((shared < depth) & (size >= depth))
        final = size[here] == depth
        value = np.where(final, _END, np.uint64(0))
        if len(below):
            parent = np.searchsorted(here, below, side="right") - 1
            letter = text[start[below] + depth]
            np.add.at(value, parent, mix(below_value * _STEP + letter.astype(np.uint64)))
            edges.append((nodes + parent, letter, nodes - len(below) + np.arange(len(below)),
                          below - here[parent]))
        value = mix(value)
        values.append(value)
        finals.append(final)
        firsts.append(here)
        below, below_value, nodes = here, value, nodes + len(here)
    # Prefixes with the same continuations are one state.
    _, sample, state = np.unique(np.concatenate(values), return_index=True, return_inverse=True)
    source, letter, target, skipped = (np.concatenate(c) for c in zip(*edges))
    is_sample = np.zeros(nodes, dtype=bool)
    is_sample[sample] = True
    kept = np.flatnonzero(is_sample[source])
    kept = kept[np.lexsort((letter[kept], state[source[kept]]))]
    source, letter, target = state[source[kept]], letter[kept], state[target[kept]]
    edge_of = np.full((len(sample), len(letters)), -1, dtype=np.int32)
    edge_of[source, letter] = np.arange(len(kept))
    return Acceptor(np.concatenate(finals)[sample], np.searchsorted(source, np.arange(
        len(sample) + 1)), letter, target, skipped[kept], edge_of, (state, np.concatenate(firsts)))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated integer ranges, and the number of the range each value comes from."""
    counts = ends - starts
    owner = np.repeat(np.arange(len(starts)), counts)
    return np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner], owner


def near_pairs(a: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all word pairs that the acceptor, one edit and the acceptor accept together."""
    state, word = a.prefixes
    edge, at = _ranges(a.first[state], a.first[state + 1])
    here = state[at]
    # Replace: both words go on, by different letters.
    other, own = _ranges(edge + 1, a.first[here + 1])
    p, u = a.target[edge[own]], word[at[own]] + a.skipped[edge[own]]
    q, v = a.target[other], word[at[own]] + a.skipped[other]
    # Insert: one word has a letter more.  Both end behind it, or go on by the other's next letter.
    longer, u_longer = a.target[edge], word[at] + a.skipped[edge]
    both_end = a.final[here] & a.final[longer]
    pairs = [(u_longer[both_end], word[at[both_end]])]
    following, own = _ranges(a.first[here], a.first[here + 1])
    same = a.edge_of[longer[own], a.letter[following]]
    ok = (same >= 0) & (a.letter[following] != a.letter[edge[own]])
    own, following, same = own[ok], following[ok], same[ok]
    p = np.concatenate([p, a.target[same]])
    u = np.concatenate([u, u_longer[own] + a.skipped[same]])
    q = np.concatenate([q, a.target[following]])
    v = np.concatenate([v, word[at[own]] + a.skipped[following]])
    while len(p):                                         # behind the edit only equal letters follow
        both_end = a.final[p] & a.final[q]
        pairs.append((u[both_end], v[both_end]))
        edge, own = _ranges(a.first[p], a.first[p + 1])
        same = a.edge_of[q[own], a.letter[edge]]
        ok = same >= 0
        own, edge, same = own[ok], edge[ok], same[ok]
        p, u = a.target[edge], u[own] + a.skipped[edge]
        q, v = a.target[same], v[own] + a.skipped[same]
    return tuple(np.concatenate(side) for side in zip(*pairs))


_NEAR = "word string, near long, best struct<less: long, form: string>"


def _near_in_part(group: pa.Table) -> pa.Table:
    """Near words of one partition: their number and the most frequent one, per word."""
    group = group.sort_by("word")                         # byte order is code-point order
    words, n = group.column("word").to_pylist(), group.column("n").to_numpy()
    u, v = near_pairs(minimal_acceptor(words)) if len(words) > 1 else (np.zeros(0, np.int64),) * 2
    u, v = np.concatenate([u, v]), np.concatenate([v, u])
    order = np.lexsort((v, -n[v], u))
    u, v = u[order], v[order]
    first = np.flatnonzero(np.diff(u, prepend=-1))
    best = pa.StructArray.from_arrays([pa.array(-n[v[first]], pa.int64()),
                                       pa.array([words[i] for i in v[first]], pa.string())],
                                      ["less", "form"])
    return pa.table([pa.array([words[i] for i in u[first]], pa.string()),
                     pa.array(np.diff(np.append(first, len(u))), pa.int64()), best],
                    ["word", "near", "best"])


def _near_behind(words: DataFrame, depth: int) -> DataFrame:
    """Near words whose first difference is at letter ``depth``, for words (word, n)."""
    whole = F.struct(F.col("word").alias("rest"), F.lit("").alias("letter"))
    without = F.struct(F.concat(F.substring("word", 1, depth),
                                F.substring("word", depth + 2, 1 << 30)).alias("rest"),
                       F.substring("word", depth + 1, 1).alias("letter"))
    ways = F.when(F.length("word") > depth, F.array(whole, without)).otherwise(F.array(whole))
    member = F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"), "way.letter")
    groups = words.select("word", "n", F.explode(ways).alias("way")).groupBy("way.rest").agg(
        F.sort_array(F.collect_list(member)).alias("members")).filter(F.size("members") > 1)
    following = F.substring("rest", depth + 1, 1)
    mine = groups.select("members", following.alias("next"), F.explode("members").alias("m"))
    # A letter put before an equal one makes the words differ further on, not here.
    others = F.filter("members", lambda o: (o["form"] != F.col("m.form")) & ~(
        (o["letter"] == "") & (F.col("m.letter") == F.col("next"))) & ~(
        (F.col("m.letter") == "") & (o["letter"] == F.col("next"))))
    return mine.select(F.col("m.form").alias("word"), others.alias("others")).filter(
        F.size("others") > 0).select("word", F.size("others").cast("long").alias("near"), F.struct(
            F.col("others")[0]["less"].alias("less"), F.col("others")[0]["form"].alias("form")
        ).alias("best"))


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """(word, near, best) of every word (word, n) that has near words.

    ``near`` counts them; ``best`` holds the most frequent one and its count below zero.
    """
    found, depth = [], 0
    while True:
        prefix = F.substring("word", 1, depth)
        # Fewer than (number of words / part_words) prefixes are this frequent.
        frequent = staged(words.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("rows"))
                          .filter(F.col("rows") > part_words).select("prefix"), "prefixes")
        parts = words.withColumn("prefix", prefix)
        found.append(parts.join(frequent, "prefix", "left_anti").groupBy("prefix").applyInArrow(
            _near_in_part, _NEAR))
        if frequent.isEmpty():
            break
        words = parts.join(frequent, "prefix", "left_semi").select("word", "n")
        found.append(_near_behind(words, depth))
        depth += 1
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy("word").agg(F.sum("near").alias("near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form reached from every word of (word, form), as (word, root).

    A form is ``RATIO`` times as frequent as its word, so paths are short and never close.
    Each round doubles the distance covered.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = staged(reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias(
                "moved")), "roots")
        reached = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, ratio: int = RATIO,
                      part_words: int = PART_WORDS) -> DataFrame:
    """Each word (word, n) with its form, the last form behind that, and its near words.

    The form is the most frequent near word, if it is ``ratio`` times as frequent as the word.
    """
    words = staged(words, "vocabulary")
    near = words.join(near_words(words, part_words), "word", "left")
    leads = -F.col("best.less") >= ratio * F.col("n")
    near = staged(near.select("word", "n", F.coalesce("near", F.lit(0)).alias("n_near"),
                              F.when(leads, F.col("best.form")).alias("form"),
                              F.when(leads, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(near.filter("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return spelling_variants(vocabulary(letter_runs(docs)))
