"""Random forests for many classes and for numbers, grown on Spark.

Every row gets a bootstrap weight in each tree from a seeded hash.  Nodes with more than
``GROUP_ROWS`` rows are split from counts that Spark sums by tree, node, feature, bin and
class.  The rows of a smaller node are brought together, and one task grows all that is below
it, so memory per task does not depend on the number of rows.  Only classes that occur in a
node cost time or space there, so hundreds of classes are no harder than two.

Nodes are numbered as a heap (children of p are 2p+1 and 2p+2).  A fitted forest is a table
with the splits and leaves of each grown part.
"""

from __future__ import annotations

import json
import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.boosting import fit_edges
from pitlane.session import staged

try:
    from pyspark import cloudpickle
    # ship this module's task code by value, so executors need no install
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

GROUP_ROWS = 500_000                  # a larger node is split from counts
BLOCK_CELLS = 1 << 24                 # rows times classes that one scoring task holds
PARTS = 16                            # groups of trees that score a block of rows side by side
_POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(15)])
_ROW = {"x": np.uint16, "c": np.int32, "y": np.float64, "w": np.uint8}
_LISTS = {"node": "int", "feature": "int", "bin": "int", "leaf": "int", "cls": "int", "value": "double"}
_PART_SCHEMA = "tree int, " + ", ".join(f"{name} array<{kind}>" for name, kind in _LISTS.items())


@dataclass
class Forest:
    """Fitted trees; ``n_classes`` is 0 for a forest that predicts numbers."""
    features: list
    edges: list          # per feature, sorted bin edges
    n_classes: int
    trees: int
    parts: DataFrame

    def save(self, path: str) -> None:
        spark = self.parts.sparkSession
        meta = json.dumps([self.features, self.edges, self.n_classes, self.trees])
        spark.createDataFrame([(meta,)], "value string").coalesce(1).write.text(f"{path}/meta")
        self.parts.write.parquet(f"{path}/parts")

    @staticmethod
    def load(path: str) -> "Forest":
        spark = SparkSession.active()
        meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
        return Forest(*meta, spark.read.parquet(f"{path}/parts"))


def _weights(h: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in a tree's bootstrap sample (Poisson with mean 1)."""
    h = h + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON, (h >> np.uint64(11)) / 2.0 ** 53, side="right").astype(np.uint8)


def _descend(x: np.ndarray, node, feature, cut, root: int = 0) -> np.ndarray:
    """Heap number of the last node that each row of bins reaches."""
    at = np.full(len(x), root, dtype=np.int64)
    if not len(node):
        return at
    f, b = np.full(2 * int(max(node)) + 3, -1), np.zeros(2 * int(max(node)) + 3, dtype=np.int64)
    f[node], b[node] = feature, cut
    moving = np.arange(len(x))
    while len(moving):
        moving = moving[f[at[moving]] >= 0]
        here = at[moving]
        at[moving] = 2 * here + 1 + (x[moving, f[here]] > b[here])
    return at


def _squares(starts: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each entry adds to the squared sum of the entries so far, and its part of the whole square.

    The sums begin anew at each of ``starts``.
    """
    sizes, run = np.diff(np.append(starts, len(v))), np.cumsum(v) - v
    before = run - np.repeat(run[starts], sizes)
    return v * (2 * before + v), v * np.repeat(np.add.reduceat(v, starts), sizes)


def _sorted_cuts(node, b, w, square, cross, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Gain and bin of the best cut of each node, from entries in order of node and bin."""
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    last = np.diff(node, append=-1) != 0
    ends = np.flatnonzero(~last[:-1] & (b[1:] != b[:-1]))
    at = np.searchsorted(starts, ends, side="right") - 1

    def running(values):
        total = np.cumsum(values)
        return total[ends] - (total[starts] - values[starts])[at], np.add.reduceat(values, starts)[at]

    (left, all_w), (square, _), (cross, all_s) = running(w), running(square), running(cross)
    gain = square / left + (all_s - 2 * cross + square) / (all_w - left) - all_s / all_w
    gains, cuts = np.zeros(count), np.zeros(count, dtype=np.int64)
    if len(ends):
        firsts = np.flatnonzero(np.diff(at, prepend=-1))
        best = np.maximum.reduceat(gain, firsts)
        tops = np.flatnonzero(gain == np.repeat(best, np.diff(np.append(firsts, len(gain)))))
        tops = tops[np.flatnonzero(np.diff(at[tops], prepend=-1))]       # the first bin of equal ones
        gains[node[ends[tops]]], cuts[node[ends[tops]]] = gain[tops], b[ends[tops]]
    return gains, cuts


def _best_cuts(node, b, c, w, s, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Gain and bin of the best cut of each node by one feature.

    Entries have a bin, a class, a weight and a sum.  A side's worth is the sum of its squared
    class sums over its weight: Gini impurity if sums are weights, variance if there is one class.
    """
    by_class = np.lexsort((b, c, node))
    n, k = node[by_class], c[by_class]
    square, cross = np.empty(len(n)), np.empty(len(n))
    square[by_class], cross[by_class] = _squares(np.flatnonzero(
        (np.diff(n, prepend=-1) != 0) | (np.diff(k, prepend=-1) != 0)), s[by_class])
    by_bin = np.lexsort((b, node))
    return _sorted_cuts(*(v[by_bin] for v in (node, b, w, square, cross)), count)


def _grow(x, c, y, w, root: int, depth: int, draw: int, rng) -> dict:
    """Splits and leaves below ``root``, level by level; each split looks at ``draw`` features.

    Rows are sorted once by each feature.  Splitting a node keeps these orders within both of
    its children, so a level costs time in proportion to its rows.
    """
    order = np.lexsort((y, c, *x.T))             # sums do not depend on the order of rows
    x, c, y, w = np.ascontiguousarray(x[order].T), c[order], y[order], w[order].astype(np.float64)
    s, at, found, many = w * y, np.full(len(w), root, dtype=np.int64), [], bool(c.any())
    by_bin = [np.argsort(v, kind="stable") for v in x]
    by_class = [o[np.argsort(c[o], kind="stable")] for o in by_bin] if many else []
    nodes, sizes = np.array([root]), np.array([len(w)])
    square, cross, right = np.empty(len(w)), np.empty(len(w)), np.empty(len(w), dtype=bool)
    for _ in range((root + 1).bit_length() - 1, depth):
        if not len(nodes):
            break
        idx, starts = np.repeat(np.arange(len(nodes)), sizes), np.cumsum(sizes) - sizes
        varies = np.column_stack([v[o[starts]] != v[o[starts + sizes - 1]] for v, o in zip(x, by_bin)])
        told = [v[by_bin[0]] for v in ((c, y) if many else (y,))]
        mixed = np.any([np.minimum.reduceat(v, starts) != np.maximum.reduceat(v, starts) for v in told], axis=0)
        rank = np.argsort(np.argsort(rng.random(varies.shape) + ~varies, axis=1), axis=1)
        chosen = varies & (rank < draw) & mixed[:, None]
        gain, feature, cut = np.full(len(nodes), 1e-9), np.full(len(nodes), -1), np.zeros(len(nodes), int)
        for f, v in enumerate(x):
            mine = np.flatnonzero(chosen[:, f].take(idx))
            if not len(mine):
                continue
            node, rows = idx.take(mine), by_bin[f].take(mine)
            new = np.diff(node, prepend=-1) != 0
            if many:
                by = by_class[f].take(mine)
                new |= np.diff(c.take(by), prepend=-1) != 0
                square[by], cross[by] = _squares(np.flatnonzero(new), s.take(by))
                squares = square.take(rows), cross.take(rows)
            else:
                squares = _squares(np.flatnonzero(new), s.take(rows))
            g, b = _sorted_cuts(node, v.take(rows), w.take(rows), *squares, len(nodes))
            better = g > gain * (1 + 1e-9)
            gain[better], feature[better], cut[better] = g[better], f, b[better]
        split = feature >= 0
        found.append((nodes[split], feature[split], cut[split]))
        moves = np.flatnonzero(split.take(idx))
        idx, rows = idx.take(moves), by_bin[0].take(moves)
        right[rows] = x.ravel().take((feature * len(w)).take(idx) + rows) > cut.take(idx)
        at[rows] = (2 * nodes + 1).take(idx) + right.take(rows)
        n_right = np.bincount(idx, right.take(rows), len(nodes)).astype(np.int64)[split]
        nodes = (2 * nodes[split, None] + [1, 2]).ravel()
        sizes = np.column_stack([sizes[split] - n_right, n_right]).ravel()
        is_right = np.repeat(np.arange(len(nodes)) % 2 == 1, sizes)
        places = np.flatnonzero(~is_right), np.flatnonzero(is_right)
        for orders in (by_bin, by_class):
            for f, o in enumerate(orders):
                o, orders[f] = o.take(moves), np.empty(len(moves), dtype=np.int64)
                side = right.take(o)
                orders[f][places[0]], orders[f][places[1]] = o[~side], o[side]
    order = np.lexsort((c, at)) if many else np.argsort(at, kind="stable")
    leaf, cls = at[order], c[order]
    starts = np.flatnonzero((np.diff(leaf, prepend=-1) != 0) | (np.diff(cls, prepend=-1) != 0))
    leaf, cls, sums = leaf[starts], cls[starts], np.add.reduceat(s[order], starts)
    weight = np.bincount(at, w)[leaf]
    node, feature, cut = (np.concatenate(a) for a in zip(*found)) if found else [np.zeros(0, int)] * 3
    return {"node": node, "feature": feature, "bin": cut, "leaf": leaf, "cls": cls, "value": sums / weight}


def _part_table(tree: int, part: dict) -> pa.Table:
    arrays = {k: pa.array([v], pa.list_(pa.float64() if k == "value" else pa.int32()))
              for k, v in part.items()}
    return pa.table({"tree": pa.array([tree], pa.int32()), **arrays})


def _columns(batches, edges):
    """Hash, bins, class and target of the rows, in blocks of about ``GROUP_ROWS``.

    What is then told of a tree or node is told once a block, however small the batches are.
    """
    def block():
        h, c, y, *x = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
        return h.astype(np.int64).view(np.uint64), _bins(x, edges), c, y

    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= GROUP_ROWS:
            yield block()
            held = []
    if held:
        yield block()


def _bins(columns, edges) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, v) for v, e in zip(columns, edges)]).astype(np.uint16)


def _split_large(data: DataFrame, edges, trees: int, depth: int, draw: int, seed: int) -> dict:
    """Splits (node, feature, bin) per tree of all nodes with more than ``GROUP_ROWS`` rows."""
    tops = {t: ([], [], []) for t in range(trees)}
    large = {(t, 0) for t in range(trees)} if data.count() > GROUP_ROWS else set()
    while large:
        def counts(batches):
            for h, x, c, y in _columns(batches, edges):
                for t in sorted({t for t, _ in large}):
                    w, at = _weights(h, t), _descend(x, *tops[t])
                    for node in (n for n in np.unique(at).tolist() if (t, n) in large):
                        rows = np.flatnonzero((at == node) & (w > 0))
                        for f in range(x.shape[1]):
                            key = c[rows].astype(np.int64) << 16 | x[rows, f]
                            keys, i = np.unique(key, return_inverse=True)
                            yield pa.RecordBatch.from_pydict({
                                "tree": np.full(len(keys), t, np.int32), "node": np.full(len(keys), node, np.int32),
                                "f": np.full(len(keys), f, np.int32), "b": keys & 0xFFFF, "c": keys >> 16,
                                "n": np.bincount(i, minlength=len(keys)),
                                "w": np.bincount(i, w[rows], len(keys)),
                                "s": np.bincount(i, w[rows] * y[rows], len(keys))})

        def choose(group: pa.Table) -> pa.Table:
            g = {k: group.column(k).to_numpy() for k in group.column_names}
            order = np.lexsort((g["c"], g["b"], g["f"]))
            g = {k: v[order] for k, v in g.items()}
            tree, node = int(g["tree"][0]), int(g["node"][0])
            best, drawn = (1e-9, -1, 0, 0, 0), 0
            for f in np.random.default_rng([seed, tree, node]).permutation(len(edges)):
                m = g["f"] == f
                if drawn < draw and len(np.unique(g["b"][m])) > 1:
                    drawn += 1
                    gain, cut = _best_cuts(np.zeros(m.sum(), int), *(g[k][m] for k in "bcws"), 1)
                    left = int(g["n"][m & (g["b"] <= cut[0])].sum())
                    best = max(best, (gain[0], int(f), int(cut[0]), left, int(g["n"][m].sum()) - left))
            return pa.table({k: [v] for k, v in zip(("tree", "node", "f", "b", "n_left", "n_right"),
                                                    (tree, node, *best[1:]))})

        summed = data.mapInArrow(counts, "tree int, node int, f int, b long, c long, n long, w double, s double"
                                 ).groupBy("tree", "node", "f", "b", "c").agg(
            *[F.sum(v).alias(v) for v in "nws"])
        cuts = summed.groupBy("tree", "node").applyInArrow(
            choose, "tree long, node long, f long, b long, n_left long, n_right long").collect()
        large = set()
        for r in (r for r in cuts if r["f"] >= 0):
            for kept, value in zip(tops[r["tree"]], (r["node"], r["f"], r["b"])):
                kept.append(value)
            below = 2 * r["node"] + 1
            large |= {(r["tree"], n) for n, size in ((below, r["n_left"]), (below + 1, r["n_right"]))
                      if size > GROUP_ROWS and (n + 1).bit_length() <= depth}
    return tops


def _fit(df: DataFrame, features, cls, target, n_classes: int, trees: int, depth: int, draw: int,
         seed: int, max_bins: int) -> Forest:
    features = list(features)
    edges = fit_edges(df, features, min(max_bins, 1 << 16))
    data = df.select(F.xxhash64(F.lit(seed), *df.columns).alias("h"), cls.cast("int").alias("c"),
                     target.cast("double").alias("y"), *[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)])
    tops = _split_large(data, edges, trees, depth, draw, seed)

    def deal(batches):
        for h, x, c, y in _columns(batches, edges):
            for t in range(trees):
                w, at, out = _weights(h, t), _descend(x, *tops[t]), []
                for node in np.unique(at).tolist():
                    rows = np.flatnonzero((at == node) & (w > 0))
                    packed = [a[rows].astype(kind).tobytes() for a, kind in zip((x, c, y, w), _ROW.values())]
                    out.append((t, node, *packed))
                yield pa.RecordBatch.from_pydict({k: [r[i] for r in out] for i, k in enumerate(("tree", "node", *_ROW))})

    def grow(group: pa.Table) -> pa.Table:
        tree, node = group.column("tree")[0].as_py(), group.column("node")[0].as_py()
        x, c, y, w = (np.frombuffer(b"".join(group.column(k).to_pylist()), dtype=kind) for k, kind in _ROW.items())
        if not len(w):                           # a tree of few rows may have drawn none
            return _part_table(tree, dict.fromkeys(_LISTS, [])).slice(1)
        rng = np.random.default_rng([seed, tree, node])
        part = _grow(x.reshape(len(w), -1), c, y, w, node, depth, draw, rng)
        return _part_table(tree, part)

    dealt = data.mapInArrow(deal, "tree long, node long, x binary, c binary, y binary, w binary")
    parts = dealt.repartition(trees, "tree", "node").groupBy("tree", "node").applyInArrow(grow, _PART_SCHEMA)
    top = [(t, *map(list, cuts), [], [], []) for t, cuts in tops.items() if cuts[0]]
    if top:
        parts = parts.unionByName(df.sparkSession.createDataFrame(top, _PART_SCHEMA))
    parts = staged(parts, "forest")
    return Forest(features, edges, n_classes, parts.select("tree").distinct().count(), parts)


def fit_forest_classifier(train: DataFrame, features, n_classes: int, trees: int = 300,
                          depth: int = 14, seed: int = 42, label: str = "label",
                          max_bins: int = 32) -> Forest:
    """Bootstrapped Gini forest over the square root of the features per split.

    Coded ids are told apart when ``max_bins`` is at least the number of codes.
    """
    draw = math.ceil(math.sqrt(len(features)))
    return _fit(train, features, F.col(label), F.lit(1.0), n_classes, trees, depth, draw, seed, max_bins)


def fit_forest_regressor(rows: DataFrame, features, target: str, trees: int = 200,
                         depth: int = 14, seed: int = 42, max_bins: int = 32) -> Forest:
    """Bootstrapped regression forest considering every feature at each split."""
    return _fit(rows, features, F.lit(0), F.col(target), 0, trees, depth, len(features), seed, max_bins)


def _score(model: Forest, df: DataFrame) -> DataFrame:
    """Every distinct feature vector with ``_mean``, its leaf values averaged over the trees."""
    feats, edges, trees, width = model.features, model.edges, model.trees, max(model.n_classes, 1)
    vectors = staged(df.select(*[F.col(f).cast("double") for f in feats]).distinct(), "forest-rows")
    blocks = max(1, math.ceil(vectors.count() * width / BLOCK_CELLS))
    parts = min(trees, max(4, PARTS // blocks))
    tasks = 2 * parts * blocks
    asked = vectors.select("*", F.pmod(F.xxhash64(*feats), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    grown = model.parts.select("*", (F.col("tree") % parts).alias("part"), F.explode(
        F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    schema = ", ".join(f"`{f}` double" for f in feats)

    def add(rows: pa.Table, forest: pa.Table) -> pa.Table:
        x = _bins([rows.column(f).to_numpy() for f in feats], edges)
        total = np.zeros((len(x), width), dtype=np.float32)
        tree = forest.column("tree").to_numpy()
        lists = [forest.column(k).combine_chunks() for k in _LISTS]
        for t in np.unique(tree) if len(x) else []:
            mine = np.flatnonzero(tree == t)
            node, feature, cut, leaf, cls, value = (
                np.concatenate([a[int(i)].values.to_numpy() for i in mine]) for a in lists)
            order = np.argsort(leaf, kind="stable")
            leaf, cls, value = leaf[order], cls[order], value[order]
            at = _descend(x, node, feature, cut)
            first = np.searchsorted(leaf, at)
            sizes = np.searchsorted(leaf, at, side="right") - first
            row = np.repeat(np.arange(len(x)), sizes)
            entry = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
            total[row, cls[entry]] += value[entry]           # a leaf has each class once
        sums = pa.FixedSizeListArray.from_arrays(total.ravel(), width).cast(pa.list_(pa.float32()))
        return pa.table({**{f: rows.column(f) for f in feats}, "_sum": sums})

    sums = (asked.repartition(tasks, "part", "block").groupBy("part", "block")
            .cogroup(grown.repartition(tasks, "part", "block").groupBy("part", "block"))
            .applyInArrow(add, f"{schema}, _sum array<float>"))

    is_share = model.n_classes > 0

    def average(group: pa.Table) -> pa.Table:
        order = np.lexsort([group.column(f).to_numpy() for f in feats])
        values = group.column("_sum").combine_chunks().flatten().to_numpy().reshape(-1, width)
        mean = values[order].reshape(-1, parts, width).sum(axis=1, dtype=np.float64) / trees
        if is_share:
            mean /= mean.sum(axis=1, keepdims=True)
        means = pa.FixedSizeListArray.from_arrays(mean.ravel(), width).cast(pa.list_(pa.float64()))
        return pa.table({**{f: group.column(f).take(order[::parts]) for f in feats}, "_mean": means})

    few = F.pmod(F.xxhash64(*feats), F.lit(64 * blocks)).alias("few")
    return staged(sums.withColumn("few", few).groupBy("few").applyInArrow(
        average, f"{schema}, _mean array<double>"), "forest-means")


def forest_probs(model: Forest, df: DataFrame, features, key: str = "result_id") -> DataFrame:
    """``key`` and the K class probabilities as an array."""
    return df.select(key, *features).join(_score(model, df), list(features)).select(
        key, F.col("_mean").alias("probs"))


def forest_predict(model: Forest, df: DataFrame, features, key: str = "result_id",
                   out: str = "prediction") -> DataFrame:
    return df.select(key, *features).join(_score(model, df), list(features)).select(
        key, F.col("_mean")[0].alias(out))
