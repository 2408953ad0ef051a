"""Multiclass gradient-boosted trees with a softmax loss, fitted on Spark.

Rows are first reduced by Spark to *cells*: the distinct tuples of binned
feature values, with the number of rows of each class in the cell.  Trees grown
on cells are exactly the histogram trees grown on rows.  Cells are dealt into chunks of
about ``CHUNK_CELLS``, and classes into parts of ``PART_CLASSES``.  The state is one row per
(chunk, part), which holds the chunk's cells, the margins of the part's classes there, and for
each cell the log of their summed exponentials.  Each pass over it is one Spark job:

1. grouped by chunk, these sums are added up over all other parts; no margins are moved for this;
2. grouped by part, each class's next ``rounds_per_pass`` depth-limited trees are grown
   (node by node, Newton leaf weights with L2 regularisation) while the other classes'
   margins stay as they were;
3. the new margins and trees are written to the session's shared folder, which
   keeps the lineage flat and survives lost executors.

All parts are fitted in parallel, by the same path at every table size.  A
part's task holds every cell once; ``max_fit_rows`` bounds their number.
Prediction applies the fitted trees to binned rows with ``mapInPandas``.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.session import staged

try:
    from pyspark import cloudpickle
    # ship this module's task code by value, so executors need no install
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

CHUNK_CELLS = 4096
PART_CLASSES = 4
# bins and rows of each cell; rows and margin of each class and cell; log of the part's summed exponentials
_STATE = {"x": np.uint16, "n": np.uint32, "ny": np.uint32, "f": np.float64, "e": np.float64}


@dataclass
class BoostedModel:
    """Fitted trees: ``trees[r][k]`` is the tree of round r for class k.

    A tree lists its nodes by heap number, each with a split or a leaf value.
    """
    edges: list          # per feature, sorted bin edges
    features: list
    n_classes: int
    depth: int
    trees: list          # list of rounds, each a list of K dicts

    def to_json(self) -> str:
        return json.dumps({"edges": self.edges, "features": self.features,
                           "n_classes": self.n_classes, "depth": self.depth,
                           "trees": self.trees})

    @staticmethod
    def from_json(text: str) -> "BoostedModel":
        d = json.loads(text)
        return BoostedModel(d["edges"], d["features"], d["n_classes"], d["depth"], d["trees"])


def fit_edges(train: DataFrame, features, max_bins: int = 64) -> list:
    """Bin edges per feature: between all its values if ``max_bins`` hold them, else quantiles.

    Coded ids therefore keep a bin each when ``max_bins`` is at least the number of codes.
    """
    probs = [i / max_bins for i in range(1, max_bins)]
    edges = []
    for f in features:
        values = sorted(float(r[0]) for r in train.select(f).filter(F.col(f).isNotNull())
                        .distinct().limit(max_bins + 1).collect())
        if len(values) > max_bins:
            values = sorted(set(train.approxQuantile(f, probs, 1e-4))) + [None]
        edges.append(values[:-1])
    return edges


def bin_columns(df: DataFrame, features, edges) -> DataFrame:
    """``_b{i}``: number of edges strictly below the feature value."""
    def binned(values, of):
        return F.pandas_udf(lambda v: pd.Series(np.searchsorted(of, v)), "int")(
            F.coalesce(F.col(values).cast("double"), F.lit(float("-inf"))))

    return df.select("*", *[binned(f, e).alias(f"_b{i}") for i, (f, e) in enumerate(zip(features, edges))])


def _best_splits(sums: np.ndarray, lam: float, min_child: float):
    """Feature (-1: none) and bin of each node's best split, and the weights of both children.

    ``sums`` holds gradients (g, h) by feature, node and bin.
    """
    left = sums.cumsum(axis=3)
    (GL, HL), (GT, HT) = left[..., :-1], left[..., -1:]
    GR, HR = GT - GL, HT - HL
    gain = (GL * GL / (np.maximum(HL, min_child) + lam) + GR * GR / (np.maximum(HR, min_child) + lam)
            - GT * GT / (HT + lam))
    gain[np.minimum(HL, HR) < min_child] = -np.inf
    gain = gain.swapaxes(0, 1).reshape(sums.shape[2], -1)
    top = gain.max(axis=1, initial=0.0)
    # equal gains (up to rounding) go to the first feature, then the first bin
    feature, cut = np.divmod((gain >= top[:, None] * (1 - 1e-9)).argmax(axis=1), max(HL.shape[2], 1))
    at = feature, np.arange(len(top)), cut
    weights = np.column_stack([HL[at], HR[at]]) if gain.size else np.zeros((len(top), 2))
    return np.where(top > 1e-6, feature, -1).tolist(), cut.tolist(), weights


def _grow_tree(bins: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int, lam: float,
               min_child: float, rate: float) -> tuple[dict, np.ndarray]:
    """Grow one regression tree, level by level, on cells with gradients ``g`` and ``h``.

    ``bins`` is features x cells.  Returns the tree and every cell's leaf value.  Nodes are
    numbered as a heap (children of p are 2p+1 and 2p+2).  A node too light for two children
    of weight ``min_child`` is a leaf, and its cells are not summed by bin.
    """
    width = int(bins.max(initial=0)) + 1

    def summed(keys, count, *weights):
        """Gradients by feature, node and bin."""
        return np.array([[np.bincount(k, w, count * width) for k in keys] for w in weights]).reshape(
            2, len(bins), count, width)

    # A split leaves the left child its parent's place in ``nodes`` and adds one for the right child.
    nodes, splits = [0], []
    at = np.zeros(len(g), dtype=np.min_scalar_type(2 ** depth))
    places, sums = [0], summed(bins, 1, g, h)
    for level in range(1, depth + 1):
        below, to_sum = [], np.zeros(len(g), dtype=bool)
        for i, (feature, cut, weights) in enumerate(zip(*_best_splits(sums, lam, min_child))):
            if feature < 0:
                continue
            place, new = places[i], len(nodes)
            node = nodes[place]
            splits.append((node, feature, cut, 0.0))
            nodes[place] = 2 * node + 1
            nodes.append(2 * node + 2)
            inside = at == place
            right = inside & (bins[feature] > cut)
            at += right * at.dtype.type(new - place)
            heavy = weights >= 2 * min_child * (1 - 1e-9)
            if level < depth and heavy.any():
                # sum the smaller child, the other is what is left
                is_right = 2 * np.count_nonzero(right) < np.count_nonzero(inside)
                to_sum |= right if is_right else inside ^ right
                below.append((i, *((new, place) if is_right else (place, new)), *heavy[::-1 if is_right else 1]))
        if not below:
            break
        parents, small, large, small_heavy, large_heavy = map(np.array, zip(*below))
        slots, cells = np.zeros(len(nodes), dtype=np.int64), np.flatnonzero(to_sum)
        slots[small] = np.arange(len(small)) * width
        first = slots[at[cells]]
        part = summed([first + b[cells] for b in bins], len(small), g[cells], h[cells])
        rest = sums[:, :, parents] - part
        sums = np.concatenate([part[:, :, small_heavy], rest[:, :, large_heavy]], axis=2)
        places = [*small[small_heavy].tolist(), *large[large_heavy].tolist()]
    values = -np.bincount(at, g, len(nodes)) / (np.bincount(at, h, len(nodes)) + lam) * rate
    tree = sorted(splits + [(node, -1, 0, value) for node, value in zip(nodes, values.tolist())])
    return {k: list(v) for k, v in zip(("node", "feat", "thr", "value"), zip(*tree))}, values[at]


def _tree_arrays(model: "BoostedModel"):
    """Splits and leaves as (rounds, classes, nodes of a level or all above it) arrays.

    Every tree is filled up to its full depth.  A split is the number of its (feature, bin) in
    ``_margins``; below a leaf, split 0 leads to the left, where the leaf's value is.
    """
    shape, full = (len(model.trees), model.n_classes), 2 ** model.depth
    first = np.cumsum([1] + [len(e) for e in model.edges])
    split, value = np.zeros((*shape, full - 1), dtype=np.int32), np.zeros((*shape, full))
    for r, rnd in enumerate(model.trees):
        for c, tree in enumerate(rnd):
            for node, feature, cut, leaf in zip(tree["node"], tree["feat"], tree["thr"], tree["value"]):
                if feature >= 0:
                    split[r, c, node] = first[feature] + cut
                else:
                    value[r, c, ((node + 1) << (model.depth + 1 - (node + 1).bit_length())) - full] = leaf
    return split, value, [len(e) for e in model.edges]


def _margins(arrays, bins: np.ndarray, depth: int) -> np.ndarray:
    """Summed leaf values of every round's trees, rows x classes."""
    splits, values, cuts = arrays
    rows, classes = len(bins), splits.shape[1]
    # whether each row lies to the right of every possible split
    right = np.concatenate([np.zeros((1, rows), dtype=bool)] + [
        bins[:, f] > np.arange(n)[:, None] for f, n in enumerate(cuts)]).ravel()
    row, cls = np.arange(rows), np.arange(classes)[:, None]
    margin = np.zeros((classes, rows))
    for split, value in zip(splits, values):
        at = np.zeros((classes, rows), dtype=np.int64)
        for _ in range(depth):
            side = right.take(split.take(at + cls * split.shape[1]) * np.int64(rows) + row)
            at = 2 * at + 1 + side
        margin += value.take(at - (value.shape[1] - 1) + cls * value.shape[1])
    return margin.T


def fit_sample(train: DataFrame, label: str, max_fit_rows: int, seed: int,
               min_label_rows: int = 100) -> DataFrame:
    """About ``max_fit_rows`` rows at most, drawn by a seeded hash of the whole row.

    Labels keep their shares, but at least about ``min_label_rows`` rows each.
    """
    sizes = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n_label"))
    total = sizes.agg(F.sum("_n_label")).first()[0] or 0
    share = F.greatest(F.lit(max_fit_rows / max(total, 1)), F.lit(min_label_rows) / F.col("_n_label"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *train.columns), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return train.join(sizes, label).filter(draw < share).select(*train.columns)


def _boost_class(bins: np.ndarray, n: np.ndarray, ny: np.ndarray, margin: np.ndarray,
                 others: np.ndarray, rounds: int, depth: int, rate: float, lam: float,
                 min_child: float):
    """Grow one class's next trees; ``others`` is the log of the other classes' summed exponentials."""
    trees = []
    for _ in range(rounds):
        p = 1.0 / (1.0 + np.exp(np.clip(others - margin, -500.0, 500.0)))
        g = n * p - ny
        h = n * np.maximum(2.0 * p * (1.0 - p), 1e-16)
        tree, delta = _grow_tree(bins, g, h, depth, lam, min_child, rate)
        margin = margin + delta
        trees.append(tree)
    return trees, margin


def fit_boosted(train: DataFrame, features, n_classes: int, rounds: int = 200,
                depth: int = 6, rate: float = 0.1, lam: float = 1.0,
                min_child_weight: float = 1.0, max_bins: int = 64, label: str = "label",
                rounds_per_pass: int = 10, max_fit_rows: int = 500_000,
                seed: int = 42) -> BoostedModel:
    """Fit softmax gradient boosting on ``train`` (features and a 0..K-1 label).

    Fitting uses at most about ``max_fit_rows`` labelled rows (see ``fit_sample``).
    """
    feats = list(features)
    d = len(feats)
    bcols = [f"_b{i}" for i in range(d)]
    edges = fit_edges(train, feats, max_bins)
    drawn = fit_sample(train, label, max_fit_rows, seed)
    binned = bin_columns(drawn.select(*feats, F.col(label).cast("int").alias("_k")), feats, edges)
    counts = staged(binned.groupBy(*bcols, "_k").agg(F.count(F.lit(1)).alias("_ny")), "boost-counts")
    chunks = max(1, counts.select(*bcols).distinct().count() // CHUNK_CELLS)
    parts = -(-n_classes // PART_CLASSES)
    names = list(_STATE)

    def unpacked(group: pa.Table, name: str, rows: int = 1) -> np.ndarray:
        """A column's packed values as ``rows`` x cells, with the chunks side by side."""
        return np.concatenate([np.frombuffer(v, _STATE.get(name, np.float64)).reshape(rows, -1)
                               for v in group.column(name).to_pylist()], axis=1)

    def start(group: pa.Table) -> pa.Table:
        rows = np.column_stack([group.column(b).to_numpy() for b in bcols])
        x, cell = np.unique(rows, axis=0, return_inverse=True)
        k, count = group.column("_k").to_numpy(), group.column("_ny").to_numpy()
        own = np.zeros((n_classes, len(x)), np.uint32)
        own[k, cell.ravel()] = count                      # a class has one row for each of its cells
        packed = []
        for part in range(parts):
            ny = own[part::parts]
            values = x.T, own.sum(axis=0), ny, np.zeros(ny.shape), np.full(len(x), np.log(len(ny)))
            packed.append([v.astype(_STATE[c]).tobytes() for c, v in zip(names, values)])
        return pa.table([pa.array(range(parts)), pa.array([group.column("chunk")[0].as_py()] * parts),
                         *map(pa.array, zip(*packed))], ["part", "chunk", *names])

    def add_others(group: pa.Table) -> pa.Table:
        """``o``, the log of the other parts' summed exponentials."""
        group = group.sort_by("part")
        f = np.stack([np.frombuffer(v) for v in group.column("e").to_pylist()])
        top = f.max(axis=0)
        e = np.exp(f - top)
        others = np.zeros_like(e)
        # the higher parts are summed from their own end: taking a sum from the total loses small ones
        others[1:] = np.cumsum(e, axis=0)[:-1]
        others[:-1] += np.cumsum(e[::-1], axis=0)[::-1][1:]
        o = top + np.log(np.maximum(others, 1e-200))
        return group.select(["part", "chunk"]).append_column("o", pa.array([v.tobytes() for v in o], pa.binary()))

    schema = "part long, chunk long, " + ", ".join(f"{c} binary" for c in names)
    state = staged(counts.withColumn("chunk", F.pmod(F.xxhash64(*bcols), F.lit(chunks))).groupBy(
        "chunk").applyInArrow(start, schema), "boost-start")
    trees = [[None] * n_classes for _ in range(rounds)]
    for begin in range(0, rounds, rounds_per_pass):
        step = min(rounds_per_pass, rounds - begin)

        def grow(group: pa.Table, linked: pa.Table) -> pa.Table:
            group, linked = group.sort_by("chunk"), linked.sort_by("chunk")
            part = group.column("part")[0].as_py()
            classes = range(part, n_classes, parts)
            x, (n,) = unpacked(group, "x", d), unpacked(group, "n").astype(np.float64)
            ny, f = (unpacked(group, c, len(classes)) for c in ("ny", "f"))
            known, grown, margins = np.concatenate([unpacked(linked, "o"), f]), [], np.empty_like(f)
            for i, k in enumerate(classes):
                others = np.logaddexp.reduce(np.delete(known, i + 1, axis=0), axis=0)
                new, margins[i] = _boost_class(x, n, ny[i].astype(np.float64), f[i], others, step, depth, rate,
                                               lam, min_child_weight)
                grown.append((k, new))
            ends = np.cumsum([len(v) // 8 for v in group.column("e").to_pylist()])[:-1]
            for name, values in ("f", margins), ("e", np.logaddexp.reduce(margins, axis=0)):
                packed = [v.tobytes() for v in np.split(values, ends, axis=-1)]
                group = group.set_column(group.column_names.index(name), name, pa.array(packed, pa.binary()))
            told = pa.array([json.dumps(grown)] + [None] * (group.num_rows - 1), pa.string())
            return group.append_column("trees", told)

        linked = state.select("part", "chunk", "e").groupBy("chunk").applyInArrow(
            add_others, "part long, chunk long, o binary")
        done = staged(state.repartition(parts, "part").groupBy("part").cogroup(
            linked.repartition(parts, "part").groupBy("part")).applyInArrow(grow, f"{schema}, trees string"), "boost-pass")
        for row in done.filter(F.col("trees").isNotNull()).select("trees").collect():
            for k, grown in json.loads(row["trees"]):
                for r, tree in enumerate(grown):
                    trees[begin + r][k] = tree
        state = done.drop("trees")
    return BoostedModel(edges, feats, n_classes, depth, trees)


def predict_boosted(model: BoostedModel, df: DataFrame, key: str = "result_id") -> DataFrame:
    """Class probabilities (``probs``, K-long array) for every row of ``df``."""
    binned = bin_columns(df.select(key, *model.features), model.features, model.edges)
    bcols = [f"_b{i}" for i in range(len(model.features))]
    spark = df.sparkSession
    payload = spark.sparkContext.broadcast(_tree_arrays(model))
    depth = model.depth
    key_type = df.schema[key].dataType.simpleString()

    def score(batches):
        arrays = payload.value
        for pdf in batches:
            bins = pdf[bcols].to_numpy(dtype=np.int64)
            margin = np.concatenate([np.zeros((0, arrays[0].shape[1]))] + [
                _margins(arrays, bins[i:i + 1000], depth) for i in range(0, len(bins), 1000)])
            margin -= margin.max(1, keepdims=True)
            e = np.exp(margin)
            p = e / e.sum(1, keepdims=True)
            yield pd.DataFrame({key: pdf[key], "probs": list(p)})

    tasks = 2 * spark.sparkContext.defaultParallelism
    return binned.select(key, *bcols).repartition(tasks).mapInPandas(score, f"{key} {key_type}, probs array<double>")
