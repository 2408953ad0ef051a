"""Model properties on small synthetic data: laws, brute-force equality, determinism."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitlane.operators import boosting as B
from pitlane.operators import forest as R
from pitlane.operators import training as T
from pitlane.session import staged

FEATS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def clusters(spark):
    """Three well separated clusters in four dimensions, with a few exact repeats."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(450):
        y = i % 3
        centre = np.array([y * 6.0, -y * 4.0, y * 2.0, 1.0])
        x = centre + rng.normal(0, 0.4, 4)
        rows.append((i, y, *map(float, np.round(x, 3))))
    rows += [(1000 + j, 1, 6.0, -4.0, 2.0, 1.0) for j in range(5)]  # identical vectors
    df = spark.createDataFrame(rows, "result_id long, label long, a double, b double, "
                                     "c double, d double")
    return df.filter(F.col("result_id") % 4 != 0), df.filter(F.col("result_id") % 4 == 0)


def _check_probs(probs_df, test, n_classes, min_hit=0.9):
    rows = probs_df.join(test.select("result_id", "label"), "result_id").collect()
    assert len(rows) == test.count()
    hits = 0
    for r in rows:
        p = r["probs"]
        assert len(p) == n_classes
        assert all(0.0 <= v <= 1.0 for v in p)
        assert math.isclose(sum(p), 1.0, abs_tol=1e-9)
        hits += int(np.argmax(p) == r["label"])
    assert hits / len(rows) >= min_hit


def test_boosted_laws(spark, clusters):
    train, test = clusters
    model = B.fit_boosted(train, FEATS, 3, rounds=12, depth=3, rounds_per_pass=5)
    assert len(model.trees) == 12 and all(t for rnd in model.trees for t in rnd)
    _check_probs(B.predict_boosted(model, test), test, 3)
    again = B.fit_boosted(train.repartition(5), FEATS, 3, rounds=12, depth=3, rounds_per_pass=5)
    assert again.trees == model.trees
    assert B.BoostedModel.from_json(model.to_json()).trees == model.trees


@pytest.mark.parametrize("fit", ["boosted", "forest"])
def test_trees_tell_adjacent_codes_apart(spark, fit):
    # code 44 alone has its own class, both its neighbours have the other one
    rows = [(i, int(i % 90 == 44), float(i % 90)) for i in range(900)]
    df = spark.createDataFrame(rows, "result_id long, label long, code double")
    if fit == "boosted":
        model = B.fit_boosted(df, ["code"], 2, rounds=60, depth=6, max_bins=90)
        probs = B.predict_boosted(model, df)
    else:
        model = R.fit_forest_classifier(df, ["code"], 2, trees=5, depth=14, max_bins=90)
        probs = R.forest_probs(model, df, ["code"])
    _check_probs(probs, df, 2, min_hit=1.0)


def test_fit_sample_keeps_rare_labels(spark):
    df = spark.range(20000).select(F.col("id").alias("result_id"),
                                   (F.col("id") < 50).cast("long").alias("label"))
    sizes = dict(B.fit_sample(df, "label", 2000, 42).groupBy("label").count().collect())
    assert sizes[1] == 50 and 1700 < sizes[0] < 2300
    assert B.fit_sample(df, "label", 20000, 42).count() == 20000


def test_forest_laws(spark, clusters):
    train, test = clusters
    model = R.fit_forest_classifier(train, FEATS, 4, trees=20, depth=5)
    _check_probs(R.forest_probs(model, test, FEATS), test, 4)


@pytest.mark.parametrize("group_rows", [100, 500_000])
def test_forest_of_many_classes(spark, monkeypatch, tmp_path, group_rows):
    """A tree keeps the classes of each leaf only, and large nodes are split from counts."""
    monkeypatch.setattr(R, "GROUP_ROWS", group_rows)
    rows = [(i, i % 400, float(i % 400 // 20), float(i % 20)) for i in range(4000)]
    df = spark.createDataFrame(rows, "result_id long, label long, a double, b double")
    model = R.fit_forest_classifier(df, ["a", "b"], 400, trees=12, depth=14, max_bins=64)
    entries = model.parts.selectExpr("sum(size(leaf))").first()[0]
    assert entries < 12 * 4000
    _check_probs(R.forest_probs(model, df, ["a", "b"]), df, 400)
    model.save(str(tmp_path / "forest"))
    assert R.Forest.load(str(tmp_path / "forest")).parts.count() == model.parts.count() >= 12
    means = R.fit_forest_regressor(df, ["a", "b"], "label", trees=12, depth=14, max_bins=64)
    found = df.join(R.forest_predict(means, df, ["a", "b"]), "result_id")
    assert found.selectExpr("max(abs(prediction - label))").first()[0] < 20


def test_boosted_trees_keep_only_their_own_nodes(spark):
    rows = [(i, i % 40, float(i % 40)) for i in range(400)]
    df = spark.createDataFrame(rows, "result_id long, label long, a double")
    model = B.fit_boosted(df, ["a"], 40, rounds=10, depth=6)
    assert max(len(tree["node"]) for rnd in model.trees for tree in rnd) < 30
    _check_probs(B.predict_boosted(model, df), df, 40)


def test_boosting_sums_only_nodes_that_can_split(monkeypatch):
    """Rows of a rare class weigh little, so most of the table is soon in finished leaves."""
    rng = np.random.default_rng(3)
    bins, n = rng.integers(0, 50, (4, 20_000)), np.ones(20_000)
    own = ((bins[0] == 7) & (bins[1] < 10)).astype(float)
    summed, bincount = [], np.bincount
    monkeypatch.setattr(B.np, "bincount", lambda x, *a, **k: summed.append(len(x)) or bincount(x, *a, **k))
    _, margin = B._boost_class(bins, n, own, np.zeros(20_000), np.full(20_000, 5.5), 5, 6, 0.1, 1.0, 1.0)
    assert margin[own == 1].min() > margin[own == 0].max()
    assert sum(summed) < 5 * 20_000 * 8 * 2      # a level for every tree, and as much again below it


def test_boosting_sums_each_level_at_once(monkeypatch):
    """However many nodes a level has, each feature is counted once for g and once for h."""
    rng = np.random.default_rng(4)
    bins, g = rng.integers(0, 30, (4, 5000)), rng.normal(0, 1, 5000)
    calls, bincount = [], np.bincount
    monkeypatch.setattr(B.np, "bincount", lambda *a, **k: calls.append(1) or bincount(*a, **k))
    tree, values = B._grow_tree(bins, g, np.ones(5000), 5, 1.0, 1.0, 0.1)
    assert len(tree["node"]) > 40 and len(calls) <= 5 * 4 * 2 + 2
    assert len(np.unique(values)) <= tree["feat"].count(-1)


def test_boosting_keeps_cells_once_for_several_classes(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(B, "staged", lambda df, label: passes.append((label, staged(df, label))) or passes[-1][1])
    rows = [(i, i % 40, float(i % 40)) for i in range(400)]
    df = spark.createDataFrame(rows, "result_id long, label long, a double")
    B.fit_boosted(df, ["a"], 40, rounds=2, depth=3)
    assert [state.count() for label, state in passes if label == "boost-pass"] == [40 // B.PART_CLASSES]


def test_boosted_margins_follow_the_trees():
    """Leaves above the last level are reached too, and a tree takes no more than its splits and leaves."""
    tree = {"node": [0, 1, 2, 5, 6], "feat": [0, -1, 1, -1, -1], "thr": [1, 0, 0, 0, 0],
            "value": [0.0, 1.0, 0.0, 2.0, 4.0]}
    leaf = {"node": [0], "feat": [-1], "thr": [0], "value": [0.5]}
    arrays = B._tree_arrays(B.BoostedModel([[0.5, 1.5], [0.5]], ["a", "b"], 2, 3, [[tree, leaf]] * 2))
    bins = np.array([[0, 1], [1, 0], [2, 0], [2, 1]])
    assert B._margins(arrays, bins, 3).tolist() == [[2.0, 1.0], [2.0, 1.0], [4.0, 1.0], [8.0, 1.0]]
    assert sum(a.nbytes for a in arrays if isinstance(a, np.ndarray)) <= 4 * (8 * 8 + 7 * 4)


def test_forest_blocks_do_not_follow_the_batches():
    table = pa.table({"h": range(1000), "c": [0] * 1000, "y": [1.0] * 1000, "f0": np.arange(1000.0)})
    blocks = list(R._columns(iter(table.to_batches(max_chunksize=10)), [[499.5]]))
    assert len(blocks) == 1
    assert blocks[0][1][:, 0].tolist() == [0] * 500 + [1] * 500


def test_regression_forest_stays_within_targets(spark, clusters):
    train, _ = clusters
    rows = train.withColumn("y", F.col("a") * 2.0 + 1.0)
    model = R.fit_forest_regressor(rows, FEATS, "y", trees=10, depth=4)
    pred = R.forest_predict(model, rows, FEATS).agg(F.min("prediction"), F.max("prediction"))
    lo, hi = rows.agg(F.min("y"), F.max("y")).first()
    p_lo, p_hi = pred.first()
    assert lo - 1e-9 <= p_lo and p_hi <= hi + 1e-9


def _brute_force(train_rows, query_rows, k):
    out = {}
    for q in query_rows:
        d = sorted((round(sum((q[2 + i] - t[2 + i]) ** 2 for i in range(4)), 9), t[0], t[1])
                   for t in train_rows)[:k]
        shares = {}
        for _, _, lab in d:
            shares[lab] = shares.get(lab, 0) + 1 / len(d)
        out[q[0]] = shares
    return out


def test_split_quotas_and_partition_invariance(spark):
    rows = [(i, lab) for lab, n in ((0, 41), (1, 7), (2, 2), (3, 150)) for i in
            range(lab * 1000, lab * 1000 + n)]
    df = spark.createDataFrame(rows, "result_id long, label long")
    split = T.stratified_split(df, "label", 0.25, 42)
    per = {lab: cnt for lab, cnt in split.filter("is_test").groupBy("label").count().collect()}
    assert sum(per.values()) == math.ceil(0.25 * len(rows))
    for lab, n in ((0, 41), (1, 7), (2, 2), (3, 150)):
        assert math.floor(0.25 * n) <= per.get(lab, 0) <= math.floor(0.25 * n) + 1
    a = sorted(tuple(r) for r in split.collect())
    b = sorted(tuple(r) for r in T.stratified_split(df.repartition(7), "label", 0.25, 42).collect())
    assert a == b


def test_folds_are_stratified(spark):
    rows = [(i, i % 2) for i in range(90)]
    folds = T.stratified_folds(spark.createDataFrame(rows, "result_id long, label long"), 3)
    counts = {(f, lab): n for f, lab, n in folds.groupBy("fold", "label").count().collect()}
    assert all(counts[(f, lab)] == 15 for f, lab in itertools.product(range(3), range(2)))
