"""Licence notices, spelling variants and vector clusters against plain versions."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest

from pitlane.llm import license_scan, spelling, vector_clusters

MIT = dict(license_scan.NOTICES[:1])["mit"]
PROSE = "the old man reads the morning paper and the dog sleeps near the warm stove all day long "


def scan(spark, rows, schema="doc_id long, text string, license string"):
    docs = spark.createDataFrame(rows, schema)
    return [r.license_ for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]


def test_phrases_equal_plain_search(spark):
    texts = [None, "", "MIT License", "permit license", "the MIT\n(license) mit license", "mit licenses",
             "GNU General  Public-License; Apache License, 2.0", "émit license", PROSE * 4000 + "mit license"]
    phrases = license_scan.PHRASES
    for text, found in zip(texts, scan(spark, [(i, t, "x") for i, t in enumerate(texts)])):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (found.n_words, found.n) == (len(words), len(places))
        assert (found.first, found.last) == (
            (min(places)[0], max(places)[0]) if places else (None, None))
        assert found.phrase_labels == sorted({label for _, label in places})
        assert found.score == (1.0 if places else 0.0)


def test_notices_with_changes_in_long_texts_and_repeated_rows(spark):
    changed = MIT.replace("free of charge", "at no cost").replace(" ", "\n")
    half = " ".join(MIT.split()[:30])
    rows = [(1, PROSE * 300 + changed + PROSE * 50, None), (2, half, None), (3, PROSE, None),
            (4, MIT.upper(), None), (5, MIT, None), (5, MIT, None)]
    found = scan(spark, rows)
    assert [r.labels for r in found] == [["mit"], [], [], ["mit"], ["mit"], ["mit"]]
    assert 0.75 <= found[0].score < 1.0 and found[3].score == 1.0
    rows = [(None, MIT, None), (None, None, None)]
    assert sorted(r.labels for r in scan(spark, rows)) == [[], ["mit"]]
    assert scan(spark, [], "doc_id long, text string, license string") == []


def test_notice_join_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    notices = [(f"n{i}", " ".join(rng.choice(["a", "b", "c", "d"], 12 + i))) for i in range(8)]
    texts = []
    for i in range(120):
        words = notices[i % 8][1].split()
        for at in rng.choice(len(words), i % 4, replace=False):
            words[at] = "x"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "id long, text string")
    found = {(r.id, r.label) for r in license_scan.notice_matches(
        docs, ["id"], "text", notices, size=3).collect()}

    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}

    expected = {(i, label) for i, text in texts for label, notice in notices
                if 100 * len(shingles(text) & shingles(notice)) >= 75 * len(shingles(notice))}
    assert found == expected and 30 < len(expected) < 120


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("part_words", [20_000, 12])
def test_variants_equal_all_pairs(spark, part_words):
    rng = np.random.default_rng(7)
    counts = {"".join(rng.choice(list("abé"), rng.integers(1, 7))): int(10 ** rng.uniform(0, 4))
              for _ in range(300)} | {"z" * 3000: 40, "z" * 2999: 2, "zq": 1}
    expected = {}
    close = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if near(a, b):
            close[a].append(b)
            close[b].append(a)
    forms = {}
    for word, n in counts.items():
        best = min(close[word], key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        expected[word] = (form, root, n, len(close[word]), counts.get(form))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.spelling_variants(words, part_words=part_words).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Straßen, STRASSEN Éclairs\téclairs x1straßen"), (1, None), (None, "")],
                                 "doc_id long, text string")
    words = spelling.letter_runs(docs)
    assert Counter(r.word for r in words.collect()) == {
        "straßen": 2, "strassen": 1, "Éclairs": 1, "éclairs": 1}
    assert [tuple(r) for r in spelling.vocabulary(words).collect()] == [("straßen", 2)]
    assert spelling.spelling_variants(spelling.vocabulary(words.limit(0))).count() == 0


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(i % 5, 0.4, 3).tolist()) for i in range(200)]
    vectors += [(7, [0.0, 0.0, 0.0]), (500, None), (501, [1.0]), (502, [1.0, None, 2.0]),
                (503, [float("nan"), 1.0, 1.0]), (504, [float("inf"), 1.0, 1.0])]
    table = vector_clusters.integer_vectors(spark.createDataFrame(
        vectors, "key long, x array<double>"), "key", "x", 3, 8)
    assigned, centroids = vector_clusters.cluster_vectors(table, 4, 2)
    kept = sorted(((i, np.floor(np.array(x) * 8).astype(int)) for i, x in vectors[:201]), key=lambda r: (
        hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    x = np.array([v for _, v in kept])
    expected = x[:4].copy()
    for _ in range(2):
        nearest = ((x[:, None] - expected) ** 2).sum(axis=2).argmin(axis=1)
        for c in np.unique(nearest):
            expected[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    assert centroids.tolist() == expected.tolist()
    distance = ((x[:, None] - expected) ** 2).sum(axis=2)
    assert sorted(map(tuple, assigned.collect())) == sorted(
        (i, int(d.argmin()), int(d.min())) for (i, _), d in zip(kept, distance))
    report = vector_clusters.with_inertia(assigned, centroids).collect()
    assert {r.inertia for r in report} == {int(distance.min(axis=1).sum())}


def test_clusters_of_few_and_of_extreme_vectors(spark):
    rows = [(1, [1e30, -1e30]), (None, [0.0, 0.5]), (1, [1e30, -1e30])]
    table = vector_clusters.integer_vectors(
        spark.createDataFrame(rows, "id long, x array<float>"), "id", "x", 2)
    assigned, centroids = vector_clusters.cluster_vectors(table)
    report = vector_clusters.with_inertia(assigned, centroids).collect()
    assert len(centroids) == 3 and [r.distance for r in report] == [0, 0, 0]
    assigned, centroids = vector_clusters.cluster_vectors(table.limit(0))
    assert vector_clusters.with_inertia(assigned, centroids).count() == 0
