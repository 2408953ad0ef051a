"""Source mixing and token files: brute-force targets and exact round trips."""

import os
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitlane.llm import mixing, token_files
from pitlane.session import run_dir


def plain_targets(sizes, share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total >= most * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        for s in full:
            out[s] = most * sizes[s]
        left, open_ = left - sum(out[s] for s in full), open_ - set(full)
    return out


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 900, "c": 400, None: 50}, {"a": 5}, {"b": 0, "a": 10}, {"a": 7, "b": 7, "c": 7}])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_repeats_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(rng.integers(1, 40))), s, 0)
            for i, s in enumerate(["big"] * 300 + ["mid"] * 100 + [None] * 30)]
    rows += [(1000, None, "big", 0), (1001, "", "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    plan = {r.doc_id: r for r in mixing.plan_mix(docs).collect()}
    assert len(plan) == len(rows) and max(r.copies for r in plan.values()) <= 2
    for source in ("big", "mid", None):
        mine = [plan[i] for i, _, s, _ in rows if s == source]
        assert sum(r.size * r.copies for r in mine) == pytest.approx(mine[0].target, rel=0.1)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_keeps_rows_without_or_with_equal_keys(spark):
    rows = [(None, f"w{i} w w", "a") for i in range(200)] + [(7, "x y z", "b")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = Counter(r.source for r in mixing.mix_sources(docs, share=0.75, weights=(1.0,)).collect())
    assert copies["b"] == 4                         # at most twice each of the two rows
    assert copies["a"] == pytest.approx(147, abs=5)


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["The cat, the CAT. the cat!", None, "", " \n", "Élan ÉLAN e\u0301lan, ΣΑΣ. naïve.", "x" * 3000,
             "a<|endoftext|>b <|ENDOFTEXT|> <|", "it's 42,5 … 日本語. don't\x1cstop", "the cat " * 5000,
             ".", ",a", "a.b, c.,", "same", "same"]
    ids = [3, 90, 1, 7, 6, 50, 44, 8, 20, 21, 22, 23, 30, 30]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    folder = f"{run_dir(spark, 'test')}/{uuid.uuid4().hex}"
    token_files.write_token_files(docs, folder, tokenizer_json)
    stored = sorted((r.doc_id, list(r.ids)) for r in spark.read.orc(folder).collect())
    expected = sorted((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
                      for i, t in zip(ids, texts))
    assert stored == expected
    start, rows = 0, []
    for i, tokens in expected:
        rows.append((i, start, len(tokens), zlib.crc32(np.array(tokens, dtype="<u4").tobytes())))
        start += len(tokens)
    assert sorted(map(tuple, token_files.token_index(spark, folder).collect())) == rows


def test_no_documents_give_no_tokens(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.tokenize_documents(docs).count() == 0
