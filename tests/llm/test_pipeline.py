"""The corpus pipeline as a whole: odd and empty tables, and columns of clashing names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    places = sorted((r.start, r.n_tokens, r.doc_id) for r in corpus_pipeline.run(spark, odd).collect())
    assert len(places) > docs.count() / 3
    assert {p[2] for p in places} <= {r.doc_id for r in docs.select("doc_id").collect()}
    ends = [start + n for start, n, _ in places]
    assert [p[0] for p in places] == [0] + ends[:-1]


def test_pipeline_on_empty_tables(spark, odd, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_clashing_columns(spark, odd, name, stage):
    clashing = ["row", "_row", "_rows", "_label", "_text", "label", "key", "id", "n", "size", "rate",
                "copies", "seed", "words", "shingle", "component", "lang_pred", "item_id"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns(
        {c: F.concat(F.lit(f"{c}:"), F.col("doc_id").cast("string")) for c in clashing})
    kept = stage(spark, docs, odd)
    assert kept.columns == docs.columns
    rows = kept.select("doc_id", *clashing).collect()
    assert rows
    for r in rows:
        assert all(r[c] == (None if r.doc_id is None else f"{c}:{r.doc_id}") for c in clashing)
