"""Language, toxicity, quality and URL operators on small tables made up for these tests."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.llm import language_id, quality, toxicity, url_filter

EN = "the quick brown fox jumps over the lazy dog while the old man reads the morning paper"
DE = "der schnelle braune fuchs springt über den faulen hund und das kleine kind schläft ruhig"
ODD = [None, "", "  \n ", "123 456", "a"]


def shuffled(text, n, seed):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.permutation(text.split())) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "en") for i, t in enumerate(shuffled(EN, 40, 1))]
    rows += [(100 + i, t, "de") for i, t in enumerate(shuffled(DE, 40, 2))]
    rows += [(200 + i, t, None) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_new_texts(spark, texts):
    model = language_id.fit_languages(texts)
    rows = [(i, t, "x") for i, t in enumerate(shuffled(EN, 5, 9) + shuffled(DE, 5, 9) + ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language string")
    found = [r.l for r in docs.select("doc_id", language_id.language_of(F.col("text"), model).alias(
        "l")).orderBy("doc_id").collect()]
    assert [r.lang for r in found[:10]] == ["en"] * 5 + ["de"] * 5
    assert [r.lang for r in found[10:14]] == ["und"] * 4
    kept = language_id.keep_known_languages(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(10))
    assert not {r.doc_id for r in kept.collect()} & {10, 11, 12, 13}


def test_other_languages_and_random_letters_are_rejected(spark, texts):
    rng = np.random.default_rng(4)
    spanish = "los niños corren hacia aquella pequeña plaza porque ya llegó mucha gente alegre"
    noise = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz  "), n)) for n in (60, 400, 3000)]
    clean = ["the lazy old man", "das kleine kind schläft"] + shuffled(EN, 5, 8) + shuffled(DE, 5, 8)
    model = language_id.fit_languages(texts)
    docs = spark.createDataFrame([(t,) for t in [*shuffled(spanish, 5, 3), *noise, *clean]], "text string")
    accepted = [r[0].accepted for r in docs.select(language_id.language_of(F.col("text"), model)).collect()]
    assert accepted == [False] * 8 + [True] * 12


def test_language_without_labels(spark, texts):
    model = language_id.fit_languages(texts.filter("lang = 'none'"))
    row = texts.select(language_id.language_of(F.col("text"), model).alias("l")).first().l
    assert (row.lang, row.similarity, row.accepted) == ("und", 0.0, False)


def test_toxic_texts_score_higher(spark):
    # Made-up insults mark the toxic half.
    rows = [(t + (" you foolish nitwit" if i % 2 else ""), i % 2)
            for i, t in enumerate(shuffled(EN, 80, 3))]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    held = [t + " YOU foolish nitwit!" for t in shuffled(EN, 10, 4)] + shuffled(EN, 10, 5) + [None, ""]
    docs = spark.createDataFrame([(t,) for t in held], "text string")
    scores = [r[0] for r in docs.select(toxicity.toxicity_of(F.col("text"), model)).collect()]
    assert min(scores[:10]) > 0.7 and max(scores[10:]) < 0.5
    assert toxicity.fit_toxicity(labelled.filter("toxic = 0")) is None
    assert toxicity.fit_toxicity(labelled.limit(0)) is None


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + j for i in range(len(words) - 2) for j in range(3)
              if grams[tuple(words[i:i + 3])] > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_quality_counts_equal_plain_counting(spark):
    rows = [(i, t) for i, t in enumerate(
        ODD + [EN, EN + "\n" + EN + "\n\n" + EN, "a b c a b c a", "x\n x\nx\n", "é ü\u00a0ß # <b>",
               "a a a a", "line\r\nline\r\n", (DE + "\n") * 3000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    usual = quality.fit_usual(docs)
    found = docs.select("doc_id", "text", quality.quality_of(F.col("text"), usual).alias("q"))
    for r in found.collect():
        assert tuple(r.q)[:5] == plain_counts(r.text), r.doc_id


def judged_usual(spark, texts, usual):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.q.usual for r in docs.select("i", quality.quality_of(F.col("text"), usual).alias(
        "q")).orderBy("i").collect()]


def made_up_prose(rng, n_words):
    """Every other word is a common one, the others come from a large vocabulary."""
    rare = ["".join(rng.choice(list("aeinorst"), rng.integers(5, 10))) for _ in range(n_words)]
    return " ".join(str(rng.choice(EN.split())) if i % 2 else w for i, w in enumerate(rare)) + "."


def test_noise_word_lists_and_random_letters_are_unusual(spark):
    rng = np.random.default_rng(6)
    prose = [made_up_prose(rng, n) for n in (60, 120, 500) for _ in range(40)]
    usual = quality.fit_usual(spark.createDataFrame([(t, "en") for t in prose], "text string, lang string"))
    clean = [made_up_prose(rng, n) for n in (60, 120, 500, 2000) for _ in range(5)]
    symbols = [" ".join(w + "#%$&" for w in t.split()) for t in clean]
    keywords = [" ".join(w for w in t.split() if w not in EN.split()) for t in clean[5:]]
    letters = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(n))
               for n in (60, 100, 1000)]
    assert judged_usual(spark, clean, usual) == [True] * len(clean)
    assert not any(judged_usual(spark, symbols + keywords + letters, usual))
    assert judged_usual(spark, ["#%$& " * 20, "", None], usual) == [True] * 3      # too short to judge


def test_quality_without_references(spark):
    docs = spark.createDataFrame([(EN * 5, None), (None, "en")], "text string, lang string")
    usual = quality.fit_usual(docs)
    assert usual.languages == []
    assert judged_usual(spark, [EN * 5, None], usual) == [True, True]


def test_jensen_shannon_bounds():
    d = quality.jensen_shannon(np.array([[1, 1, 0], [0, 0, 4]]), np.array([[0.5, 0.5, 0.0]]))
    assert d[:, 0] == pytest.approx([0.0, 1.0])


def test_url_rules_and_model(spark):
    urls = ["https://a.example.org/en/7", "http://EXAMPLE.org/es/1?x=/fr/", "http://b.example.com/fr/1",
            "http://b.example.com/de/1#top", "http://example.org/en/12", "http://myexample.com",
            "no scheme", None, "x://notorg/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    got = [r.judged for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert [r.rule for r in got] == ["org/", "example.org/es/", "com/fr/", "com/de/",
                                     "example.org/en/1", None, None, None, None]
    assert (got[1].host, got[1].path) == ("example.org", "/es/1")
    assert (got[6].host, got[6].path, got[6].verdict) == ("", "", "allow")
    assert (got[7].host, got[7].path, got[7].verdict) == ("", "", "allow")


def test_url_model_tells_spellings_apart(spark):
    rows = [(f"shop{i}.example/win-casino-{i}", "block") for i in range(40)]
    rows += [(f"news{i}.example/article/{i}", "allow") for i in range(40)]
    rows += [("shop77.example/win-casino-5", None), ("news88.example/article/91", None)]
    urls = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i long, u string, v string")
    scores, limit = url_filter.score_urls(urls, "i", "u", "v")
    ratios = {r.row: r.ratio for r in scores.collect()}
    assert ratios[80] > limit > ratios[81]
    assert url_filter.score_urls(urls.filter("v = 'allow'"), "i", "u", "v") is None


def test_url_model_grows_with_the_urls(spark):
    # Made-up sites: many spellings, of which only the language tells the verdict.
    rng = np.random.default_rng(5)
    names = ["".join(chr(97 + c) for c in rng.integers(0, 26, 12)) for _ in range(40000)]
    rows = [(i, f"{n}.example/{'de' if i % 2 else 'fr'}/{rng.integers(1 << 20)}",
             None if i < 2000 else "block" if i % 2 else "allow") for i, n in enumerate(names)]
    urls = spark.createDataFrame(rows, "i long, u string, v string")
    scores, limit = url_filter.score_urls(urls, "i", "u", "v")
    right = [(r.ratio > limit) == (r.row % 2 == 1) for r in scores.filter("row < 2000").collect()]
    assert len(right) == 2000 and np.mean(right) > 0.95
