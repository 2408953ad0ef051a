"""Similarity join, shared passages, decontamination and page text against plain versions."""

from collections import Counter

import numpy as np
import pytest

from pitlane.llm import decontaminate, page_text, shingle_join
from pitlane.llm.components import connected_components

WORDS = [f"w{i}" for i in range(3000)]


def near_copies(seed=0):
    """Texts made up at random: near copies with one to twelve changed words, exact copies, odd rows."""
    rng = np.random.default_rng(seed)
    texts = []
    for group in range(6):
        base = list(rng.choice(WORDS, 60 + 30 * group))
        for copy in range(12):
            changed = list(base)
            for at in rng.choice(len(base), copy // (1 + group % 2), replace=False):
                changed[at] = rng.choice(WORDS)
            texts.append(" ".join(changed))
    texts += texts[5:9] + [texts[3].upper(), "", None, "  ", "one", "ONE", "one two three four", "two"]
    return [(int(i), texts[n]) for n, i in enumerate(rng.permutation(len(texts)))]


def plain_groups(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = ({tuple(w[j:j + 5]) for j in range(len(w) - 4)} if len(w) > 4
                   else {tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("seed", [0, 1])
def test_groups_equal_all_pairs(spark, seed):
    rows = near_copies(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: (r.n, r.component) for r in shingle_join.similar_groups(docs).collect()}
    assert found == plain_groups(rows)


def test_letters_from_one_form_equal_all_pairs(spark):
    """Made-up letters: one form with own words, some close enough to link, some not."""
    form = [f"form{i}" for i in range(60)]
    rows = [(i, " ".join(form + [f"own{i}-{j}" for j in range(5 + i % 4 * 6)])) for i in range(90)]
    rows += [(100, " ".join(form)), (101, " ".join(form[:58]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: (r.n, r.component) for r in shingle_join.similar_groups(docs).collect()}
    expected = plain_groups(rows)
    assert found == expected and 10 < len({g for _, g in expected.values()}) < 80


def test_drop_similar_keeps_one_of_each_group(spark):
    rows = near_copies()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, gone long")
    kept = shingle_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        i for i, (_, g) in plain_groups(rows).items() if i == g)
    assert shingle_join.drop_similar(docs.limit(0)).count() == 0


def test_documents_without_or_with_equal_keys(spark):
    text = ["one two three four five six", "red green blue black white grey", "a b c d e f g", None]
    rows = [(1, text[0]), (None, text[0]), (None, text[1]), (None, text[2]), (5, text[3]), (5, text[3]),
            (6, "k l m n o p"), (6, "q r s t u v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = shingle_join.drop_similar(docs).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[i] for i in (0, 2, 3, 4, 6, 7)])
    # The benchmark item is made up for this test.
    item = " ".join(f"item{i}" for i in range(40))
    docs = spark.createDataFrame([(None, item), (None, text[1]), (3, item), (3, text[2])],
                                 "doc_id long, text string")
    clean = decontaminate.drop_contaminated(
        docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in clean.collect()} == {(None, text[1]), (3, text[2])}


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20, 30)] + [(50, i) for i in range(51, 60)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 20 for i in range(20, 31)} | {i: 50 for i in range(50, 60)}


def test_tiles_cover_reordered_halves():
    a = np.arange(1, 31, dtype=np.uint64)
    assert decontaminate.tiles(a, np.concatenate([a[15:], a[:15]]), 5) == [(0, 15, 15), (15, 0, 15)]
    assert decontaminate.tiles(a, a + np.uint64(100), 5) == []


def test_benchmark_items_in_documents(spark):
    rng = np.random.default_rng(8)
    item = list(rng.choice(WORDS, 30))
    other = list(rng.choice(WORDS, 40))
    rows = [(1, " ".join([*other, *item])), (2, ", ".join(item[15:] + item[:15]).upper()),
            (3, " ".join(item[:9] + other)), (4, " ".join(other)), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, found int")
    tests = spark.createDataFrame([(70, " ".join(item)), (71, None), (None, "too short")],
                                  "item_id long, text string")
    hits = decontaminate.benchmark_matches(docs, tests).collect()
    assert sorted((r.key, r.item) for r in hits) == [(1, "70"), (2, "70")]
    small = decontaminate.benchmark_matches(docs, tests, block_bytes=60).collect()
    assert sorted(small) == sorted(hits)
    kept = decontaminate.drop_contaminated(docs, tests)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert decontaminate.drop_contaminated(docs, tests.limit(0)).count() == 6


def test_page_text(spark):
    template = "subscribe now and never miss any of our famous weekly stories again"

    def page(i):
        return (f"<html><head><title>T</title><script>var a='</p>'</script></head><body>"
                f"<nav><a>menu</a></nav><div class='content'><p>{template}</p><h1>{i} Head</h1>"
                f"<p>It &amp; that<br>story <b>num</b>ber {i}</p></div><form>mail</form>"
                f"<div class='comment'>first!</div><footer>end</footer></body></html>")

    rows = [(i, "http://h.example/1", page(i)) for i in range(6)]
    rows += [(10, "http://x.example/", page(1)), (11, None, None), (12, "", ""),
             (13, "http://x.example/", "<article>a<p>b  c<aside>no</aside></article> after")]
    found = {r.key: r.text for r in page_text.main_texts(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    assert {found[i] for i in range(6)} == {f"{i} Head It & that story number {i}" for i in range(6)}
    assert found[10] == f"{template} 1 Head It & that story number 1"
    assert (found[11], found[12], found[13]) == ("", "", "a b c")


def test_article_text_is_not_lost(spark):
    """Made-up pages: revisions of one report, a layout class, adverts in paragraphs."""
    report = [f"word{i}" for i in range(60)]
    revisions = [" ".join(report[:20 + i] + [f"changed{i}"] + report[21 + i:]) for i in range(4)]
    others = [" ".join(f"page{j}-{i}" for i in range(60)) for j in range(2)]
    rows = [(i, "http://r.example/", f"<article><p>{t}</p></article>")
            for i, t in enumerate(revisions + others)]
    rows += [(10, "http://s.example/1", "<nav>menu</nav><div class='content has-sidebar'><p>kept text</p></div>"),
             (11, "http://s.example/2", "<div class='page'><p class='advert'>Buy now</p><p>News<p class=ad>Buy"
                                        "<p>more news</div>"),
             (12, "http://s.example/3", f"<div class='header'><p>{others[0]}</p></div>")]
    found = {r.key: r.text for r in page_text.main_texts(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(6)] == revisions + others
    assert (found[10], found[11], found[12]) == ("kept text", "News more news", others[0])
