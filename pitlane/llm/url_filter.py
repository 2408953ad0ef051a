"""URL filter: host and path rules, and a character language model for all other URLs.

Two smoothed Markov models of variable order learn how accepted and rejected URLs are
spelled.  A character's probability after a long context leans on the next shorter one as
far as the longer was seldom seen.  The mean log-likelihood ratio per character does not
depend on the length of a URL; the limit between allow and block is calibrated on the URLs
with known verdicts.

Counts are exact, one row per string of up to five characters, in tables that grow with the
URLs; a URL is scored by joining its characters with them.  A URL with a known verdict is
scored without what its own characters added to the counts, as if it were new.

Defined cases: host and path are empty for null URLs and those without ``://``; the model
allows empty URLs.  Without both accepted and rejected examples the model allows everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.columns import free_name
from pitlane.llm.words import blocks
from pitlane.session import staged

# Verdict by host and path; the longest rule that fits wins.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))
ORDERS = 5              # contexts of 0 to 4 characters
_BITS = 9               # a character, a byte, is written as 1 to 256; 0 stands before the URL
_PRIOR = 2.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path, of a URL."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, pattern, 1), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(url, pattern, 2))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits a host (or a parent domain) and path, and its verdict."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        domain, slash, rest = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        rule, verdict = (F.when(fits, F.lit(text)).otherwise(rule),
                         F.when(fits, F.lit(decision)).otherwise(verdict))
    return rule, verdict


def _characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: each character of (row, bad, text), packed above it those before it."""
    for batch in batches:
        for block in blocks(batch.column(2)):
            rows = np.repeat(np.arange(block.rows), np.diff(block.offsets))
            at = np.arange(len(block.data)) - block.offsets[rows]
            chars = block.data.astype(np.int64) + 1
            gram = chars.copy()
            for back in range(1, ORDERS):
                gram[back:] |= np.where(at[back:] >= back, chars[:-back], 0) << (_BITS * back)
            owner = pa.array(rows + block.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(gram)],
                ["row", "bad", "gram"])


def _probabilities(counts: DataFrame) -> DataFrame:
    """Probability of each gram's last character after the others, for both verdicts.

    ``counts`` has (gram, n0, n1), accepted and rejected.  Returns (gram, p0, p1, q0, q1),
    where q leaves out one occurrence of the gram.
    """
    for order in range(ORDERS):
        level = counts.groupBy(F.col("gram").bitwiseAND(
            F.lit((1 << _BITS * (order + 1)) - 1)).alias("gram")).agg(
            F.sum("n0").alias("n0"), F.sum("n1").alias("n1")) if order < ORDERS - 1 else counts
        context = Window.partitionBy(F.shiftright("gram", _BITS))
        level = level.select("*", *[F.sum(f"n{v}").over(context).alias(f"all{v}") for v in (0, 1)])
        if order:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << _BITS * order) - 1))
            level = level.withColumn("shorter", shorter).join(
                found.withColumnRenamed("gram", "shorter"), "shorter")
        found = level.select("gram", *[
            ((F.greatest(F.col(f"n{v}") - out, F.lit(0))
              + _PRIOR * (F.col(f"{p}{v}") if order else F.lit(1 / 256)))
             / (F.greatest(F.col(f"all{v}") - out, F.lit(0)) + _PRIOR)).alias(f"{p}{v}")
            for p, out in (("p", 0), ("q", 1)) for v in (0, 1)])
    return found


def score_urls(urls: DataFrame, row: str, text: str,
               verdict: str) -> tuple[DataFrame, float] | None:
    """Mean log ratio per character, rejected over accepted, as (row, ratio); and the limit.

    The URLs with a verdict ('allow' or 'block') are the examples; ``row`` must be unique.
    URLs without characters have no row in the result.
    """
    urls = urls.select(F.col(row).cast("long").alias("row"),
                       (F.col(verdict) == "block").alias("bad"), F.col(text).alias("text"))
    if urls.filter(F.length("text") > 0).agg(F.count_distinct("bad")).first()[0] < 2:
        return None
    chars = urls.mapInArrow(_characters, "row long, bad boolean, gram long")
    counts = staged(chars.groupBy("gram").agg(F.count_if(~F.col("bad")).alias("n0"),
                                              F.count_if("bad").alias("n1")), "url-characters")
    p0, p1, q0, q1 = (F.ln(c) for c in ("p0", "p1", "q0", "q1"))
    ratios = _probabilities(counts).select(
        "gram", (p1 - p0).alias("new"), (q1 - p0).alias("rejected"), (p1 - q0).alias("accepted"))
    ratio = F.when(F.col("bad"), F.col("rejected")).when(~F.col("bad"), F.col("accepted")).otherwise(
        F.col("new"))
    scored = staged(chars.join(ratios, "gram").groupBy("row").agg(
        F.first("bad").alias("bad"), F.avg(ratio).alias("ratio")), "url-ratios")
    # Of 400 steps, the limit that tells the known URLs apart best, each side weighing the same.
    step = F.greatest(F.lit(-200), F.least(F.lit(200), F.round(F.col("ratio") * 50))).cast("int")
    tally = np.zeros((2, 402))
    for bad, place, n in scored.filter(F.col("bad").isNotNull()).groupBy(
            "bad", step.alias("step")).count().collect():
        tally[int(bad), place + 200] = n
    shares = np.cumsum(tally / tally.sum(axis=1, keepdims=True), axis=1)
    gain = shares[0] - shares[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return scored.select("row", "ratio"), (float(best[[0, -1]].mean()) - 200 + 0.5) / 50


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with a struct column ``judged``: host, path, rule, ratio, verdict."""
    row = free_name(pages, "row")
    host, path = url_parts(F.col(url))
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    judged = staged(pages.withColumn("_host", host).withColumn("_path", path).withColumn(
        "_rule", rule).withColumn("_verdict", verdict).withColumn(
        "_spelling", F.concat("_host", "_path")).withColumn(
        row, F.monotonically_increasing_id()), "url-parts")
    scores, limit = score_urls(judged, row, "_spelling", "_verdict") or (None, 0.0)
    if scores is None:
        judged = judged.withColumn("_ratio", F.lit(0.0))
    else:
        judged = judged.join(scores.select(F.col("row").alias(row), F.col("ratio").alias("_ratio")),
                             row, "left").withColumn("_ratio", F.coalesce("_ratio", F.lit(0.0)))
    blocked = (F.col("_ratio") > limit) & (F.length("_spelling") > 0)
    return judged.select(*[F.col(c) for c in pages.columns], F.struct(
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
        F.col("_ratio").alias("ratio"), F.coalesce("_verdict", F.when(blocked, "block").otherwise(
            "allow")).alias("verdict")).alias("judged"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "judged.host", "judged.path", "judged.rule",
                                    "judged.verdict", "judged.ratio")
