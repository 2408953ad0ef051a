"""Resolve typed race names to races: exact name, substring, word, else latest.

Substring tests are a theta condition.  Rather than pairing every request
with every race name, names are indexed by their 1-, 2- and 3-character
grams; each probe text picks its rarest gram, joins only the names holding
that gram, and then checks containment.  Every name containing the probe
holds all of its grams, so the result is exact, and the candidate set is as
small as the index allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.text import strip_ws

TIERS = ("exact", "substring", "token", "latest")
_MAX_GRAM = 3


def normalized_query(c) -> Column:
    """Query with outer white space removed, lower-cased."""
    return F.lower(strip_ws(c))


def _grams(text: Column, n: int) -> Column:
    """Distinct substrings of length ``n`` of ``text`` (empty if shorter)."""
    return F.when(
        F.length(text) >= n,
        F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - n + 1),
                                     lambda i: F.substring(text, i, n)))
    ).otherwise(F.array().cast("array<string>"))


def race_names(races: DataFrame) -> DataFrame:
    """Distinct lower-cased race names with the highest race id bearing each."""
    return (races.filter(F.col("name").isNotNull())
            .groupBy(F.lower("name").alias("lname"))
            .agg(F.max("race_id").alias("race_id")))


def containing_names(probes: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct probe ``text``, the highest race id whose name contains it.

    Probes matching no name are absent from the output.
    """
    index = names.select(
        "lname", "race_id",
        F.explode(F.flatten(F.array(*[_grams(F.col("lname"), n)
                                      for n in range(1, _MAX_GRAM + 1)]))).alias("gram"))
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("freq"))
    texts = probes.select("text").filter(F.length("text") > 0).distinct()
    glen = F.least(F.length("text"), F.lit(_MAX_GRAM))
    chosen = (texts.select("text", F.explode(
        F.when(glen == 1, _grams(F.col("text"), 1))
        .when(glen == 2, _grams(F.col("text"), 2))
        .otherwise(_grams(F.col("text"), _MAX_GRAM))).alias("gram"))
        .join(freq, "gram")
        .groupBy("text").agg(F.min_by("gram", F.struct("freq", "gram")).alias("gram")))
    return (chosen.join(index, "gram")
            .filter(F.col("lname").contains(F.col("text")))
            .groupBy("text").agg(F.max("race_id").alias("race_id")))


def resolve_requests(requests: DataFrame, races: DataFrame) -> DataFrame:
    """One row per request: ``request_id``, ``race_id`` and ``match_tier``.

    Tiers, first with a hit wins: ``exact`` (lower-cased name equals the
    query), ``substring`` (name contains the query, all characters literal),
    ``token`` (the first word of the query, in order, found in some name).
    Within a tier the highest race id wins.  A null, empty or unmatched query
    gives ``latest``, the highest race id in ``races``.
    """
    names = race_names(races)
    asked = requests.select("request_id", normalized_query("query").alias("q"))
    texts = asked.select("q").filter(F.length("q") > 0).distinct()   # each text is looked up once
    words = texts.select("q", F.posexplode(F.split("q", r"\s+")).alias("pos", "text"))
    probes = (texts.select("q", F.lit(1).alias("rank"), F.col("q").alias("text"))
              .unionByName(words.select("q", (F.col("pos") + 2).alias("rank"), "text")))
    exact = texts.join(names, F.col("q") == F.col("lname")).select(
        "q", F.lit(0).alias("rank"), "race_id")
    contained = probes.join(containing_names(probes, names), "text").select(
        "q", "rank", "race_id")
    best = exact.unionByName(contained).groupBy("q").agg(
        F.min_by("race_id", "rank").alias("race_id"), F.min("rank").alias("rank"))
    latest = races.agg(F.max("race_id")).scalar()  # scalar subquery: the latest race id
    tier = (F.when(F.col("rank") == 0, "exact").when(F.col("rank") == 1, "substring")
            .when(F.col("rank") >= 2, "token").otherwise("latest"))
    return (asked.join(best, "q", "left")
            .select("request_id",
                    F.coalesce(F.col("race_id"), latest).alias("race_id"),
                    tier.alias("match_tier")))


def match_tier_counts(resolved: DataFrame, spark_session=None) -> DataFrame:
    """Requests per match tier, every tier present, zero when none."""
    spark = spark_session or resolved.sparkSession
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIERS)],
                                  "match_tier string, ordinal int")
    counts = resolved.groupBy("match_tier").agg(F.count(F.lit(1)).alias("requests"))
    return (tiers.join(counts, "match_tier", "left")
            .select("match_tier", F.coalesce("requests", F.lit(0)).cast("long")
                    .alias("requests"), "ordinal")
            .orderBy("ordinal").drop("ordinal"))
