"""Mix document sources to target weights by repeating and thinning documents.

Words are summed per source, each source gets a target number of words, and its
repetition rate is target / source size.  A document is emitted floor(rate) times, and
once more when a hash of its id falls below the fraction, so reruns pick the same copies
and no document waits for any other.  A source of few, uneven documents can draw far from
its target, so each source picks the best of a fixed number of hash seeds.

Targets fill up like connected vessels: a budget is shared by weight, no source gets
more than ``most`` times its own size, and what a full source leaves is shared again
among the others by weight.  Ordered by the level at which they fill up, the sources'
targets follow from running sums, so no iteration is needed.

Defined cases: null and empty texts have size 0 and still get their copies; documents
without a source form one source, weighted last; a source without any word has rate 0;
an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.columns import free_name, unit_hash
from pitlane.session import staged

WEIGHTS = (5.0, 2.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Targets per source from ``sizes`` (source, source_size): one row per source.

    Weights repeat over the sources in code point order, null last.  The windows run
    over this table only, which has one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(w) for w in weights]),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", most * F.col("source_size")).withColumn(
        "fills_at", F.col("cap") / F.col("weight")).withColumn(
        "budget", share * F.sum("source_size").over(everything))
    # Level reached if exactly the sources that fill up earlier are full.
    earlier = Window.orderBy("fills_at", F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    onward = Window.orderBy("fills_at", F.col("source").isNull(), "source").rowsBetween(
        0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
             ) / F.sum("weight").over(onward)
    ranked = ranked.withColumn("level", level)
    # The first source that does not fill up sets the level of all that follow.
    open_level = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "level"))
                       ).over(everything)["level"]
    ranked = ranked.withColumn("target", F.least(
        F.col("cap"), F.coalesce(open_level * F.col("weight"), F.col("cap"))))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return ranked.select("source", "source_size", "target", rate.alias("rate"))


def _own(key: str, text: str) -> Column:
    """What tells apart documents without a key, so that they do not all get one draw."""
    return F.when(F.col(key).isNull(), F.xxhash64(text))


def _copies(key: Column | str, own: Column | str, rate: Column, seed: Column) -> Column:
    extra = unit_hash(key, own, seed=seed) < rate - F.floor(rate)
    return F.floor(rate) + extra.cast("long")


def _sizes_and_rates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     source: str = "source", *, share: float = 1.5, most: float = 2.0,
                     weights: tuple[float, ...] = WEIGHTS, seed: int = 11,
                     draws: int = 24) -> tuple[DataFrame, DataFrame]:
    """Word count of every document, and one row per source: size, target, rate and hash seed.

    The texts are read once; later steps use the staged word counts.
    """
    sized = staged(docs.select(F.col(key).alias("key"), _own(key, text).alias("own"),
                               F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size")), "document-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             share, most, weights)
    joined = sized.alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "source_size", "target", "rate", (F.col("rate") - F.floor("rate")).alias("part"))
    # Words that each of several draws would add; the source takes the draw nearest its target.
    added = joined.groupBy("source").agg(
        *[F.max(c).alias(c) for c in ("source_size", "target", "rate")],
        F.max(F.col("part") * F.col("source_size")).alias("wanted"),
        *[F.sum(F.when(unit_hash("key", "own", seed=seed + i) < F.col("part"), F.col("size"))
                .otherwise(0)).alias(f"draw{i}") for i in range(draws)])
    return sized, staged(added.select("source", "source_size", "target", "rate", F.array_min(F.array(
        *[F.struct(F.abs(F.col(f"draw{i}") - F.col("wanted")), F.lit(seed + i).alias("seed"))
          for i in range(draws)]))["seed"].alias("seed")), "source-rates")


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             **options) -> DataFrame:
    """Number of copies of every document: key, size, source_size, target, copies.

    Rows with equal keys get equal draws; rows without a key are drawn by their text.
    """
    sized, rates = _sizes_and_rates(docs, key, text, source, **options)
    return sized.alias("d").join(
        rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source"))).select(
        F.col("key").alias(key), "size", "source_size", "target",
        _copies("key", "own", F.col("rate"), F.col("seed")).alias("copies"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text",
                source: str = "source", **options) -> DataFrame:
    """The mixed rows themselves, columns unchanged.

    Each row's copies follow from the row and its source's rate, so rows need no unique key.
    """
    plan, count = free_name(docs, "plan"), free_name(docs, "copies")
    rates = _sizes_and_rates(docs, key, text, source, **options)[1].select(
        F.struct("*").alias(plan))
    copies = _copies(key, _own(key, text), F.col(plan)["rate"], F.col(plan)["seed"])
    return docs.join(rates, docs[source].eqNullSafe(F.col(plan)["source"])).withColumn(
        count, copies.cast("int")).filter(F.col(count) > 0).withColumn(
        count, F.explode(F.sequence(F.lit(1), F.col(count)))).select(*docs.columns)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                 (F.col("copies") * F.col("size")).alias("taken"), "copies")
