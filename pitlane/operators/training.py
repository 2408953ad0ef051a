"""The labelled training table and its preparation for model fitting.

Per-driver figures (mean finish, latest team, mean lap) are aggregated before
they are joined to entries, so the entry-level plan only carries one row per
driver from each side table; adaptive execution broadcasts those tables when
their measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.config import DEFAULTS, Settings
from pitlane.operators import entries as E
from pitlane.operators.history import history_before
from pitlane.session import checkpoint_root

TRAINING_COLUMNS = ("result_id", "race_id", "driver_id", "constructor_id", "grid",
                    "driver_mean_prev_finish", "circuit_id", "label_winner", "avg_lap_ms",
                    "laps")
FEATURES = ("grid", "driver_mean_prev_finish", "constructor_enc", "circuit_enc")


def labelled_rows(races: DataFrame, results: DataFrame, lap_times: DataFrame,
                  settings: Settings = DEFAULTS) -> DataFrame:
    """One row per valid-race entry, before dropping rare drivers."""
    ve = E.valid_race_entries(races, results, settings.cutoff_year,
                              settings.min_drivers_per_race)
    finish = E.driver_mean_finish(ve).select("driver_id", "mean_finish")
    team = E.latest_constructor(ve).withColumnRenamed("constructor_id", "latest_team")
    lap = E.driver_mean_lap(lap_times).select("driver_id", "mean_lap_ms")
    circuits = races.select("race_id", F.col("circuit_id").alias("race_circuit"))
    rows = (ve.join(finish, "driver_id", "left").join(team, "driver_id", "left")
            .join(lap, "driver_id", "left").join(circuits, "race_id", "left"))
    return rows.select(
        "result_id", "race_id", "driver_id",
        F.coalesce("latest_team", "constructor_id", F.lit(0).cast("long")).alias("constructor_id"),
        F.coalesce("grid", F.lit(int(settings.missing_grid)).cast("long")).alias("grid"),
        F.col("mean_finish").alias("driver_mean_prev_finish"),
        F.coalesce("race_circuit", F.lit(0).cast("long")).alias("circuit_id"),
        "label_winner",
        F.col("mean_lap_ms").alias("avg_lap_ms"),
        "laps")


def drop_rare(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep rows whose ``key`` value occurs at least ``min_rows`` times.

    Counting is a partial aggregate, so a hot key is pre-counted per task.
    """
    keep = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") >= min_rows).select(key))
    return df.join(keep, key, "left_semi")


def training_table(races: DataFrame, results: DataFrame, lap_times: DataFrame,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Labelled rows of drivers with at least ``min_rows_per_driver`` rows."""
    return drop_rare(labelled_rows(races, results, lap_times, settings), "driver_id",
                     settings.min_rows_per_driver)


def prior_only_finish(training: DataFrame, races: DataFrame, results: DataFrame,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """Replace ``driver_mean_prev_finish`` by the mean over earlier-dated valid races."""
    ve = E.valid_race_entries(races, results, settings.cutoff_year,
                              settings.min_drivers_per_race)
    dates = E.race_dates(races)
    dated = ve.join(dates.filter(F.col("race_date").isNotNull()), "race_id")
    probes = training.join(dates, "race_id", "left").select(
        "result_id", "driver_id", F.col("race_date").alias("probe_date"))
    hist = history_before(dated, probes).select(
        "driver_id", "probe_date", (F.col("sum_pos") / F.col("n_pos")).alias("_prior"))
    with_prior = probes.join(hist, ["driver_id", "probe_date"], "left").select(
        "result_id", "_prior")
    return (training.join(with_prior, "result_id", "left")
            .withColumn("driver_mean_prev_finish", F.col("_prior"))
            .select(*TRAINING_COLUMNS))


def ordinal_codes(values: DataFrame, group_col: str, sort_col: str) -> DataFrame:
    """Codes 0..K-1 of the distinct ``sort_col`` values within each group, in sort order.

    A global sort range-partitions the distinct values; each row's place is
    its partition's offset plus its position in the partition, so no single
    task ranks a whole vocabulary.
    """
    ordered = (values.select(group_col, sort_col).distinct()
               .orderBy(group_col, sort_col)
               .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = ordered.select(group_col, sort_col,
                            F.shiftrightunsigned("_mid", 33).alias("_part"),
                            F.col("_mid").bitwiseAND((1 << 33) - 1).alias("_pos"))
    # generated ids must not change if a lost executor forces a recomputation,
    # so the tagged values are checkpointed to the shared folder
    checkpoint_root(values.sparkSession)
    tagged = tagged.checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_off"))  # one row per partition
    ranked = (tagged.join(F.broadcast(offsets), "_part")
              .withColumn("_ord", F.col("_off") + F.col("_pos")))
    starts = ranked.groupBy(group_col).agg(F.min("_ord").alias("_start"))
    return (ranked.join(starts, group_col)
            .select(group_col, sort_col, (F.col("_ord") - F.col("_start")).alias("code")))


def label_vocabularies(training: DataFrame, labelled: DataFrame) -> DataFrame:
    """Codes of team, circuit, driver and winner ids, ordered as decimal text.

    ``labelled`` holds the rows kept after dropping singleton labels; the
    winner vocabulary comes from them only.
    """
    ids = (training.select(F.lit("team").alias("vocab"), F.col("constructor_id").alias("id"))
           .unionByName(training.select(F.lit("circuit").alias("vocab"),
                                        F.col("circuit_id").alias("id")))
           .unionByName(training.select(F.lit("driver").alias("vocab"),
                                        F.col("driver_id").alias("id")))
           .unionByName(labelled.select(F.lit("winner").alias("vocab"),
                                        F.col("label_winner").alias("id")))
           .filter(F.col("id").isNotNull())
           .withColumn("id_text", F.col("id").cast("string")))
    codes = ordinal_codes(ids.select("vocab", "id_text").distinct(), "vocab", "id_text")
    return codes.select("vocab", F.col("id_text").cast("long").alias("id"),
                        F.col("code").cast("long"))


def _vocab(vocab: DataFrame, name: str, id_col: str, code_col: str) -> DataFrame:
    return vocab.filter(F.col("vocab") == name).select(
        F.col("id").alias(id_col), F.col("code").alias(code_col))


def encode_features(rows: DataFrame, vocab: DataFrame, with_label: bool = True) -> DataFrame:
    """Four numeric features in fixed order, plus the coded label.

    Team and circuit ids unseen by the vocabulary get code 0.
    """
    out = (rows.join(_vocab(vocab, "team", "constructor_id", "_team"), "constructor_id", "left")
           .join(_vocab(vocab, "circuit", "circuit_id", "_circuit"), "circuit_id", "left"))
    if with_label:
        out = out.join(_vocab(vocab, "winner", "label_winner", "label"), "label_winner", "left")
    cols = [
        F.col("grid").cast("double").alias("grid"),
        F.coalesce(F.col("driver_mean_prev_finish"), F.lit(0.0)).cast("double")
        .alias("driver_mean_prev_finish"),
        F.coalesce("_team", F.lit(0)).cast("double").alias("constructor_enc"),
        F.coalesce("_circuit", F.lit(0)).cast("double").alias("circuit_enc"),
    ]
    keep = [c for c in rows.columns if c not in FEATURES]
    return out.select(*keep, *cols, *([F.col("label").cast("long")] if with_label else []))


def scaler_stats(encoded: DataFrame, features=FEATURES) -> DataFrame:
    """Mean and population deviation of each feature; scale is 1 for a constant one."""
    stats = encoded.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                        *[F.stddev_pop(f).alias(f"s_{f}") for f in features])
    stack = ", ".join(f"'{f}', {i + 1}, `m_{f}`, `s_{f}`" for i, f in enumerate(features))
    return (stats.selectExpr(f"stack({len(features)}, {stack}) AS (feature, ordinal, mean, std)")
            .select("feature", F.col("ordinal").cast("long"), "mean", "std",
                    F.when(F.col("std") == 0.0, F.lit(1.0)).otherwise(F.col("std"))
                    .alias("scale")))


def standardize(encoded: DataFrame, stats: DataFrame, features=FEATURES) -> DataFrame:
    """``(value - mean) / scale`` for each feature, from the fitted scaler rows.

    The scaler's figures enter as scalar subqueries, so no join is needed.
    """
    out = encoded
    for f in features:
        row = stats.filter(F.col("feature") == f)
        mean = row.select("mean").scalar()
        scale = row.select("scale").scalar()
        out = out.withColumn(f, (F.col(f) - mean) / scale)
    return out


def seeded_hash(seed: int, key: str = "result_id"):
    """A 60-bit non-negative hash of (seed, key) from its MD5 digest."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


_BUCKET_SHIFT = 44  # 60-bit hash -> 2^16 ordered buckets


def label_ranks(df: DataFrame, label: str = "label", seed: int = 42,
                key: str = "result_id") -> DataFrame:
    """Adds ``_label_rank``: 0-based place of each row within its label by seeded hash.

    Rows are ordered by (hash, key) within a label.  To avoid ranking a whole
    label in one task, rows are counted per (label, hash bucket) with buckets
    in hash order; a row's rank is the count of its label's earlier buckets
    plus its place within its own bucket, so the only window is partitioned
    by (label, bucket) and a label holding a third of all rows is spread over
    many small partitions.  Ranks depend only on the seed and the key.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key)).withColumn(
        "_b", F.shiftright("_h", _BUCKET_SHIFT))
    per_bucket = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    offsets = per_bucket.select(label, "_b", F.coalesce(F.sum("_nb").over(
        Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    wr = Window.partitionBy(label, "_b").orderBy("_h", key)
    return (hashed.join(offsets, [label, "_b"])
            .withColumn("_label_rank", F.col("_before") + F.row_number().over(wr) - 1)
            .drop("_h", "_b", "_before"))


def test_quotas(df: DataFrame, label: str = "label", test_fraction: float = 0.25) -> DataFrame:
    """Per label, its number of test rows by the largest-remainder rule (one row per label)."""
    labels = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_l"))
    f = F.lit(float(test_fraction))
    return (labels.withColumn("_floor", F.floor(F.col("n_l") * f).cast("long"))
            .withColumn("_frac", F.col("n_l") * f - F.col("_floor"))
            .withColumn("_total", F.ceil(F.sum("n_l").over(Window.partitionBy()) * f)
                        .cast("long"))
            .withColumn("_base", F.sum("_floor").over(Window.partitionBy()))
            .withColumn("_extra", F.row_number().over(
                Window.orderBy(F.col("_frac").desc(), F.col(label))))
            .withColumn("quota", F.col("_floor") + F.when(
                F.col("_extra") <= F.col("_total") - F.col("_base"), 1).otherwise(0))
            .select(label, "quota"))


def stratified_split(encoded: DataFrame, label: str = "label", test_fraction: float = 0.25,
                     seed: int = 42, key: str = "result_id") -> DataFrame:
    """Seeded split keeping each label's share; adds ``is_test``.

    The test side has ceil(f * n) rows: each label gets floor(f * n_l), and the
    remaining slots go to the largest fractional parts, ties to the lower
    label.  Within a label the rows with the smallest seeded hash are test
    (see ``label_ranks``), so the same seed and input give the same split
    under any partitioning.
    """
    quotas = test_quotas(encoded, label, test_fraction)  # one row per label
    return (label_ranks(encoded, label, seed, key).join(quotas, label)
            .withColumn("is_test", F.col("_label_rank") < F.col("quota"))
            .drop("_label_rank", "quota"))


def stratified_folds(df: DataFrame, folds: int = 3, label: str = "label", seed: int = 43,
                     key: str = "result_id") -> DataFrame:
    """Adds ``fold`` in 0..folds-1, dealing each label's rows round-robin in hash order."""
    return (label_ranks(df, label, seed, key)
            .withColumn("fold", (F.col("_label_rank") % folds).cast("int"))
            .drop("_label_rank"))
