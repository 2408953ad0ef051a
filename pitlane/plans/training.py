"""Training-data jobs: labelled table, stage counts, vocabularies, scaler and split."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.config import DEFAULTS, Settings
from pitlane.operators import entries as E
from pitlane.operators import training as T
from pitlane.plans.results import DATE_SQL, ENTRIES_SQL, VALID_ENTRIES_SQL
from pitlane.session import run_dir, staged
from pitlane.sources.tables import RaceTables


class EmptyTrainingSet(ValueError):
    """Raised when no training row is left after scoping and filtering."""


def write_training_table(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS,
                         out_dir: str | None = None) -> DataFrame:
    """Build the training table, write it as Parquet and read it back.

    Writing cuts the lineage for the many passes that model fitting makes
    and survives the loss of executors, unlike a cache.  Raises
    ``EmptyTrainingSet`` when no row is left.
    """
    t = RaceTables(spark, tables_dir)
    path = out_dir or f"{run_dir(spark, 'training')}/training_table"
    T.training_table(t.races, t.results, t.lap_times, settings).select(
        *T.TRAINING_COLUMNS).write.parquet(path)
    table = spark.read.parquet(path)
    if table.isEmpty():
        raise EmptyTrainingSet("no training row is left after scoping and filtering")
    return table


def build_training_table(spark: SparkSession, tables_dir: str,
                         settings: Settings = DEFAULTS) -> DataFrame:
    """The labelled training table, written to the run folder."""
    return write_training_table(spark, tables_dir, settings)


_LABELLED_SQL = f"""
WITH ve AS ({VALID_ENTRIES_SQL}),
fin AS (SELECT driver_id, avg(pos) AS mf FROM ve GROUP BY driver_id),
tm AS (SELECT driver_id, arg_max(constructor_id, (race_id, result_id)) AS lt FROM ve
       WHERE constructor_id IS NOT NULL GROUP BY driver_id),
lp AS (SELECT driver_id, avg(milliseconds) AS ms FROM (SELECT DISTINCT * FROM lap_times)
       WHERE milliseconds IS NOT NULL GROUP BY driver_id)
SELECT ve.result_id, ve.race_id, ve.driver_id,
       coalesce(tm.lt, ve.constructor_id, 0) AS constructor_id, coalesce(ve.grid, 99) AS grid,
       fin.mf AS driver_mean_prev_finish, coalesce(r.circuit_id, 0) AS circuit_id,
       ve.label_winner, lp.ms AS avg_lap_ms, ve.laps
FROM ve LEFT JOIN fin USING (driver_id) LEFT JOIN tm USING (driver_id)
LEFT JOIN lp USING (driver_id) LEFT JOIN races r ON r.race_id = ve.race_id"""
BUILD_TRAINING_TABLE_SQL = f"""
WITH l AS ({_LABELLED_SQL})
SELECT * FROM l WHERE driver_id IN
  (SELECT driver_id FROM l GROUP BY driver_id HAVING count(*) >= 2)"""


def drop_singleton_labels(spark: SparkSession, tables_dir: str,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """Training rows whose winner label occurs at least twice."""
    t = RaceTables(spark, tables_dir)
    table = T.training_table(t.races, t.results, t.lap_times, settings)
    return T.drop_rare(table, "label_winner", settings.min_rows_per_label).select(
        "result_id", "label_winner")


_KEPT_SQL = f"""
SELECT * FROM ({BUILD_TRAINING_TABLE_SQL}) WHERE label_winner IN
  (SELECT label_winner FROM ({BUILD_TRAINING_TABLE_SQL}) GROUP BY 1 HAVING count(*) >= 2)"""
DROP_SINGLETON_LABELS_SQL = f"SELECT result_id, label_winner FROM ({_KEPT_SQL})"


def regression_rows(spark: SparkSession, tables_dir: str,
                    settings: Settings = DEFAULTS) -> DataFrame:
    """Training rows usable by the lap regressors."""
    t = RaceTables(spark, tables_dir)
    table = T.training_table(t.races, t.results, t.lap_times, settings)
    return lap_rows(table)


def lap_rows(table: DataFrame) -> DataFrame:
    return (table.filter(F.col("avg_lap_ms").isNotNull() & F.col("laps").isNotNull())
            .select("result_id", (F.col("avg_lap_ms") / 1000.0).alias("lap_sec"), "laps"))


REGRESSION_ROWS_SQL = f"""
SELECT result_id, avg_lap_ms / 1000.0 AS lap_sec, laps FROM ({BUILD_TRAINING_TABLE_SQL})
WHERE avg_lap_ms IS NOT NULL AND laps IS NOT NULL"""


def prior_only_training_table(spark: SparkSession, tables_dir: str,
                              settings: Settings = DEFAULTS) -> DataFrame:
    """The training table with a leak-free, earlier-races-only mean finish."""
    t = RaceTables(spark, tables_dir)
    table = T.training_table(t.races, t.results, t.lap_times, settings)
    return T.prior_only_finish(table, t.races, t.results, settings)


PRIOR_ONLY_TRAINING_TABLE_SQL = f"""
WITH tt AS ({BUILD_TRAINING_TABLE_SQL}),
rd AS (SELECT race_id, {DATE_SQL} AS d FROM races),
ve AS (SELECT v.*, rd.d FROM ({VALID_ENTRIES_SQL}) v JOIN rd USING (race_id)
       WHERE rd.d IS NOT NULL),
p AS (SELECT tt.result_id, avg(ve.pos) AS mf FROM tt JOIN rd USING (race_id)
      JOIN ve ON ve.driver_id = tt.driver_id AND ve.d < rd.d GROUP BY tt.result_id)
SELECT tt.result_id, tt.race_id, tt.driver_id, tt.constructor_id, tt.grid,
       p.mf AS driver_mean_prev_finish, tt.circuit_id, tt.label_winner, tt.avg_lap_ms, tt.laps
FROM tt LEFT JOIN p USING (result_id)"""


def training_stage_counts(spark: SparkSession, tables_dir: str,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """Row and distinct counts after each stage of training preparation."""
    t = RaceTables(spark, tables_dir)
    recent = E.races_since_year(t.races, settings.cutoff_year)
    entries = E.recent_entries(t.races, t.results, settings.cutoff_year)
    valid = E.valid_races(t.races, t.results, settings.cutoff_year,
                          settings.min_drivers_per_race)
    # written once, since the later stages read these rows several times
    rows = staged(T.labelled_rows(t.races, t.results, t.lap_times, settings), "labelled")
    kept = T.drop_rare(rows, "driver_id", settings.min_rows_per_driver)
    feats = T.drop_rare(kept, "label_winner", settings.min_rows_per_label)

    def counts(df: DataFrame, stage: str, **distinct: str) -> DataFrame:
        totals = df.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_distinct(c).alias(name) for name, c in distinct.items()])
        return totals.unpivot([], ["rows", *distinct], "metric", "value").select(
            F.lit(stage).alias("stage"), "metric", "value")

    return (counts(recent, "recent_races").unionByName(counts(entries, "recent_entries"))
            .unionByName(counts(valid, "valid_races"))
            .unionByName(counts(rows, "training", drivers="driver_id"))
            .unionByName(counts(kept, "training_kept", drivers="driver_id"))
            .unionByName(counts(feats, "features", labels="label_winner")))


TRAINING_STAGE_COUNTS_SQL = f"""
SELECT 'recent_races' AS stage, 'rows' AS metric,
       (SELECT count(*) FROM races WHERE year >= 2015)::BIGINT AS value
UNION ALL SELECT 'recent_entries', 'rows', (SELECT count(*) FROM ({ENTRIES_SQL})
  WHERE driver_id IS NOT NULL AND race_id IN (SELECT race_id FROM races WHERE year >= 2015))
UNION ALL SELECT 'valid_races', 'rows', (SELECT count(DISTINCT race_id) FROM ({VALID_ENTRIES_SQL}))
UNION ALL SELECT 'training', 'rows', (SELECT count(*) FROM ({_LABELLED_SQL}))
UNION ALL SELECT 'training', 'drivers', (SELECT count(DISTINCT driver_id) FROM ({_LABELLED_SQL}))
UNION ALL SELECT 'training_kept', 'rows', (SELECT count(*) FROM ({BUILD_TRAINING_TABLE_SQL}))
UNION ALL SELECT 'training_kept', 'drivers',
  (SELECT count(DISTINCT driver_id) FROM ({BUILD_TRAINING_TABLE_SQL}))
UNION ALL SELECT 'features', 'rows', (SELECT count(*) FROM ({_KEPT_SQL}))
UNION ALL SELECT 'features', 'labels', (SELECT count(DISTINCT label_winner) FROM ({_KEPT_SQL}))"""


class Prepared:
    """Every prepared input of model fitting, each stage written once, when first used.

    Stages (training table, vocabularies, encoded rows, scaler, standardized
    rows and the split) are written as Parquet under one run folder and read
    back, so later stages and the many passes of model fitting start from a
    short lineage.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS,
                 base: str | None = None):
        self.spark, self.tables_dir, self.settings = spark, tables_dir, settings
        self.base = base or run_dir(spark, "prepared")

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.base}/{name}")
        return self.spark.read.parquet(f"{self.base}/{name}")

    @cached_property
    def training(self) -> DataFrame:
        return write_training_table(self.spark, self.tables_dir, self.settings,
                                    f"{self.base}/training_table")

    @cached_property
    def kept(self) -> DataFrame:
        return T.drop_rare(self.training, "label_winner", self.settings.min_rows_per_label)

    @cached_property
    def vocab(self) -> DataFrame:
        return self._stage("vocab", T.label_vocabularies(self.training, self.kept))

    @cached_property
    def encoded(self) -> DataFrame:
        return self._stage("encoded", T.encode_features(self.kept, self.vocab))

    @cached_property
    def stats(self) -> DataFrame:
        return self._stage("scaler", T.scaler_stats(self.encoded))

    @cached_property
    def standardized(self) -> DataFrame:
        return self._stage("standardized", T.standardize(self.encoded, self.stats))

    @cached_property
    def split(self) -> DataFrame:
        return self._stage("split", T.stratified_split(
            self.standardized, "label", self.settings.test_fraction, self.settings.seed).select(
            "result_id", "label", *T.FEATURES, "is_test"))

    @property
    def train(self) -> DataFrame:
        return self.split.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("is_test"))

    @cached_property
    def _sizes(self) -> dict[str, int]:
        return {r["vocab"]: r["count"] for r in self.vocab.groupBy("vocab").count().collect()}

    @property
    def n_classes(self) -> int:
        return self._sizes.get("winner", 0)

    @property
    def tree_bins(self) -> int:
        """A bin for each team and circuit code, so that trees can tell them apart."""
        return max(64, self._sizes.get("team", 0), self._sizes.get("circuit", 0))


def _prepared(spark, tables_dir, settings) -> Prepared:
    return Prepared(spark, tables_dir, settings)


def label_vocabularies(spark: SparkSession, tables_dir: str,
                       settings: Settings = DEFAULTS) -> DataFrame:
    """Codes of team, circuit, driver and winner ids, ordered as text."""
    return _prepared(spark, tables_dir, settings).vocab


_VOCAB_SQL = f"""
WITH tt AS ({BUILD_TRAINING_TABLE_SQL}), kk AS ({_KEPT_SQL}),
ids AS (SELECT DISTINCT 'team' AS vocab, constructor_id AS id FROM tt
        UNION SELECT 'circuit', circuit_id FROM tt UNION SELECT 'driver', driver_id FROM tt
        UNION SELECT 'winner', label_winner FROM kk)
SELECT vocab, id,
       (row_number() OVER (PARTITION BY vocab ORDER BY CAST(id AS VARCHAR)) - 1)::BIGINT AS code
FROM ids"""
LABEL_VOCABULARIES_SQL = _VOCAB_SQL


def encoded_features(spark: SparkSession, tables_dir: str,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """Four numeric features and a coded label per kept training row."""
    return _prepared(spark, tables_dir, settings).encoded.select(
        "result_id", *T.FEATURES, "label")


_ENCODED_SQL = f"""
WITH v AS ({_VOCAB_SQL}), kk AS ({_KEPT_SQL})
SELECT kk.result_id, kk.grid::DOUBLE AS grid,
       coalesce(kk.driver_mean_prev_finish, 0)::DOUBLE AS driver_mean_prev_finish,
       coalesce(t.code, 0)::DOUBLE AS constructor_enc, coalesce(c.code, 0)::DOUBLE AS circuit_enc,
       w.code AS label
FROM kk LEFT JOIN v t ON t.vocab = 'team' AND t.id = kk.constructor_id
LEFT JOIN v c ON c.vocab = 'circuit' AND c.id = kk.circuit_id
LEFT JOIN v w ON w.vocab = 'winner' AND w.id = kk.label_winner"""
ENCODED_FEATURES_SQL = _ENCODED_SQL


def scaler_stats(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Mean and population deviation of each feature over all encoded rows."""
    return _prepared(spark, tables_dir, settings).stats


SCALER_STATS_SQL = " UNION ALL ".join(f"""
SELECT '{f}' AS feature, {i + 1}::BIGINT AS ordinal, avg({f}) AS mean, stddev_pop({f}) AS std,
       CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale
FROM ({_ENCODED_SQL})""" for i, f in enumerate(T.FEATURES))


def standardized_features(spark: SparkSession, tables_dir: str,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """Encoded rows with each feature standardized by the fitted scaler."""
    return _prepared(spark, tables_dir, settings).standardized.select(
        "result_id", "label", *T.FEATURES)


_STANDARDIZED_SQL = f"""
WITH e AS ({_ENCODED_SQL}), s AS ({SCALER_STATS_SQL})
SELECT result_id, label, """ + ", ".join(
    f"({f} - (SELECT mean FROM s WHERE feature = '{f}')) / "
    f"(SELECT scale FROM s WHERE feature = '{f}') AS {f}" for f in T.FEATURES) + " FROM e"
STANDARDIZED_FEATURES_SQL = _STANDARDIZED_SQL


def stratified_split(spark: SparkSession, tables_dir: str,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """Seeded 75/25 split of encoded rows keeping each label's share."""
    return _prepared(spark, tables_dir, settings).split.select("result_id", "label", "is_test")


_SPLIT_SQL = f"""
WITH e AS ({_STANDARDIZED_SQL}),
c AS (SELECT label, count(*) AS n_l FROM e GROUP BY label),
q0 AS (SELECT label, floor(n_l * 0.25) AS fl, n_l * 0.25 - floor(n_l * 0.25) AS fr FROM c),
q AS (SELECT label, fl + CASE WHEN row_number() OVER (ORDER BY fr DESC, label)
                 <= (SELECT ceil(sum(n_l) * 0.25) FROM c) - (SELECT sum(fl) FROM q0)
               THEN 1 ELSE 0 END AS quota FROM q0),
h AS (SELECT e.*, ('0x' || substr(md5('42:' || result_id), 1, 15))::BIGINT AS hv FROM e)
SELECT h.*, row_number() OVER (PARTITION BY h.label ORDER BY hv, result_id) <= q.quota AS is_test
FROM h JOIN q USING (label)"""
STRATIFIED_SPLIT_SQL = f"SELECT result_id, label, is_test FROM ({_SPLIT_SQL})"
