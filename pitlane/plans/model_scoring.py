"""Leaderboards scored by a saved model bundle, and the entrant features they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.config import DEFAULTS, Settings
from pitlane.functions.format import clamp_lap_count, clamp_lap_time
from pitlane.operators import boosting as B
from pitlane.operators import calibration as C
from pitlane.operators import forest as R
from pitlane.operators import leaderboard as L
from pitlane.operators import training as T
from pitlane.operators.entries import latest_constructor
from pitlane.plans.models import forest_scores, knn_scores, knn_scores_all, train_models
from pitlane.plans.scoring import _active
from pitlane.plans.training import write_training_table
from pitlane.session import run_dir
from pitlane.sources.bundle import Bundle, load_bundle
from pitlane.sources.tables import RaceTables

ENTRANT_KEY = "_ekey"


def entrant_features(kept: DataFrame, t: RaceTables, vocab: DataFrame) -> DataFrame:
    """The four model features of each kept entrant, before scaling.

    Prior mean grid and prior mean finish (99 without history), the code of
    the driver's latest team over all results (a driver with no team is
    looked up as id 0), and the code of the request's circuit (null as 0).
    Ids unseen by the training vocabularies get code 0.
    """
    teams = latest_constructor(t.results).withColumnRenamed(
        "constructor_id", "_team")
    circuits = t.races.select("race_id", F.col("circuit_id").alias("_circ"))
    team_codes = vocab.filter(F.col("vocab") == "team").select(
        F.col("id").alias("_team_id"), F.col("code").alias("_team_code"))
    circ_codes = vocab.filter(F.col("vocab") == "circuit").select(
        F.col("id").alias("_circ_id"), F.col("code").alias("_circ_code"))
    out = (kept.join(teams, "driver_id", "left").join(circuits, "race_id", "left")
           .withColumn("_team_id", F.coalesce("_team", F.lit(0).cast("long")))
           .withColumn("_circ_id", F.coalesce("_circ", F.lit(0).cast("long")))
           .join(team_codes, "_team_id", "left").join(circ_codes, "_circ_id", "left"))
    return (out.withColumn("grid_feat", F.col("mean_grid").cast("double"))
            .withColumn("finish_feat", F.col("mean_finish").cast("double"))
            .withColumn("constructor_enc", F.coalesce("_team_code", F.lit(0)).cast("double"))
            .withColumn("circuit_enc", F.coalesce("_circ_code", F.lit(0)).cast("double"))
            .drop("_team", "_circ", "_team_id", "_circ_id", "_team_code", "_circ_code"))


def scoring_features(spark: SparkSession, tables_dir: str,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """Unscaled model features of each kept entrant of each request."""
    t = RaceTables(spark, tables_dir)
    training = write_training_table(spark, tables_dir, settings)
    vocab = T.label_vocabularies(training, T.drop_rare(training, "label_winner",
                                                       settings.min_rows_per_label))
    feats = entrant_features(_active(t, settings), t, vocab)
    return feats.select("request_id", "driver_id", "grid_feat", "finish_feat",
                        "constructor_enc", "circuit_enc")


def own_class_probability(scored: DataFrame, vocab: DataFrame, floor: float = 1e-6,
                          probs: str = "probs") -> DataFrame:
    """Probability that this driver wins: the driver's own class entry, else ``floor``.

    Not normalised over a race: a field's probabilities need not sum to 1.
    """
    winners = vocab.filter(F.col("vocab") == "winner").select(
        F.col("id").alias("driver_id"), F.col("code").alias("_code"))
    return (scored.join(winners, "driver_id", "left")
            .withColumn("prob", F.coalesce(
                F.try_element_at(F.col(probs), (F.col("_code") + 1).cast("int")),
                F.lit(float(floor))))
            .drop("_code"))


def class_probs(bundle: Bundle, model: str, rows: DataFrame, key: str = ENTRANT_KEY):
    """K-long class probabilities of ``rows`` (scaled features) from one model."""
    if model == "best":
        model = bundle.best
    k_cls = bundle.n_classes
    if model == "knn":
        cal = C.CalibratedModel(bundle.knn_members, bundle.knn_params,
                                knn_scores(bundle.knn_k, k_cls, key), k_cls,
                                knn_scores_all(bundle.knn_k, k_cls, key))
        return cal.predict(rows, key)
    if model == "rf":
        cal = C.CalibratedModel(bundle.rf_members, bundle.rf_params, forest_scores(key), k_cls)
        return cal.predict(rows, key)
    if model == "xgb":
        return B.predict_boosted(bundle.xgb, rows, key)
    raise ValueError(f"unknown model {model!r}")


def score_with_bundle(t: RaceTables, bundle: Bundle, settings: Settings = DEFAULTS) -> DataFrame:
    """Leaderboards of every request scored by ``bundle``.

    Without the vocabularies or the scaler no model can read the entrants, so chances are
    uniform and lap figures are the drivers' own estimates.
    """
    readable = bundle.vocab is not None and bundle.scaler is not None
    vocab = bundle.vocab if bundle.vocab is not None else t.spark.createDataFrame(
        [], "vocab string, id long, code long")
    kept = _active(t, settings)
    feats = entrant_features(kept, t, vocab)
    rows = (feats.withColumn(ENTRANT_KEY, F.concat_ws(":", "request_id", "driver_id"))
            .withColumnRenamed("grid_feat", "grid")
            .withColumnRenamed("finish_feat", "driver_mean_prev_finish"))
    scaled = T.standardize(rows, bundle.scaler) if bundle.scaler is not None else rows
    present = bundle.present_models() if readable else []
    choice = L.resolve_model_choice(t.race_requests, present)
    # every model reads the entrant rows: write them once instead of recomputing
    # resolution, history and features per model
    staged = f"{run_dir(t.spark, 'scoring')}/entrants"
    scaled.join(choice, "request_id").write.parquet(staged)
    scaled = t.spark.read.parquet(staged)
    if present:
        # "best" is one of the fitted models: score each underlying model once
        underlying = F.when(F.col("model_key") == "best", F.lit(bundle.best)).otherwise(
            F.col("model_key"))
        scaled = scaled.withColumn("_model", underlying)
        parts = None
        for m in sorted({bundle.best if k == "best" else k for k in present}):
            sub = scaled.filter(F.col("_model") == m)
            probs = class_probs(bundle, m, sub.select(ENTRANT_KEY, *T.FEATURES))
            part = sub.join(probs, ENTRANT_KEY)
            parts = part if parts is None else parts.unionByName(part)
        scored = own_class_probability(parts, vocab, settings.unknown_class_prob)
    else:
        scored = L.uniform_probability(scaled)
    if readable and bundle.lap_rf is not None and bundle.laps_rf is not None:
        lap = R.forest_predict(bundle.lap_rf, scaled, T.FEATURES, ENTRANT_KEY, "_lap")
        laps = R.forest_predict(bundle.laps_rf, scaled, T.FEATURES, ENTRANT_KEY, "_laps")
        scored = (scored.join(lap, ENTRANT_KEY).join(laps, ENTRANT_KEY)
                  .withColumn("pred_lap", clamp_lap_time("_lap", settings.min_pred_lap_sec))
                  .withColumn("pred_laps", clamp_lap_count("_laps", settings.min_pred_laps)))
    else:
        est = L.lap_estimates(t.results, t.lap_times, settings.fallback_lap_sec,
                              settings.fallback_laps)
        scored = scored.join(est, "driver_id", "left")
    ranked = L.rank_and_cut(scored, "request_id", "top_n", settings.top_n, by_prob=True)
    named = L.attach_names(ranked, t.results, t.drivers, t.constructors)
    return named.select("request_id", "rank", "race_id", "driver_id", "driver", "team",
                        "prob", "pred_lap", "pred_laps", "model")


def score_leaderboards_with_model(spark: SparkSession, tables_dir: str,
                                  settings: Settings = DEFAULTS,
                                  bundle_path: str | None = None) -> DataFrame:
    """Leaderboards scored by the saved bundle (trained here when none is given)."""
    path = bundle_path or train_models(spark, tables_dir, settings).bundle_path
    return score_with_bundle(RaceTables(spark, tables_dir), load_bundle(spark, path), settings)
