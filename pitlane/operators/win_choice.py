"""A choice model of race winners: one softmax over each race's field.

The chance of driver i is exp(x_i . w) divided by the sum over the field, so chances of a race
always add up to one and a strong field lowers everyone's.  The log likelihood is concave.
Newton's method fits it, with one Spark aggregation per step: every race adds the mean and
covariance of its features, and only their sums reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _utility(features: list[str], weights: np.ndarray) -> Column:
    return reduce(lambda a, b: a + b, [F.col(f) * float(w) for f, w in zip(features, weights)])


def _step_sums(fields: DataFrame, features: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log likelihood, summed over races."""
    pairs = [(i, j) for i in range(len(features)) for j in range(i + 1)]
    field = Window.partitionBy("race_id")                     # one race's drivers
    utility = _utility(features, weights)
    chance = fields.withColumn("e", utility).withColumn("e", F.exp(F.col("e") - F.max("e").over(field)))
    means = chance.groupBy("race_id").agg(
        F.sum("e").alias("total"), *[F.sum(F.when(F.col("won"), F.col(f))).alias(f"w_{f}") for f in features],
        *[F.sum(F.col("e") * F.col(f)).alias(f"m_{f}") for f in features],
        *[F.sum(F.col("e") * F.col(features[i]) * F.col(features[j])).alias(f"c_{i}_{j}") for i, j in pairs])

    def mean(i: int) -> Column:
        return F.col(f"m_{features[i]}") / F.col("total")

    sums = means.agg(*[F.sum(F.col(f"w_{f}") - mean(i)) for i, f in enumerate(features)],
                     *[F.sum(F.col(f"c_{i}_{j}") / F.col("total") - mean(i) * mean(j)) for i, j in pairs]).first()
    curvature = np.zeros((len(features), len(features)))
    for (i, j), value in zip(pairs, sums[len(features):]):
        curvature[i, j] = curvature[j, i] = value
    return np.array(sums[:len(features)]), curvature


def fit_choice(fields: DataFrame, features: list[str], ridge: float = 1.0, steps: int = 25,
               tolerance: float = 1e-6) -> DataFrame:
    """Fit the model on (race_id, won, features), with one winner per race.

    Returns one row per feature: its mean and deviation, and the weight of the scaled feature.
    ``ridge`` keeps weights finite where a feature tells every winner.
    """
    scales = fields.agg(*[g(f) for f in features for g in (F.avg, F.stddev_pop)]).first()
    scales = [(scales[2 * i], scales[2 * i + 1] or 1.0) for i in range(len(features))]
    fields = fields.select("race_id", "won", *[
        ((F.col(f) - m) / s).alias(f) for f, (m, s) in zip(features, scales)]).persist()
    weights = np.zeros(len(features))
    try:
        for _ in range(steps):
            gradient, curvature = _step_sums(fields, features, weights)
            move = np.linalg.solve(curvature + ridge * np.eye(len(features)), gradient - ridge * weights)
            weights = weights + move / max(1.0, float(np.abs(move).max()) / 2)      # at most 2 a step
            if np.abs(move).max() < tolerance:
                break
    finally:
        fields.unpersist()
    return fields.sparkSession.createDataFrame(
        [(f, float(m), float(s), float(w)) for f, (m, s), w in zip(features, scales, weights)],
        "feature string, mean double, deviation double, weight double")


def choice_chances(fields: DataFrame, model: DataFrame) -> DataFrame:
    """``fields`` with ``prob``, each driver's chance among the drivers of the race."""
    rows = model.collect()                                    # one row per feature
    utility = reduce(lambda a, b: a + b, [
        (F.col(r.feature) - r["mean"]) / r.deviation * r.weight for r in rows])
    field = Window.partitionBy("race_id")
    scored = fields.withColumn("prob", utility).withColumn(
        "prob", F.exp(F.col("prob") - F.max("prob").over(field)))
    return scored.withColumn("prob", F.col("prob") / F.sum("prob").over(field))
