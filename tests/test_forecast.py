"""Win forecast: the choice model against a direct fit, and the laws of the holdout."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.operators.win_choice import choice_chances, fit_choice
from pitlane.plans import forecast


def test_weights_maximise_the_likelihood(spark):
    rng = np.random.default_rng(2)
    rows, x, wins = [], rng.normal(size=(300, 5, 2)), []
    for race, field in enumerate(x):
        p = np.exp(field @ [1.5, -0.5])
        wins.append(rng.choice(5, p=p / p.sum()))
        rows += [(race, i == wins[-1], *map(float, f)) for i, f in enumerate(field)]
    fields = spark.createDataFrame(rows, "race_id long, won boolean, a double, b double")
    model = {r.feature: r for r in fit_choice(fields, ["a", "b"], ridge=1e-9).collect()}
    w = np.array([model[f].weight / model[f].deviation for f in "ab"])
    e = np.exp(x @ w)
    chance = e / e.sum(axis=1, keepdims=True)
    gradient = x[np.arange(300), wins].sum(axis=0) - (chance[..., None] * x).sum(axis=(0, 1))
    assert np.abs(gradient).max() < 1e-4
    assert w == pytest.approx([1.5, -0.5], abs=0.35)


def test_chances_of_a_race_add_up(spark):
    model = spark.createDataFrame([("a", 0.0, 1.0, 900.0)],
                                  "feature string, mean double, deviation double, weight double")
    fields = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, -5.0), (2, 0.0)], "race_id long, a double")
    found = sorted((r.race_id, r.a, r.prob) for r in choice_chances(fields, model).collect())
    assert found == [(1, -5.0, 0.0), (1, 5.0, 0.5), (1, 5.0, 0.5), (2, 0.0, 1.0)]


def test_holdout_keeps_its_laws(spark, sf01, tmp_path):
    found = forecast.forecast_winners_holdout(spark, sf01, str(tmp_path / "model")).toPandas()
    totals = found.groupby("race_id").agg(prob=("prob", "sum"), won=("won", "sum"), n=("won", "size"))
    assert (totals.prob - 1).abs().max() < 1e-9 and (totals.won == 1).all()
    assert not found.duplicated(["race_id", "driver_id"]).any() and found.prob.between(0, 1).all()
    ours = np.log(found[found.won].prob).mean()
    assert ours > -np.log(totals.n).mean() + 0.1
    # Turning the latest race's result around changes none of its chances.
    results = spark.read.parquet(f"{sf01}/results.parquet")
    races = spark.read.parquet(f"{sf01}/races.parquet")
    last = races.filter(F.col("race_id").isin(found.race_id.unique().tolist())).orderBy(
        F.desc(F.trim("date"))).first().race_id
    turned = results.withColumn("position", F.when(
        F.col("race_id") == last, (F.lit(41) - F.col("position_order")).cast("string")).otherwise(F.col("position")))
    turned = turned.withColumn("position", F.when((F.col("race_id") == last) & (
        F.col("position_order") == F.lit(2)), "1").otherwise(F.col("position")))
    turned.write.parquet(str(tmp_path / "t" / "results.parquet"))
    races.write.parquet(str(tmp_path / "t" / "races.parquet"))
    again = forecast.forecast_winners_holdout(spark, str(tmp_path / "t")).toPandas()
    both = found[found.race_id == last].merge(again, on=["race_id", "driver_id"])
    assert len(both) > 1 and all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(both.prob_x, both.prob_y))
    assert both.won_x.tolist() != both.won_y.tolist()


def test_holdout_without_training_races(spark, tmp_path):
    spark.createDataFrame([(1, 2020, "2020-01-01")], "race_id long, year long, date string").write.parquet(
        str(tmp_path / "races.parquet"))
    spark.createDataFrame([(1, 1, 1, 1, 1, "1", 5), (2, 1, 2, 1, 2, "2", 5)],
                          "result_id long, race_id long, driver_id long, constructor_id long, grid long, "
                          "position string, milliseconds long").write.parquet(str(tmp_path / "results.parquet"))
    with pytest.raises(ValueError, match="train"):
        forecast.forecast_winners_holdout(spark, str(tmp_path))
