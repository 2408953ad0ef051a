"""Golden expectations on a 16-row hand-traced fixture (all rows made up for the test)."""

import math

import pytest
from pyspark.sql import functions as F

from pitlane.operators import audit as A
from pitlane.operators import leaderboard as L
from pitlane.operators import training as T
from pitlane.operators.resolve import resolve_requests
from pitlane.plans import scoring
from pitlane.sources.tables import RaceTables

RACES = [(1, 2014, 1, 10, "Alpha Grand Prix", "2014-05-01"),
         (2, 2017, 1, 2, "Beta Grand Prix", "2017-05-01"),
         (3, 2019, 1, 10, "Alpha Grand Prix", "2019-05-01"),
         (4, 2018, 1, 2, "Beta Grand Prix", "2018-05-01"),
         (5, 2019, 2, 7, "Solo Trophy", "2019-08-01"),
         (6, 2020, 1, 10, "Alpha Grand Prix", "2020-05-01"),
         (7, 2021, 1, 3, "Gamma Grand Prix", "2021-05-01")]
# race, driver, team, grid, position, milliseconds, laps
RESULTS = [(1, 1, 2, 1, "1", 5000000, 50), (1, 2, 10, 2, "2", 5010000, 50),
           (2, 1, 2, 2, "2", 5210000, 52), (2, 2, 10, 1, "1", 5200000, 52),
           (2, 4, 2, 3, "\\N", None, 10), (3, 1, 2, 1, "1", 5100000, 50),
           (3, 2, 10, None, "2", 5110000, 50), (4, 1, 10, 3, "\\N", None, 5),
           (4, 2, 10, 4, "\\N", None, 7), (5, 1, 10, 1, "1", 4000000, 40),
           (6, 1, None, 2, "2", 5020000, 50), (6, 2, 10, 1, "1", 5000000, 50),
           (6, 3, 2, 3, "3", 5030000, 50), (6, 4, 2, 4, "\\N", None, None),
           (6, None, 2, 5, "R", None, 0), (None, 9, 2, 6, "4", None, 50)]
LAPS = [(1, 1, 90000), (6, 1, 92000), (6, 2, 93000), (6, 2, None), (6, 4, None)]


class FixtureTables(RaceTables):
    def __init__(self, spark, requests):
        super().__init__(spark, "")
        self.races = spark.createDataFrame(
            RACES, "race_id long, year long, round long, circuit_id long, name string, "
                   "date string")
        self.results = spark.createDataFrame(
            [(i + 1, *r) for i, r in enumerate(RESULTS)],
            "result_id long, race_id long, driver_id long, constructor_id long, grid long, "
            "position string, milliseconds long, laps long")
        self.lap_times = spark.createDataFrame(LAPS, "race_id long, driver_id long, "
                                                     "milliseconds long")
        self.drivers = spark.createDataFrame([], "driver_id long, forename string, "
                                                 "surname string, driver_ref string")
        self.constructors = spark.createDataFrame([], "constructor_id long, name string, "
                                                      "constructor_ref string")
        self.race_requests = spark.createDataFrame(
            requests, "request_id long, query string, model_choice string, top_n long, "
                      "active_year_min long")


@pytest.fixture(scope="module")
def fx(spark):
    return FixtureTables(spark, [(1, "ALPHA grand prix", None, None, None),
                                 (2, "Beta", None, None, None), (3, "Solo Cup", None, None, None),
                                 (4, "Unknown Grand Prix", None, None, None),
                                 (5, "zzz", None, None, None), (6, "", None, None, None),
                                 (7, "(", None, None, None), (8, None, None, None, None)])


def test_training_table(fx):
    got = sorted(tuple(r) for r in T.training_table(fx.races, fx.results, fx.lap_times)
                 .select("race_id", "driver_id", "constructor_id", "grid",
                         "driver_mean_prev_finish", "circuit_id", "label_winner",
                         "avg_lap_ms", "laps").collect())
    want = [(2, 1, 2, 2, 5 / 3, 2, 2, 91000.0, 52), (2, 2, 10, 1, 4 / 3, 2, 2, 93000.0, 52),
            (2, 4, 2, 3, None, 2, 2, None, 10), (3, 1, 2, 1, 5 / 3, 10, 1, 91000.0, 50),
            (3, 2, 10, 99, 4 / 3, 10, 1, 93000.0, 50), (6, 1, 2, 2, 5 / 3, 10, 2, 91000.0, 50),
            (6, 2, 10, 1, 4 / 3, 10, 2, 93000.0, 50), (6, 4, 2, 4, None, 10, 2, None, None)]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert (a is None and b is None) or math.isclose(a, b)


def test_vocabularies_scaler_and_regression_rows(fx):
    table = T.training_table(fx.races, fx.results, fx.lap_times)
    vocab = {(r["vocab"], r["id"]): r["code"] for r in
             T.label_vocabularies(table, T.drop_rare(table, "label_winner", 2)).collect()}
    assert vocab[("team", 10)] == 0 and vocab[("team", 2)] == 1
    assert vocab[("circuit", 10)] == 0 and vocab[("circuit", 2)] == 1
    enc = T.encode_features(table, spark_vocab(fx, vocab))
    stats = {r["feature"]: r for r in T.scaler_stats(enc).collect()}
    assert math.isclose(stats["grid"]["mean"], 14.125)
    assert math.isclose(stats["grid"]["std"], 32.095317, rel_tol=1e-7)
    rows = table.filter(F.col("avg_lap_ms").isNotNull() & F.col("laps").isNotNull())
    assert rows.count() == 6


def spark_vocab(fx, vocab):
    return fx.spark.createDataFrame([(v, i, c) for (v, i), c in vocab.items()],
                                    "vocab string, id long, code long")


def test_race_lookup(fx):
    got = {r["request_id"]: (r["race_id"], r["match_tier"])
           for r in resolve_requests(fx.race_requests, fx.races).collect()}
    assert got == {1: (6, "exact"), 2: (4, "substring"), 3: (5, "token"), 4: (7, "token"),
                   5: (7, "latest"), 6: (7, "latest"), 7: (7, "latest"), 8: (7, "latest")}


def test_history_and_board_before_race_6(spark):
    t = FixtureTables(spark, [(1, "alpha grand prix", None, None, None)])
    hist = {r["driver_id"]: r for r in scoring._request_history(t, scoring.DEFAULTS).collect()}
    assert math.isclose(hist[1]["mean_finish"], 1.25)
    assert math.isclose(hist[1]["mean_lap_sec"], 4827.5)
    assert math.isclose(hist[1]["mean_grid"], 1.6)
    assert (hist[1]["appearances"], hist[1]["last_year"]) == (4, 2019)
    assert math.isclose(hist[2]["mean_finish"], 5 / 3) and hist[2]["last_year"] == 2018
    assert (hist[3]["mean_finish"], hist[3]["appearances"], hist[3]["last_year"]) == (99.0, 0, None)
    assert (hist[4]["mean_grid"], hist[4]["last_year"]) == (3.0, 2017)
    board = [tuple(r) for r in scoring._uniform_board(t, scoring.DEFAULTS).select(
        "rank", "driver", "team", "prob", "pred_lap", "pred_laps").orderBy("rank").collect()]
    assert [b[:3] for b in board] == [(1, "Driver 1", "Team 10"), (2, "Driver 2", "Team 10"),
                                      (3, "Driver 3", "Team 2")]
    assert all(math.isclose(b[3], 1 / 3) for b in board)
    assert [(b[4], b[5]) for b in board] == [(91.0, 50), (93.0, 50), (95.0, 50)]


def test_borrowed_field_for_a_race_without_results(spark):
    t = FixtureTables(spark, [(1, "Gamma Grand Prix", None, None, 0)])
    ent = L.race_entrants(resolve_requests(t.race_requests, t.races), t.results)
    rows = sorted((r["race_id"], r["driver_id"], r["borrowed"]) for r in ent.collect())
    assert rows == [(7, 1, True), (7, 2, True), (7, 3, True), (7, 4, True)]


def test_audit_counts(fx):
    counts = dict(A.row_validity_summary(fx.results).collect())
    # row 11 has no team, so it is the one no_constructor row
    assert counts == {"ok": 13, "no_driver": 1, "no_constructor": 1, "no_race": 1}
    ex = [(r["index"], r["reason"]) for r in
          A.invalid_row_examples(fx.results).orderBy("index").collect()]
    assert ex == [(10, "no_constructor"), (14, "no_driver"), (15, "no_race")]
    non = {r["value"]: r["rows"] for r in A.non_numeric_values(fx.results).collect()}
    assert non == {"\\N": 4, "R": 1}
