"""Hand-worked backtests; all rows are made up for the test."""

import pytest

from pitlane.operators.audit import lap_outliers
from pitlane.operators.history import team_record
from pitlane.plans import backtest

RACES = [(1, 2017, "2017-05-01"), (2, 2018, "2018-05-01"), (3, 2019, "2019-05-01"),
         (4, 2019, "2019-05-01"), (5, 2020, "2020-05-01"), (6, 2020, None)]
# race, driver, position; driver 1 shares two entries of race 2
RESULTS = [(1, 1, "2"), (1, 2, "1"), (1, 3, "3"), (2, 1, "1"), (2, 1, "4"), (2, 2, "R"),
           (3, 1, "1"), (3, 2, "2"), (4, 1, "5"), (4, 2, "1"),
           (5, 1, "2"), (5, 2, "3"), (5, 3, "1"), (6, 1, "2"), (6, 2, "1")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("backtest"))
    spark.createDataFrame(RACES, "race_id long, year long, date string").write.parquet(
        f"{folder}/races.parquet")
    spark.createDataFrame(
        [(i, r, d, None, 1, p, 1000, 50) for i, (r, d, p) in enumerate(RESULTS)],
        "result_id long, race_id long, driver_id long, constructor_id long, grid long, "
        "position string, milliseconds long, laps long").write.parquet(f"{folder}/results.parquet")
    return folder


def test_form_leaves_out_the_same_day(spark, tables):
    got = {(r["race_id"], r["driver_id"]): tuple(r)[2:]
           for r in backtest.driver_form_rolling(spark, tables).collect()}
    assert got[(1, 1)] == (99.0, 0, 0)
    assert got[(3, 1)] == got[(4, 1)] == (pytest.approx(7 / 3), 2, 3)  # 2, 1 and 4
    assert got[(3, 2)] == got[(4, 2)] == (1.0, 2, 1)                   # the retirement has no place
    assert got[(5, 1)] == (pytest.approx(13 / 5), 4, 5)
    assert not any(race == 6 for race, _ in got)                       # no date


def test_winner_ranks_use_earlier_days_only(spark, tables):
    got = {r["race_id"]: tuple(r)[1:] for r in
           backtest.leaderboard_backtest(spark, tables).collect()}
    # winner, entrants, kept, board rank, on the board, rank by past finishes
    assert got[1] == (2, 3, 3, 2, True, 2)           # newcomers: all 99, by driver id
    assert got[2] == (1, 2, 2, 1, True, 2)           # nobody raced since 2018: all are kept
    assert got[4] == (2, 2, 2, 2, True, 1)           # race 3 of the same day does not count
    assert got[5] == (3, 3, 2, None, False, 3)       # driver 3 last raced in 2017
    assert got[6] == (2, 2, 2, 2, True, 2)           # no date: everyone has 99


def test_team_record_counts_a_race_won_once(spark):
    races = spark.createDataFrame(RACES, "race_id long, year long, date string")
    rows = [(1, 1, 7, "1"), (2, 1, 7, "1"), (3, 2, 7, "3"), (4, 3, 7, "1"), (5, 4, 7, "R")]
    results = spark.createDataFrame(
        rows, "result_id long, race_id long, constructor_id long, position string")
    got = {r["race_id"]: tuple(r)[2:] for r in team_record(races, results).collect()}
    assert got == {1: (99.0, 0, 0), 2: (1.0, 2, 1), 3: (pytest.approx(5 / 3), 3, 1),
                   4: (pytest.approx(5 / 3), 3, 1)}


def test_lap_outliers_count_each_lap_once(spark):
    laps = [90000, 91000, 92000, 93000, 94000, 120000, 500, 3600000]
    df = spark.createDataFrame([(1, 2, i, ms) for i, ms in enumerate(laps)] + [(1, 3, 1, 90000)],
                               "race_id long, driver_id long, lap int, milliseconds long")
    got = {r["driver_id"]: tuple(r)[2:] for r in lap_outliers(df).collect()}
    assert got == {2: (8, 92500.0, 1, 1, 1), 3: (1, 90000.0, 0, 0, 0)}
