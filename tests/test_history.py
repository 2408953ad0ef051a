"""Prior-only history: same-day and later races never count."""

import datetime as dt

from pitlane.operators.history import history_for_targets


def _tables(spark, extra_race=None, extra_result=None):
    races = [(1, 2018, 1, 3, "A", "2018-03-01"), (2, 2018, 2, 3, "B", "2018-04-01"),
             (3, 2019, 1, 3, "C", "2019-03-01"), (4, 2019, 2, 3, "D", "TBC")]
    results = [(10, 1, 7, 1, "1", 5000, 2), (11, 2, 7, 1, " 3 ", None, 0),
               (11, 2, 7, 1, " 3 ", None, 0),  # a re-delivered copy
               (13, 3, 7, 1, "R", 6000, 5), (14, 4, 7, 1, "2", 7000, 1),
               (15, 2, 8, 1, "1", 100, 1)]
    if extra_race:
        races.append(extra_race)
    if extra_result:
        results.append(extra_result)
    r = spark.createDataFrame(races, "race_id long, year long, round long, circuit_id long, "
                                     "name string, date string")
    s = spark.createDataFrame(results, "result_id long, race_id long, driver_id long, "
                                       "constructor_id long, position string, "
                                       "milliseconds long, grid long")
    return r, s


def _history(spark, races, results):
    targets = spark.createDataFrame(
        [(7, dt.date(2019, 3, 1)), (7, dt.date(2018, 4, 1)), (8, dt.date(2018, 3, 1)),
         (7, None)], "driver_id long, target_date date")
    rows = [tuple(r) for r in history_for_targets(races, results, targets).collect()]
    return sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or dt.date.min))


def test_history_means_and_defaults(spark):
    races, results = _tables(spark)
    got = {(r[0], r[1]): r[2:] for r in _history(spark, races, results)}
    # before 2019-03-01: races 1 and 2 (pos 1 and 3; ms 5000; grid 2 and 0)
    assert got[(7, dt.date(2019, 3, 1))] == (2.0, 5.0, 1.0, 2, 2018)
    # before 2018-04-01: race 1 only
    assert got[(7, dt.date(2018, 4, 1))] == (1.0, 5.0, 2.0, 1, 2018)
    # no earlier race, and an undated target: newcomer defaults
    assert got[(8, dt.date(2018, 3, 1))] == (99.0, 95.0, 99.0, 0, None)
    assert got[(7, None)] == (99.0, 95.0, 99.0, 0, None)


def test_same_day_and_later_races_change_nothing(spark):
    races, results = _tables(spark)
    before = _history(spark, races, results)
    races2, results2 = _tables(spark, (5, 2019, 3, 3, "E", "2019-03-01"),
                               (16, 5, 7, 1, "9", 1, 9))
    assert _history(spark, races2, results2) == before
    races3, results3 = _tables(spark, (6, 2020, 1, 3, "F", "2020-01-01"),
                               (17, 6, 7, 1, "9", 1, 9))
    assert _history(spark, races3, results3) == before
