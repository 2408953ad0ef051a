"""Cross-table checks on hand-worked rows."""

from types import SimpleNamespace

import pytest

from pitlane.operators.consistency import checked_keys
from pitlane.plans import consistency


@pytest.fixture(scope="module")
def tables(spark):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    return SimpleNamespace(
        races=table("race_id long, year long, date string", (1, 2020, "2020-05-01"),
                    (2, 2020, "2021-05-01"), (3, None, "2020-07-01"), (4, 2020, "TBC")),
        results=table("result_id long, race_id long, driver_id long, constructor_id long, laps long",
                      (1, 1, 10, 5, 2), (1, 1, 10, 5, 2), (2, 1, 11, 6, 3), (3, 2, None, None, 1),
                      (4, 9, 12, 5, None), (5, None, 10, 5, 2)),
        lap_times=table("race_id long, driver_id long, lap int, milliseconds long", (1, 10, 1, 90),
                        (1, 10, 1, 90), (1, 10, 2, 91), (1, 11, 1, 92), (2, 10, 1, 93), (9, 12, 1, 94)),
        drivers=table("driver_id long", (10,), (11,)),
        constructors=table("constructor_id long", (5,)))


def test_failing_keys(tables):
    rows = checked_keys(**vars(tables)).collect()
    failing = {(r.check, r.race_id, r.driver_id, r.constructor_id): r.failed for r in rows if r.failed}
    assert failing == {
        ("unknown_race", 9, None, None): 1, ("unknown_driver", None, 12, None): 1,
        ("unknown_team", None, None, 6): 1, ("race_without_results", 3, None, None): 1,
        ("race_without_results", 4, None, None): 1, ("lap_without_result", 2, 10, None): 1,
        ("lap_count_differs", 1, 11, None): 1, ("season_differs", 2, None, None): 1}
    checked = {}
    for r in rows:
        checked[r.check] = checked.get(r.check, 0) + r.checked
    assert checked == {"unknown_race": 4, "unknown_driver": 4, "unknown_team": 4,
                       "race_without_results": 4, "lap_without_result": 5, "lap_count_differs": 2,
                       "season_differs": 2}


def test_report_holds_what_failed(spark, odd, tmp_path):
    report = str(tmp_path / "report")
    counts = {r.check: r.failed for r in consistency.cross_table_checks(spark, odd, report).collect()}
    failed = {r[0]: r[1] for r in spark.read.parquet(report).groupBy("check").sum("items").collect()}
    assert failed == {c: n for c, n in counts.items() if n}
