"""Feeds as they arrive: line breaks in cells, other headers, and files that land one by one."""

import shutil

import pytest

from pitlane.operators.audit import feed_summary
from pitlane.plans.loading import loaded_entries
from pitlane.sources.tables import RaceTables
from pitlane.streaming.results_feed import take_in_results

HEADER = "resultId,raceId,driverId,constructorId,grid,position,points,laps,milliseconds,loadedAt\n"


def test_line_breaks_fractions_and_other_headers(spark, tmp_path):
    # made-up drivers with awkward names
    (tmp_path / "drivers.csv").write_text(
        ' driverId , givenName , familyName \n12.0,"Ana\nMaria","de ""la"" Cruz, jr"\n7,\\N,Lee\n')
    (tmp_path / "races.csv").write_text("raceId,year,circuitId,date\n1.0,2020,3,2020-05-01\n")
    (tmp_path / "results.csv").write_text(
        HEADER + '5,1,12.0,4.00,1, 3 ,15,50,,2020-05-01 10:00:00.123456\n'
        '6,1,7,\\N,2,R,0,12.5,,x\n7,9,99,4,2,,0,1,,\n')
    tables = RaceTables(spark, str(tmp_path))
    rows = {r.result_id: r for r in loaded_entries(tables).collect()}
    assert (rows[5].driver_id, rows[5].driver, rows[5].team) == (12, 'Ana\nMaria de "la" Cruz, jr', "Team 4")
    assert (rows[5].position, rows[5].race_year, str(rows[5].race_date)) == (3.0, 2020, "2020-05-01")
    assert (rows[6].driver, rows[6].team, rows[6].position) == ("Lee", "Unknown", None)
    assert (rows[7].driver, rows[7].race_year) == ("Driver 99", None)
    loaded = {r.result_id: r for r in tables.results.collect()}
    assert loaded[5].loaded_at.microsecond == 123456 and loaded[6].loaded_at is None
    assert loaded[6].laps is None and tables.drivers.count() == 2


def test_audit_reads_the_mapped_column(spark):
    raw = spark.createDataFrame([("1", "D4", "2", "R", "1"), ("x", "", "2", "3", "R")],
                                "raceid string, driverId string, constructorId string, "
                                "positionText string, position string")
    [row] = feed_summary(raw).collect()
    assert (row.position_column, row.grid_column) == ("positionText", None)
    assert (row.total_rows, row.ok, row.no_driver, row.non_numeric_positions) == (2, 1, 1, 1)
    assert feed_summary(raw.drop("position", "positionText")).first().non_numeric_positions is None


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_results_land_in_any_order_with_restarts(spark, tmp_path, order):
    files = ["1,1,4,2,1,1,9,50,1,2020-01-01 00:00:00\n2,1,,2,1,2,9,50,1,2020-01-01 00:00:00\n",
             "2,1,5,2,1,2,9,50,1,2020-01-02 00:00:00\n3,1,4,\\N,1,R,9,50,1,2020-01-01 00:00:00\n",
             "3,1,4,\\N,1,R,9,50,1,2020-01-01 00:00:00\n4,,4,2,1, 7 ,9,50,1,2020-01-01 00:00:00\n"]
    feed = tmp_path / "feed" / "results.csv"
    feed.mkdir(parents=True)
    for i in order:                                     # every file is taken in by a new stream
        (tmp_path / "file").write_text(HEADER + files[i])
        shutil.copy(tmp_path / "file", feed / f"{i}.csv")
        found = take_in_results(spark, str(tmp_path / "feed"), str(tmp_path / "work"))
    assert {r.result_id: (r.driver_id, r.position, r.reason) for r in found.collect()} == {
        1: (4, 1.0, None), 2: (5, 2.0, None), 3: (4, None, "no_constructor"), 4: (4, 7.0, "no_race")}
