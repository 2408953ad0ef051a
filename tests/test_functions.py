"""Text parsing and display-name functions on hand-made edge cases."""

from pyspark.sql import functions as F

from pitlane.functions.format import clamp_lap_count, clamp_lap_time
from pitlane.functions.names import driver_display_name, team_display_name
from pitlane.functions.text import (decimal_number, first_int, grouped_int, is_whole_int_text,
                                    iso_date, null_if_marker)

CASES = [
    # text, decimal, first int, grouped int, whole int
    (" 7 ", 7.0, 7, 7, True),
    ("-3", -3.0, -3, -3, True),
    ("3.9", 3.9, 3, 3, False),
    ("1e3", None, 1, 1, False),
    ("1,234", None, 1, 1234, False),
    ("P12", None, 12, 12, False),
    ("\\N", None, None, None, False),
    ("R", None, None, None, False),
    ("nan", None, None, None, False),
    ("", None, None, None, False),
    (None, None, None, None, False),
    ("7.0", 7.0, 7, 7, False),
    ("+3", 3.0, 3, 3, False),
    ("99999999999999999999", 1e20, None, None, True),
]


def test_number_extraction(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select(decimal_number("t"), first_int("t"), grouped_int("t"),
                    is_whole_int_text("t")).collect()
    for case, row in zip(CASES, got):
        assert tuple(row) == case[1:], case[0]


def test_iso_dates(spark):
    rows = [("2019-05-01", "2019-05-01"), (" 2019-05-01 ", "2019-05-01"), ("2019-02-30", None),
            ("TBC", None), ("", None), (None, None), ("2019-5-1", None), ("01/05/2019", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "d string")
    got = [r[0] for r in df.select(iso_date("d").cast("string")).collect()]
    assert got == [r[1] for r in rows]


def test_null_markers_are_whole_and_case_sensitive(spark):
    rows = ["\\N", "", "NA", "null", "None", " \\N", "R", "none", "nan", "1.#QNAN"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(null_if_marker("t")).collect()]
    assert got == [None, None, None, None, None, " \\N", "R", "none", None, None]


def test_display_names(spark):
    # made-up names for the test
    drivers = spark.createDataFrame([
        (1, "Ann", "Lee", "lee"), (2, None, "  ", "ref2"), (3, None, None, None),
        (4, " Bo ", "  Kim", "kim"), (5, "", "", "")],
        "driver_id long, forename string, surname string, driver_ref string")
    got = dict(drivers.select("driver_id", driver_display_name()).collect())
    assert got == {1: "Ann Lee", 2: "ref2", 3: "Driver 3", 4: "Bo    Kim", 5: "Driver 5"}
    teams = spark.createDataFrame([(1, "  ", "x"), (2, "", "ref"), (3, None, None)],
                                  "constructor_id long, name string, constructor_ref string")
    got = dict(teams.select("constructor_id", team_display_name()).collect())
    assert got == {1: "  ", 2: "ref", 3: "Team 3"}


def test_clamps(spark):
    df = spark.createDataFrame([(5.0, 0.4), (30.5, 2.5), (21.0, 3.5), (-1.0, -7.0)],
                               "a double, b double")
    got = [tuple(r) for r in df.select(clamp_lap_time("a"), clamp_lap_count("b")).collect()]
    assert got == [(20.0, 1), (30.5, 2), (21.0, 4), (20.0, 1)]
