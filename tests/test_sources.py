"""CSV feed scans and the model bundle store."""

import os
import tempfile

import pytest
from pitlane.sources.csv_feed import coerce_numeric, scan_csv_nulls, scan_csv_raw, snake_case


def _csv(text):
    folder = tempfile.mkdtemp(prefix="pitlane-csv-")
    path = os.path.join(folder, "results.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


FEED = ('raceId, driverId ,name,position\n'
        '1,7,"Grand ""Big"" Prix",7\n'
        '2,\\N,,R\n'
        '3,9,NA,3.0\n')


def test_raw_scan_keeps_cells_and_trims_headers(spark):
    df = scan_csv_raw(spark, _csv(FEED))
    assert df.columns == ["raceId", "driverId", "name", "position"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [("1", "7", 'Grand "Big" Prix', "7"), ("2", "\\N", "", "R"),
                    ("3", "9", "NA", "3.0")]


def test_null_scan_and_numbers(spark):
    df = coerce_numeric(scan_csv_nulls(spark, _csv(FEED)), ["raceId", "driverId", "position",
                                                            "absent"])
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(1, 7, 'Grand "Big" Prix', 7.0), (2, None, None, None), (3, 9, None, 3.0)]
    assert dict(df.dtypes)["raceId"] == "bigint" and dict(df.dtypes)["position"] == "double"
    assert snake_case("constructorId") == "constructor_id"


def test_jobs_read_csv_feeds(spark, odd):
    """A folder of CSV feeds gives the same winners as the Parquet tables it came from."""
    from pitlane.plans import results as R
    folder = tempfile.mkdtemp(prefix="pitlane-csvfeed-")
    src = spark.read.parquet(os.path.join(odd, "results.parquet"))
    camel = src.select(*[src[c].alias("".join([c.split("_")[0]] + [w.title() for w in
                                                                  c.split("_")[1:]]))
                         for c in src.columns])
    (camel.na.fill("\\N").coalesce(1).write.option("header", True).option("escape", '"')
     .option("nullValue", "\\N").csv(os.path.join(folder, "results.csv")))
    got = sorted(tuple(r) for r in R.race_winners(spark, folder).collect())
    want = sorted(tuple(r) for r in R.race_winners(spark, odd).collect())
    assert got == want


def test_optional_tables_and_null_markers_in_names(spark, tmp_path):
    from pitlane.functions.names import driver_display_name
    from pitlane.sources.tables import RaceTables
    # a made-up driver without a forename
    (tmp_path / "drivers.csv").write_text("driverId,driverRef,forename,surname\n4,lee,\\N,Lee\n")
    t = RaceTables(spark, str(tmp_path))
    assert [r[0] for r in t.drivers.select(driver_display_name()).collect()] == ["Lee"]
    assert t.lap_times.count() == 0 and t.constructors.count() == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        t.results.count()


def test_audit_finds_columns_by_header(spark, tmp_path):
    from pitlane.plans import audit
    (tmp_path / "results.csv").write_text(
        "resultId,raceid,driverid,constructorid,pos\n5,1,7,3,1\n6,1,8,3,R\n7,1,9,3,2\n")
    counts = {r.status: r.rows for r in audit.row_validity_summary(spark, str(tmp_path)).collect()}
    assert counts == {"ok": 3, "no_driver": 0, "no_constructor": 0, "no_race": 0}
    [odd] = audit.non_numeric_positions(spark, str(tmp_path)).collect()
    assert (odd.value, odd.rows, odd.first_result_id) == ("R", 1, 6)


def test_invalid_examples_count_the_rows_before_them(spark):
    from pitlane.operators.audit import invalid_row_examples
    rows = [(3, None, 1, 1), (1, 5, 1, 1), (3, None, 1, 1), (9, 5, None, 1), (4, 5, 1, 1)]
    raw = spark.createDataFrame(rows, "result_id long, driver_id long, constructor_id long, race_id long")
    found = sorted((r["index"], r.reason) for r in invalid_row_examples(raw).collect())
    assert found == [(1, "no_driver"), (2, "no_driver"), (4, "no_constructor")]
    assert invalid_row_examples(raw.limit(0)).count() == 0
