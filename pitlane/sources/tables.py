"""Readers for the race tables: one Parquet dataset, or one headed CSV feed, per table.

A folder may hold ``<name>.parquet`` or, for feeds that arrive as text,
``<name>.csv`` with camelCase headers (``raceId``) and ``\\N`` for missing
values.  CSV tables are read as text, renamed to snake_case and their numbers
and times parsed once; ``12.0`` is a whole number.  Null markers in text become
null, except in ``results``, whose columns such as ``position`` stay as sent for
the audit.  Lap times, driver names and team names are optional: an absent table
is empty.  Drivers' names are found under the usual other headers as well.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.text import null_if_marker, strip_ws
from pitlane.sources.csv_feed import CSV_FORMAT, scan_csv_raw, to_snake_case, trim_headers

TABLE_NAMES = ("races", "results", "lap_times", "drivers", "constructors", "race_requests")

# Columns other than text of each table as typed after a CSV scan.
CSV_TYPES = {
    "races": {"race_id": "long", "year": "long", "round": "long", "circuit_id": "long"},
    "results": {"result_id": "long", "race_id": "long", "driver_id": "long",
                "constructor_id": "long", "grid": "long", "position_order": "long",
                "points": "double", "laps": "long", "milliseconds": "long",
                "loaded_at": "timestamp"},
    "lap_times": {"race_id": "long", "driver_id": "long", "lap": "int", "position": "int",
                  "milliseconds": "long", "recorded_at": "timestamp"},
    "drivers": {"driver_id": "long"},
    "constructors": {"constructor_id": "long"},
    "race_requests": {"request_id": "long", "top_n": "long", "active_year_min": "long",
                      "requested_at": "timestamp"},
}
# Tables that jobs can do without, and the columns that they read from them.
OPTIONAL = {
    "lap_times": "race_id long, driver_id long, lap int, position int, milliseconds long",
    "drivers": "driver_id long, driver_ref string, forename string, surname string",
    "constructors": "constructor_id long, constructor_ref string, name string",
}
# Headers under which feeds send drivers' names; the first one present is used.
DRIVER_NAMES = {"forename": ("forename", "given_name", "name", "first_name"),
                "surname": ("surname", "family_name", "last_name"), "driver_ref": ("driver_ref",)}
_INTEGRAL = r"^([+-]?[0-9]+)(\.0*)?$"
_NUMERIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV feed as a typed table: snake_case names, numbers parsed, markers as null."""
    return typed_feed(scan_csv_raw(spark, path), name)


def typed_feed(text: DataFrame, name: str) -> DataFrame:
    """The rows of a CSV feed, read as text, with the names and types of table ``name``."""
    raw = to_snake_case(text)
    cols = []
    for c in raw.columns:
        kind = CSV_TYPES.get(name, {}).get(c)
        v = strip_ws(F.col(c))
        if kind in ("long", "int"):
            cols.append(F.regexp_extract(v, _INTEGRAL, 1).try_cast(kind).alias(c))
        elif kind == "double":
            cols.append(F.when(v.rlike(_NUMERIC), v.try_cast("double")).alias(c))
        elif kind == "timestamp":
            cols.append(v.try_cast(kind).alias(c))
        elif name == "results":
            cols.append(F.col(c))
        else:
            cols.append(null_if_marker(c).alias(c))
    return raw.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def with_driver_names(drivers: DataFrame) -> DataFrame:
    """``drivers`` with ``forename``, ``surname`` and ``driver_ref``, whatever their headers."""
    for name, headers in DRIVER_NAMES.items():
        if name not in drivers.columns:
            found = next((h for h in headers if h in drivers.columns), None)
            drivers = drivers.withColumn(name, F.col(found) if found
                                         else F.lit(None).cast("string"))
    return drivers


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<name>.parquet`` of the folder, else its ``<name>.csv`` feed, else empty if optional."""
    parquet = table_path(tables_dir, name)
    csv = f"{tables_dir.rstrip('/')}/{name}.csv"
    if not path_exists(spark, parquet):
        if path_exists(spark, csv):
            return read_csv_table(spark, csv, name)
        if name in OPTIONAL:
            return spark.createDataFrame([], OPTIONAL[name])
    return spark.read.parquet(parquet)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """The table as a stream: its Parquet files, else its CSV feed."""
    # File streams take a folder or a pattern; this pattern fits only the table's own name.
    exact = f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}]"
    files = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    parquet, csv = table_path(tables_dir, name), f"{tables_dir.rstrip('/')}/{name}.csv"
    if path_exists(spark, parquet) or not path_exists(spark, csv):
        return files.schema(spark.read.parquet(parquet).schema).parquet(f"{exact}.parquet")
    header = spark.read.options(**CSV_FORMAT).csv(csv).schema
    text = files.schema(header).options(**CSV_FORMAT).csv(f"{exact}.csv")
    return typed_feed(trim_headers(text).na.fill(""), name)


class RaceTables:
    """Lazily read race tables of one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def races(self) -> DataFrame:
        return self._read("races")

    @cached_property
    def results(self) -> DataFrame:
        return self._read("results")

    @cached_property
    def lap_times(self) -> DataFrame:
        return self._read("lap_times")

    @cached_property
    def drivers(self) -> DataFrame:
        return with_driver_names(self._read("drivers"))

    @cached_property
    def constructors(self) -> DataFrame:
        return self._read("constructors")

    @cached_property
    def race_requests(self) -> DataFrame:
        return self._read("race_requests")
