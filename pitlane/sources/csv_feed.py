"""Scans of headed CSV feeds as text, with the feed's null dialects and typing.

Feeds arrive as CSV with every value as text, ``\\N`` for a missing value,
and headers that may carry padding.  ``scan_csv_raw`` keeps cells exactly as
written; ``scan_csv_nulls`` applies the scoring reader's null markers;
``coerce_numeric`` parses listed columns once, at load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.text import null_if_marker, strip_ws

_NUMERIC = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGRAL = r"^\s*[+-]?[0-9]+\s*$"
# How feeds are written, for batch and stream readers alike.
CSV_FORMAT = {"header": True, "escape": '"', "multiLine": True, "inferSchema": False}


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around column names, keeping their case."""
    return df.toDF(*[c.strip() for c in df.columns])


def scan_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text, empty cells as empty strings, doubled quotes unescaped.

    Quoted cells may hold line breaks, so a file is read by one task: large feeds should
    arrive as a folder of files.
    """
    df = spark.read.options(**CSV_FORMAT).option("mode", "PERMISSIVE").csv(path)
    return trim_headers(df).na.fill("")


def scan_csv_nulls(spark: SparkSession, path: str) -> DataFrame:
    """``scan_csv_raw`` with every null-marker cell turned into null."""
    raw = scan_csv_raw(spark, path)
    return raw.select(*[null_if_marker(c).alias(c) for c in raw.columns])


def coerce_numeric(df: DataFrame, cols) -> DataFrame:
    """Parse the listed columns that exist as numbers; bad values become null.

    Whole numbers become BIGINT (exact for large ids), others DOUBLE when any
    value has a fraction or exponent.
    """
    out = df
    for c in cols:
        if c not in df.columns:
            continue
        s = strip_ws(F.col(c))
        as_long = F.when(s.rlike(_INTEGRAL), s.try_cast("long"))
        as_double = F.when(s.rlike(_NUMERIC), s.try_cast("double"))
        integral = df.filter(F.col(c).isNotNull() & ~strip_ws(F.col(c)).rlike(_INTEGRAL)
                             & strip_ws(F.col(c)).rlike(_NUMERIC)).isEmpty()
        out = out.withColumn(c, as_long if integral else as_double)
    return out


def snake_case(name: str) -> str:
    """``raceId`` -> ``race_id``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def to_snake_case(df: DataFrame) -> DataFrame:
    return df.toDF(*[snake_case(c) for c in df.columns])
