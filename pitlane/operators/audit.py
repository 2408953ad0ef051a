"""Data-quality audit of a raw results table.

Every figure is a Spark aggregate or a distributed top-k over the whole
table; the only values brought to the driver are column names (schema) and
the handful of rows a report shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from pitlane.functions.text import first_int, is_blank, is_whole_int_text

# Header hints per logical field, tried in order; the first column whose name
# contains the hint (ignoring case) maps the field.
FIELD_HINTS = (
    ("race", ("raceId", "race_id", "raceid")),
    ("driver", ("driverId", "driver_id", "driverid")),
    ("constructor", ("constructorId", "constructor_id", "constructorid")),
    ("position", ("position", "pos", "positionText", "positionOrder")),
    ("grid", ("grid", "gridPosition", "gridposition")),
)
STATUSES = ("ok", "no_driver", "no_constructor", "no_race")


def map_fields(columns, hints=FIELD_HINTS) -> dict:
    """Logical field to the first column matching its hints, or None."""
    out = {}
    for field, tries in hints:
        out[field] = next((c for h in tries for c in columns if h.lower() in c.lower()), None)
    return out


def with_standard_names(raw: DataFrame, hints=FIELD_HINTS) -> DataFrame:
    """The table with each mapped column under its usual name (``driver_id``, ``grid``, ...).

    The mapping decides, even where another column has the usual name already.  A field that
    no column maps to is null.
    """
    mapped = map_fields(raw.columns, hints)
    return raw.withColumns({
        field if field in ("position", "grid") else f"{field}_id":
        F.col(f"`{column}`") if column else F.lit(None).cast("string")
        for field, column in mapped.items()})


def feed_summary(raw: DataFrame, hints=FIELD_HINTS) -> DataFrame:
    """One row for a feed of text cells under any headers: its mapped columns and row counts.

    An id counts as present if its text holds an integer (``D12`` holds 12).  Counts of rows
    are by first failing check; ``non_numeric_positions`` is null without a position column.
    """
    mapped = map_fields(raw.columns, hints)
    named = with_standard_names(raw, hints)
    named = named.withColumns({c: first_int(c) for c in ("race_id", "driver_id", "constructor_id")})
    status = F.coalesce(validity_reason(), F.lit("ok"))
    odd = F.count_if(~is_whole_int_text("position")) if mapped["position"] else F.lit(None).cast("long")
    return named.agg(
        *[F.lit(mapped[f]).cast("string").alias(f"{f}_column") for f in mapped],
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(status == s).alias(s) for s in STATUSES], odd.alias("non_numeric_positions"))


def table_summary(raw: DataFrame, hints=FIELD_HINTS) -> DataFrame:
    """One row per logical field: mapped column, total rows and total columns."""
    mapping = map_fields(raw.columns, hints)
    spark = raw.sparkSession
    fields = spark.createDataFrame(
        [(f, mapping[f], i) for i, (f, _) in enumerate(hints)],
        "field string, mapped_column string, ordinal int")
    total = raw.agg(F.count(F.lit(1))).scalar()  # scalar subquery: the row count
    return (fields.select("field", "mapped_column", total.cast("long").alias("total_rows"),
                          F.lit(len(raw.columns)).cast("long").alias("total_columns"), "ordinal")
            .orderBy("ordinal").drop("ordinal"))


def _blank(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return is_blank(name)
    return F.col(name).isNull()


def column_fill_profile(raw: DataFrame) -> DataFrame:
    """Blank and non-blank counts of every column, in one pass.

    Text is blank when null or empty once trimmed (``'\\N'`` is not blank);
    other types are blank only when null.
    """
    aggs = []
    for c in raw.columns:
        aggs.append(F.count_if(_blank(raw, c)).alias(f"b_{c}"))
    counts = raw.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    stack = ", ".join(f"'{c}', `b_{c}`" for c in raw.columns)
    return counts.selectExpr(f"stack({len(raw.columns)}, {stack}) AS (column_name, blank)",
                             "_n").select(
        "column_name", F.col("blank").cast("long"),
        (F.col("_n") - F.col("blank")).cast("long").alias("non_blank"))


def validity_reason(driver="driver_id", constructor="constructor_id", race="race_id"):
    """First failing check of a row: no_driver, no_constructor, no_race, else null."""
    return (F.when(F.col(driver).isNull(), "no_driver")
            .when(F.col(constructor).isNull(), "no_constructor")
            .when(F.col(race).isNull(), "no_race"))


def row_validity_summary(raw: DataFrame) -> DataFrame:
    """Rows per first failing check; all four statuses always present."""
    status = F.coalesce(validity_reason(), F.lit("ok"))
    counts = raw.agg(*[F.count_if(status == s).alias(s) for s in STATUSES])
    stack = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    return counts.selectExpr(f"stack({len(STATUSES)}, {stack}) AS (status, rows)").select(
        "status", F.col("rows").cast("long"))


def invalid_row_examples(raw: DataFrame, n: int = 10, order_col: str = "result_id") -> DataFrame:
    """The first ``n`` rejected rows in ``order_col`` order, with their 0-based index.

    The index of a row is the number of rows before it in that order; copies
    sharing an order value sit next to each other.  Only the ``n`` shown rows
    are ranked: one aggregate over the table counts the rows before each of them.
    """
    rejected = raw.withColumn("reason", validity_reason()).filter(F.col("reason").isNotNull())
    shown = rejected.orderBy(order_col).limit(n)
    keys = shown.agg(F.sort_array(F.collect_set(order_col))).scalar()   # at most n keys
    key = F.col(order_col)
    before = raw.select(order_col, keys.alias("_keys")).agg(F.array(*[
        F.count_if(key.isNull() | (key < F.get("_keys", F.lit(i)))) for i in range(n)])).scalar()
    w = Window.partitionBy(order_col).orderBy(order_col)
    at = (F.array_position(keys, key) - 1).cast("int")
    return shown.withColumn("index", (F.coalesce(F.get(before, at), F.lit(0))
                                      + F.row_number().over(w) - 1).cast("long"))


def non_numeric_values(raw: DataFrame, col: str = "position",
                       order_col: str = "result_id") -> DataFrame:
    """Distinct values that are not a whole integer: occurrences and first key."""
    return (raw.filter(~is_whole_int_text(col))
            .groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(order_col).alias("first_result_id")))


def first_non_numeric(raw: DataFrame, col: str = "position", n: int = 20,
                      order_col: str = "result_id") -> DataFrame:
    """The first ``n`` non-numeric values in table order, repeats included."""
    return (raw.filter(~is_whole_int_text(col)).orderBy(order_col).limit(n)
            .select(order_col, F.col(col).alias("value")))


def preview_rows(raw: DataFrame, n: int = 10, order_col: str = "result_id") -> DataFrame:
    """The first ``n`` rows in ``order_col`` order, as stored."""
    return raw.orderBy(order_col).limit(n)


def first_distinct_values(raw: DataFrame, cols, n: int = 20,
                          order_col: str = "result_id") -> DataFrame:
    """First ``n`` distinct values of each column in order of first appearance.

    Null counts as a value.  The per-column ``row_number`` filter is planned
    as a window group limit, so each task ships at most ``n`` values per
    column before the shuffle.
    """
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = raw.selectExpr(order_col, f"stack({len(cols)}, {stack}) AS (column_name, value)")
    firsts = long.groupBy("column_name", "value").agg(F.min(order_col).alias("_first"))
    w = Window.partitionBy("column_name").orderBy("_first")
    return (firsts.withColumn("ordinal", F.row_number().over(w).cast("long"))
            .filter(F.col("ordinal") <= n)
            .select("column_name", "ordinal", "value"))


def lap_outliers(lap_times: DataFrame, min_ms: int = 1000, max_ms: int = 3_600_000,
                 far: float = 3.5) -> DataFrame:
    """Implausible laps per race and driver.

    A lap counts once: as shorter than ``min_ms``, as ``max_ms`` or longer, or as more than
    ``far`` robust deviations (1.4826 times the median absolute deviation) from the driver's
    median in that race.  Each window holds one driver's laps of one race.
    """
    laps = Window.partitionBy("race_id", "driver_id")
    ms = F.col("milliseconds")
    gap = F.abs(ms - F.col("median_ms"))
    short, long = ms < min_ms, ms >= max_ms
    away = (F.col("_mad") > 0) & (gap > F.lit(far * 1.4826) * F.col("_mad"))
    return (lap_times.filter(ms.isNotNull()).distinct()
            .withColumn("median_ms", F.median("milliseconds").over(laps))
            .withColumn("_mad", F.median(gap).over(laps))
            .groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps"), F.first("median_ms").alias("median_ms"),
                 F.count_if(short).alias("under_second"), F.count_if(long).alias("hour_or_more"),
                 F.count_if(~short & ~long & away).alias("far_from_median")))
