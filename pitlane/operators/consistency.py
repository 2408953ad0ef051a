"""Checks of the race tables against each other, in one grouped pass over their keys.

Each table sends its keys, tagged with their kind, and what it knows about them: races and
teams that exist, results that name them, laps driven.  Grouping by key brings all of that
together without a join, and Spark adds up a frequent driver's rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.text import iso_date
from pitlane.operators.entries import distinct_entries

CHECKS = ("unknown_race", "unknown_driver", "unknown_team", "race_without_results",
          "lap_without_result", "lap_count_differs", "season_differs")
KEYS = ("race_id", "driver_id", "constructor_id")
_FACTS = ("known", "named", "result_laps", "lap_rows", "laps_driven", "dated", "off_season")


def _tagged(kind: str, keys: tuple[str, ...], **facts: Column) -> Column:
    """A struct of the key's kind, its ids (others null) and its facts (others null)."""
    return F.struct(F.lit(kind).alias("kind"),
                    *[(F.col(k) if k in keys else F.lit(None)).cast("long").alias(k) for k in KEYS],
                    *[facts.get(f, F.lit(None)).cast("long").alias(f) for f in _FACTS])


def _keys_and_facts(races: DataFrame, results: DataFrame, lap_times: DataFrame,
                    drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    one = F.lit(1)
    season = F.year(iso_date("date"))
    dated = F.col("year").isNotNull() & season.isNotNull()
    named = F.array(_tagged("race", ("race_id",), named=one), _tagged("driver", ("driver_id",), named=one),
                    _tagged("team", ("constructor_id",), named=one),
                    _tagged("entry", ("race_id", "driver_id"), named=one, result_laps=F.col("laps")))
    ids = {"race": ["race_id"], "driver": ["driver_id"], "team": ["constructor_id"],
           "entry": ["race_id", "driver_id"]}
    whole = F.lit(False)
    for kind, columns in ids.items():
        present = F.lit(True)
        for c in columns:
            present = present & F.col(f"k.{c}").isNotNull()
        whole = whole | ((F.col("k.kind") == kind) & present)
    driven = lap_times.distinct().groupBy("race_id", "driver_id").agg(
        F.count(one).alias("rows"), F.count_distinct("lap").alias("laps"))
    parts = [
        distinct_entries(results).select(F.explode(named).alias("k")).filter(whole),
        races.select(_tagged("race", ("race_id",), known=one, dated=dated.cast("int"),
                             off_season=(dated & (season != F.col("year"))).cast("int")).alias("k")),
        drivers.select(_tagged("driver", ("driver_id",), known=one).alias("k")),
        constructors.select(_tagged("team", ("constructor_id",), known=one).alias("k")),
        driven.select(_tagged("entry", ("race_id", "driver_id"), lap_rows=F.col("rows"),
                              laps_driven=F.col("laps")).alias("k"))]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every.select("k.*").groupBy("kind", *KEYS).agg(
        *[F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in _FACTS if f != "result_laps"],
        F.max("result_laps").alias("result_laps"))


def checked_keys(races: DataFrame, results: DataFrame, lap_times: DataFrame, drivers: DataFrame,
                 constructors: DataFrame) -> DataFrame:
    """(check, ids, checked, failed): items examined and failing, per check and key."""
    def check(name: str, kind: str, items: Column, fails: Column) -> Column:
        here = F.when(F.col("kind") == kind, items).otherwise(0)
        return F.struct(F.lit(name).alias("check"), here.cast("long").alias("checked"),
                        F.when(fails, here).otherwise(0).cast("long").alias("failed"))

    known, named, lap_rows = F.col("known"), F.col("named"), F.col("lap_rows")
    countable = (lap_rows > 0) & (named == 1) & F.col("result_laps").isNotNull()
    found = F.array(
        check("unknown_race", "race", named, known == 0),
        check("unknown_driver", "driver", named, known == 0),
        check("unknown_team", "team", named, known == 0),
        check("race_without_results", "race", known, named == 0),
        check("lap_without_result", "entry", lap_rows, named == 0),
        check("lap_count_differs", "entry", countable.cast("int"),
              F.col("result_laps") != F.col("laps_driven")))
    seasons = F.struct(F.lit("season_differs").alias("check"), F.col("dated").alias("checked"),
                       F.col("off_season").alias("failed"))
    keys = _keys_and_facts(races, results, lap_times, drivers, constructors)
    return keys.select(*KEYS, F.explode(F.concat(found, F.array(seasons))).alias("c")).filter(
        "c.checked > 0").select("c.check", *KEYS, "c.checked", "c.failed")
