"""Display names for drivers and teams, with the fallbacks a leaderboard shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitlane.functions.text import strip_ws


def _non_empty(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != ""), c)


def driver_display_name(driver_id="driver_id", forename="forename",
                        surname="surname", driver_ref="driver_ref") -> Column:
    """``forename surname`` trimmed; else the driver handle; else ``Driver <id>``.

    Inner spacing, case and Unicode are kept as stored.
    """
    full = strip_ws(F.concat(F.coalesce(F.col(forename), F.lit("")), F.lit(" "),
                             F.coalesce(F.col(surname), F.lit(""))))
    return F.coalesce(_non_empty(full), _non_empty(F.col(driver_ref)),
                      F.concat(F.lit("Driver "), F.col(driver_id).cast("string")))


def team_display_name(constructor_id="constructor_id", name="name",
                      constructor_ref="constructor_ref") -> Column:
    """Team name as stored; else its handle; else ``Team <id>``.

    A name of spaces only counts as non-empty and is kept.
    """
    return F.coalesce(_non_empty(F.col(name)), _non_empty(F.col(constructor_ref)),
                      F.concat(F.lit("Team "), F.col(constructor_id).cast("string")))
