"""Bounds and display rounding applied to leaderboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp_lap_time(c, floor_sec: float = 20.0) -> Column:
    """Predicted lap time in seconds, at least ``floor_sec``."""
    return F.greatest(F.lit(float(floor_sec)), F.col(c) if isinstance(c, str) else c)


def clamp_lap_count(c, floor_laps: int = 1) -> Column:
    """Predicted lap count rounded half to even, at least ``floor_laps``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.greatest(F.lit(int(floor_laps)).cast("long"), F.bround(col, 0).cast("long"))


def round_half_even(c, places: int) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.bround(col, places)
