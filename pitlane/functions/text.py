"""Parsing of the text fields a race-results feed sends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Pattern of a whole signed integer with optional white space around it.
WHOLE_INT_PATTERN = r"^\s*-?[0-9]+\s*$"
# Pattern of an ISO calendar date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Cell texts that the scoring reader treats as missing: the feed's own "\N",
# the empty string and the default missing-value markers of common CSV readers.
NULL_MARKERS = (
    "\\N", "", "NA", "N/A", "n/a", "<NA>", "#N/A", "#N/A N/A", "#NA",
    "NULL", "null", "NaN", "-NaN", "nan", "-nan", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def decimal_number(c) -> Column:
    """Text read as a decimal number after trimming, else null.

    ``' 7 '`` and ``'7.0'`` give 7.0; ``'P7'``, ``'R'``, ``''`` and ``'\\N'``
    give null.  The pattern guard keeps Spark from accepting forms such as
    ``'1d'`` or ``'nan'``.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def first_int(c) -> Column:
    """First run of ASCII digits, with a minus sign directly before it kept.

    Null when there is no digit or the number does not fit in 64 bits, so
    ``'P12'`` gives 12, ``'3.9'`` gives 3 and ``'1,234'`` gives 1.
    """
    return F.regexp_extract(_col(c).cast("string"), r"-?[0-9]+", 0).try_cast("long")


def grouped_int(c) -> Column:
    """``first_int`` after deleting every comma, so ``'1,234'`` gives 1234."""
    return first_int(F.translate(_col(c).cast("string"), ",", ""))


def is_whole_int_text(c) -> Column:
    """True when the text is digits with an optional leading minus, padded or not.

    Null text counts as not whole, so the result is never null.
    """
    return F.coalesce(_col(c).rlike(WHOLE_INT_PATTERN), F.lit(False))


def iso_date(c) -> Column:
    """Trimmed text as a date when it is a valid ``yyyy-mm-dd`` calendar date."""
    s = strip_ws(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def null_if_marker(c, markers=NULL_MARKERS) -> Column:
    """Null when the whole, untrimmed, case-sensitive text is a null marker."""
    col = _col(c)
    return F.when(~col.isin(*markers), col)


def is_blank(c) -> Column:
    """Null, or text that is empty once white space is trimmed."""
    col = _col(c)
    return col.isNull() | (strip_ws(col.cast("string")) == "")
