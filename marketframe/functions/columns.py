"""Column expressions shared by the operators: date validation, NaN handling, text cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bar date is valid when its trimmed text is exactly YYYY-MM-DD and names a real day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware), keep the inner text."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def valid_bar_date(text: Column) -> Column:
    """Parse a stored bar date; NULL unless the trimmed text is a real YYYY-MM-DD date.

    Clean text takes the fast branch; only the rare padded values pay for the trim. A cast reads text of
    this form as a parser with the pattern does, at a fraction of the time.
    """
    trimmed = strip_outer_space(text)
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
        .when(trimmed.rlike(ISO_DATE_PATTERN), trimmed.try_cast("date"))
    )


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing: Spark orders NaN above every number, so it must not leak."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_to_long(c: Column) -> Column:
    """Round a double to the nearest integer as BIGINT; NULL and NaN stay NULL."""
    return F.round(nan_to_null(c)).cast("bigint")


def collapse_space(c: Column) -> Column:
    """Trim and collapse inner runs of white space (no-break spaces and line breaks too)."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"^ | $", "")


def normalize_symbol(c: Column) -> Column:
    """Ticker as used for matching: outer white space removed and upper case."""
    return F.upper(strip_outer_space(c))
