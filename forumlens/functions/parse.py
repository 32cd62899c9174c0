"""Validators for text fields of raw input lines.

Each returns a typed column that is null when the text is not valid, so a
reader keeps valid rows with ``isNotNull`` and quarantines the others. ANSI
mode stays on: only ``try_cast`` is used where bad input is expected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, since $ also matches before a final line break.
# ASCII digits with an optional leading minus, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A plain decimal id: no sign, no leading zeros, no spaces.
PLAIN_DECIMAL = r"^(0|[1-9][0-9]*)\z"
# Optional sign, digits with an optional fraction (or a fraction alone), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy-MM-ddTHH:mm:ss.SSS
ISO_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
# yyyy-MM-dd
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _when_matches(text: Column, pattern: str, value: Column) -> Column:
    return F.when(text.rlike(pattern), value)


def int64_or_null(text: Column) -> Column:
    """A base-10 integer within 64 bits, or null."""
    return _when_matches(text, INTEGER_TEXT, text.try_cast("bigint"))


def int32_or_null(text: Column) -> Column:
    """A base-10 integer within 32 bits, or null."""
    return _when_matches(text, INTEGER_TEXT, text.try_cast("int"))


def plain_id_or_null(text: Column) -> Column:
    """The integer whose plain decimal form is ``text`` (no sign, spaces or
    leading zeros), or null."""
    return _when_matches(text, PLAIN_DECIMAL, text.try_cast("bigint"))


def finite_double_or_null(text: Column) -> Column:
    """A finite decimal number, or null. NaN, Infinity, empty text and comma
    decimals are rejected by the pattern before the cast."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_TEXT) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def iso_millis_or_null(text: Column) -> Column:
    """A ``yyyy-MM-ddTHH:mm:ss.SSS`` wall-clock time as timestamp_ntz, or null."""
    return _when_matches(
        text, ISO_MILLIS, F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")
    )


def iso_date_or_null(text: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date, or null."""
    return _when_matches(text, ISO_DATE, text.try_cast("date"))


def drop_one_trailing_cr(text: Column) -> Column:
    """Remove a single carriage return at the end of ``text``."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
