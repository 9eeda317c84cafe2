"""Strict parsers from feed text to typed columns.

Each parser returns NULL for text that does not have the exact expected shape, so
the caller can tell a missing value from a failed one (and rescue the latter).
All of them are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers. "$" would also match before a final line break.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
INT_TEXT = r"^[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def exact_date(text: Column) -> Column:
    """DATE from exact ``yyyy-MM-dd`` text; anything else (or an invalid day) is NULL."""
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def utc_timestamp(text: Column) -> Column:
    """TIMESTAMP from ``yyyy-MM-dd``, ``T`` or space, ``HH:mm:ss``, optional ``Z``, read as UTC.

    The text is normalised to an explicit ``+00:00`` offset, so the instant does not
    depend on the session time zone.
    """
    core = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("+00:00"))
    return F.when(text.rlike(TIMESTAMP_TEXT), core.try_cast("timestamp"))


def plain_int(text: Column) -> Column:
    """INT from plain digits; a sign, padding, decimals and overflow are NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def plain_double(text: Column) -> Column:
    """DOUBLE from a plain decimal number (``12.99``); ``$12.99``, ``N/A`` and padding are NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def plain_boolean(text: Column) -> Column:
    """BOOLEAN from ``true`` / ``false`` in any letter case; ``yes`` or ``1`` are NULL."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def money(value: Column, precision: int = 12, scale: int = 2) -> Column:
    """Decimal money from a feed double, rounded half up; out-of-range values become NULL."""
    return value.try_cast(f"decimal({precision},{scale})")
