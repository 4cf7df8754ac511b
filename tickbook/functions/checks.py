"""Record checks used for validation and quarantine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISIN: two capital letters, then ten capital letters or digits (no checksum test).
ISIN_PATTERN = r"\A[A-Z]{2}[A-Z0-9]{10}\z"
# A calendar day written yyyy-MM-dd with two-digit month and day.
ISO_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_isin(c: Column) -> Column:
    """True for a well-formed ISIN, false otherwise, null for null."""
    return c.rlike(ISIN_PATTERN)


def parse_iso_day(c: Column) -> Column:
    """The day written as yyyy-MM-dd, or null when the text is not a real such day."""
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_day(c: Column) -> Column:
    """True when ``c`` is a real yyyy-MM-dd day, false otherwise, null for null."""
    return F.when(c.isNotNull(), parse_iso_day(c).isNotNull())
