"""Numeric expressions: percent change and fixed-point text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(value: Column, previous: Column) -> Column:
    """(value - previous) / previous * 100; null when previous is null or zero."""
    return F.try_divide(value - previous, F.when(previous != 0, previous)) * F.lit(100.0)


def is_rise(value: Column, previous: Column) -> Column:
    """value - previous > 0, and false (not null) when previous is null."""
    return F.coalesce(value - previous > 0, F.lit(False))


def fixed(value: Column, places: int) -> Column:
    """Text of ``value`` with ``places`` decimals, halves rounded away from zero.

    A negative value that rounds to zero keeps its sign ("-0.00"), as printf does.
    """
    text = F.format_string(f"%.{places}f", F.round(F.abs(value), places))
    return F.when(value < 0, F.concat(F.lit("-"), text)).when(value.isNotNull(), text)
