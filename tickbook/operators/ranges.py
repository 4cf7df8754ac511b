"""Row filters by optional bounds, trailing periods and request periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.periods import period_start


def filter_range(df: DataFrame, date_col: str = "date", date_from=None, date_to=None,
                 **equals) -> DataFrame:
    """Rows meeting every given condition; a None value skips its condition.

    ``date_from``/``date_to`` are inclusive bounds on ``date_col``; other keyword
    arguments are equality conditions on columns of those names. An unknown name raises.
    """
    unknown = [k for k in [date_col, *equals] if k not in df.columns]
    if unknown:
        raise ValueError(f"unknown filter column(s): {', '.join(unknown)}")
    out = df
    if date_from is not None:
        out = out.where(F.col(date_col) >= F.lit(date_from).cast("date"))
    if date_to is not None:
        out = out.where(F.col(date_col) <= F.lit(date_to).cast("date"))
    for name, value in equals.items():
        if value is not None:
            out = out.where(F.col(name) == F.lit(value))
    return out


def trailing_range(df: DataFrame, period: str, date_col: str, keys: list[str]) -> DataFrame:
    """Rows within ``period`` of their series' own last date (inclusive); MAX keeps all.

    The series' last date is a windowed max over ``keys``, so each series is cut on its
    own calendar.
    """
    start = period_start(F.col("_last"), period)
    if start is None:
        return df
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    out = df.withColumn("_last", F.max(date_col).over(w))
    return out.where((F.col(date_col) >= start) & (F.col(date_col) <= F.col("_last"))).drop("_last")


def split_date_ranges(spans: DataFrame, months: int = 3) -> DataFrame:
    """Expands (series, start, end) into consecutive request periods of ``months`` months.

    Period k starts at start + k*months (month-end clamped); it ends the day before the
    next start, or at ``end`` for the last one.
    """
    n = F.floor(F.months_between("end", "start") / months).cast("int") + 1
    k = spans.select("series", "start", "end", F.explode(F.sequence(F.lit(0), n)).alias("period_no"))
    k = k.withColumn("period_start", F.add_months("start", F.col("period_no") * months))
    k = k.withColumn("_next", F.add_months("start", (F.col("period_no") + 1) * months))
    k = k.where(F.col("period_start") <= F.col("end"))
    end = F.least(F.date_sub("_next", 1), F.col("end"))
    return k.select("series", F.col("period_no").cast("int"), "period_start", end.alias("period_end"))
