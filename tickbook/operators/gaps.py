"""Trading days missing inside the instruments' price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_days(bars: DataFrame) -> DataFrame:
    """(isin, date) of every session on which a live instrument has no bar.

    ``bars`` has one row per (isin, date). An instrument is live from its first to its last
    bar. A session is a day on which more than half of the instruments live then have a bar,
    so that a few stray ticks on a holiday make none.

    Each bar is compared with the instrument's next one, and only pairs that sessions lie
    between are expanded. The list of sessions holds one entry per calendar day at most.
    """
    own = Window.partitionBy("isin").orderBy("date")
    steps = bars.select("isin", "date", F.lead("date").over(own).alias("next"), F.lag("date").over(own).isNull().alias("first"))
    days = steps.groupBy("date").agg(
        F.count("*").alias("present"), F.count_if("first").alias("starts"), F.count_if(F.col("next").isNull()).alias("ends"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    live = F.sum("starts").over(so_far) - F.sum("ends").over(so_far) + F.col("ends")
    sessions = days.select("date", "present", live.alias("live")).where(F.col("present") * 2 > F.col("live"))
    every = sessions.agg(F.array_sort(F.collect_list("date"))).scalar()
    between = F.filter("sessions", lambda day: (day > F.col("date")) & (day < F.col("next")))
    broken = steps.where(F.datediff("next", "date") > 1).withColumn("sessions", every)
    return broken.select("isin", F.explode(between).alias("date"))
