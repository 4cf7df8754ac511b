"""tickbook: market-data analytics on Spark.

Landed exchange, central-bank and news payloads become typed tables; ticks become
daily and minute bars; bars become day-over-day changes, movers and digests. Every
operator is a DataFrame-to-DataFrame function, so a whole report is one Spark plan.
"""

__version__ = "0.1.0"
