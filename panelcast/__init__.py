"""panelcast: mixed-frequency economic time series on Spark.

Observations of many series (daily, weekly, monthly, quarterly) for many
areas, or panels, are aligned on one monthly calendar, turned into
features such as year-over-year growth, yield spreads, real rates and a
recession flag, kept current with repeatable upserts, and fitted with
vector autoregressions per panel.  Every operator takes and returns
Spark DataFrames; only the modules under ``sources`` and ``plans`` read or
write storage.
"""

__version__ = "0.1.0"
