"""lapsewise: churn and retention analytics for recurring payments on Apache Spark.

The library works on an investor-month panel: one row per plan holder per
instalment month with the payment status of that month.  Every analysis is a
lazy ``DataFrame -> DataFrame`` function built from native Spark expressions,
so Catalyst plans the whole chain and nothing but small summaries ever reaches
the Python driver.

Sub-packages
------------
functions  column expressions: exact rounding, status and tier cleaning, bands
sources    reading the raw feed, CSV export lines, tables, JDBC, exports
operators  the analyses: streaks, lapses, churn rates, ranks, cohorts, checks
streaming  Structured Streaming jobs over the debit stream and the feed
plans      runnable jobs that bind the sources to the operators
"""

__version__ = "0.1.0"
