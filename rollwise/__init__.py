"""rollwise: server-metric time series on Spark.

Load or generate timestamped readings, find and delete outliers by z-score,
roll readings up into hourly buckets, keep those buckets current through
replacing or additive merges, and derive hour-of-day profiles and data-quality
reports.  Every step is a DataFrame transformation built from Spark's own
functions, so Catalyst plans it and the work scales with the cluster.
"""

__version__ = "0.1.0"
