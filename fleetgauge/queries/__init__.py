"""Predefined reports. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A report calls an operator, job or stream with fixed arguments, so it also serves as a usage example. Reports
that maintain tables store them in a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define
equivalent queries in DuckDB SQL, and the tests compare the results.
"""

# Fixed current time for the reports: 2024-10-04 02:00 UTC.
NOW_MS = 1_728_007_200_000
# Start of the search lookback window: 2024-09-21 00:00 UTC.
SEARCH_FROM_MS = 1_726_876_800_000
ADMINS = ("ops_admin",)
