"""Customer retention and value analytics over marketplace order tables, on Spark.

The package is organised by role:

* ``sources``   – reading and writing the five order tables (Parquet, CSV, SQL views).
* ``functions`` – column-level helpers: exact half-up rounding, calendar months,
  repeatable hashing and the RFM label rules.
* ``operators`` – DataFrame-in, DataFrame-out building blocks (cohorts, exact
  distributed quantiles, RFM, churn, data quality, profiles).
* ``plans``     – named jobs that read a table folder and return a result.
* ``streaming`` – Structured Streaming and batch-incremental versions of the jobs.
"""

__version__ = "0.1.0"
