"""Analyst SQL over the registered order tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.tables import register_tables


def sql_report(spark: SparkSession, root: str, sql: str, args: Mapping | None = None,
               limit: int | None = None) -> DataFrame:
    """Run ``sql`` (Spark SQL, named ``:parameters`` bound from ``args``) over
    the five tables registered as views under their own names.

    ``limit`` keeps the first N rows of the result (all rows when None); the
    limit is part of the plan, so a sorted report becomes a top-N.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must be None or a non-negative number of rows")
    register_tables(spark, root)
    df = spark.sql(sql, args=dict(args) if args else None)
    return df.limit(limit) if limit is not None else df
