"""Approximate dashboard jobs: cheap at any scale, with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import approx, rfm
from cohortlens.sources.tables import read_table


def approx_monthly_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct delivered buyers per month from HLL sketches."""
    return approx.monthly_distinct_buyers(read_table(spark, root, "purchases"))


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of customer spend without a full sort."""
    metrics = rfm.rfm_metrics(read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines"))
    return approx.spend_quantiles(metrics)


def approx_category_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Categories holding at least 5% of item lines, from approximate counts."""
    return approx.category_heavy_hitters(read_table(spark, root, "purchase_lines"))
