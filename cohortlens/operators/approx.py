"""Approximate statistics for dashboards at any scale.

* Distinct buyers per month come from HyperLogLog sketches
  (``hll_sketch_agg``): a few kilobytes per month, mergeable across days or
  partitions, and a relative error near 0.8% with ``lg_k = 14``.
* Spend quantiles come from ``percentile_approx`` (a Greenwald-Khanna style
  summary) with rank error about ``1 / accuracy``; the values returned are
  actual customer spends.
* Heavy-hitter categories count distinct lines per category with HyperLogLog
  in one aggregation pass, then keep categories above a share threshold set
  halfway between the must-report and must-not-report shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.calendar import month_label_of
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, delivered_orders

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def monthly_distinct_buyers(purchases: DataFrame, status: str = DELIVERED, lg_k: int = 14) -> DataFrame:
    sketches = (delivered_orders(purchases, status)
                .groupBy(month_label_of(PURCHASE_TS).alias("order_month"))
                .agg(F.hll_sketch_agg("customer_id", lg_k).alias("sketch")))
    return sketches.select("order_month",
                           F.hll_sketch_estimate("sketch").cast("double").alias("approx_active_customers"))


def spend_quantiles(metrics: DataFrame, quantiles: Sequence[float] = QUANTILES,
                    accuracy: int = 10_000) -> DataFrame:
    values = metrics.filter(F.col("monetary").isNotNull())
    one = values.agg(F.percentile_approx("monetary", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("v").alias("value"))
    return (one.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").cast("double").alias("quantile"),
                    F.col("p.value").cast("decimal(38,2)").alias("monetary_value")))


def category_heavy_hitters(lines: DataFrame, report_share: float = 0.05, ignore_share: float = 0.04,
                           rsd: float = 0.005) -> DataFrame:
    """Categories with at least ``report_share`` of distinct lines, none below
    ``ignore_share``; counts are HyperLogLog estimates of distinct line ids,
    so repeated copies of a line are not counted twice."""
    per_category = (lines.groupBy("product_category")
                    .agg(F.approx_count_distinct("order_item_id", rsd).cast("double").alias("approx_lines")))
    per_category = per_category.withColumn("approx_n", F.sum("approx_lines").over(Window.partitionBy()))
    threshold = (report_share + ignore_share) / 2
    return (per_category.filter(F.col("product_category").isNotNull()
                                & (F.col("approx_lines") >= F.lit(threshold) * F.col("approx_n")))
            .select("product_category", "approx_lines"))
