"""RFM segmentation jobs and the reports built on scored customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.rounding import money
from cohortlens.operators import rfm, segments
from cohortlens.operators.orders import order_values as order_values_of
from cohortlens.plans.retention import cohort_retention
from cohortlens.session import scratch_path
from cohortlens.sources.tables import read_table
from cohortlens.sources.writers import write_result, write_sorted_csv

AS_OF = dt.date(2020, 9, 30)
MIGRATION_DATES = (dt.date(2020, 6, 30), dt.date(2020, 12, 31))
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 2024


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last day of every month from ``first``'s month to ``last``'s."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


SNAPSHOT_DATES = tuple(month_ends(dt.date(2019, 7, 1), dt.date(2021, 3, 1)))


def _orders_and_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines")


def _segments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return rfm.rfm_segments(*_orders_and_lines(spark, root), as_of=as_of)


def order_values(spark: SparkSession, root: str) -> DataFrame:
    """Value of each delivered order with lines: price plus freight."""
    values = order_values_of(*_orders_and_lines(spark, root))
    return values.select("order_id", "customer_id", "order_date", money("order_total").alias("order_total"))


def rfm_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Days since last order, order count and spend per customer."""
    return rfm.rfm_metrics(*_orders_and_lines(spark, root))


def quantile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Exact quintile of every delivered order by value (ties by order id)."""
    values = order_values(spark, root).select("order_id", "order_total")
    return rfm.quantile_scores(values, "order_total", "order_id", "order_score") \
        .select("order_id", "order_total", "order_score")


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer."""
    return rfm.rfm_scores(*_orders_and_lines(spark, root))


def rfm_segmentation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Scored and labelled customers, written to ``output`` (replacing an
    earlier result) and read back."""
    return write_result(_segments(spark, root), output or scratch_path(spark, "rfm-segments"))


def rfm_segmentation_as_of(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Scores and labels as they stood on ``as_of``, later orders ignored."""
    return _segments(spark, root, as_of=as_of)


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, revenue and their shares per segment, highest revenue first."""
    return rfm.segment_summary(_segments(spark, root)).orderBy(F.desc("total_revenue"), "rfm_segment")


def rfm_score_grid(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue per score triple."""
    return segments.score_grid(_segments(spark, root))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Combined share of customers and revenue of Champions and At Risk."""
    return segments.revenue_concentration(_segments(spark, root))


def campaign_targets(spark: SparkSession, root: str) -> DataFrame:
    """At-risk high-value customers, highest past spend first."""
    return segments.campaign_targets(_segments(spark, root))


def campaign_test_arms(spark: SparkSession, root: str) -> DataFrame:
    """At-risk high-value targets, each placed in a control or test arm."""
    return segments.campaign_test_arms(segments.campaign_targets(_segments(spark, root)))


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The 100 customers with the highest delivered spend."""
    return segments.top_customers(rfm.rfm_metrics(*_orders_and_lines(spark, root)), 100)


def pareto_revenue_curve(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share of the top 10%, 20%, ... 100% of customers."""
    metrics = rfm.materialized_metrics(*_orders_and_lines(spark, root))
    return segments.pareto_curve(metrics)


def category_revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Product-category mix of each segment's revenue."""
    purchases, lines = _orders_and_lines(spark, root)
    return segments.category_revenue_by_segment(rfm.rfm_segments(purchases, lines), purchases, lines)


def payment_mix_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows, amounts and mean instalments per segment and type."""
    purchases, lines = _orders_and_lines(spark, root)
    return segments.payment_mix_by_segment(rfm.rfm_segments(purchases, lines), purchases, lines,
                                           read_table(spark, root, "payments"))


def segment_state_mix(spark: SparkSession, root: str) -> DataFrame:
    """Segments broken down by customer state."""
    return segments.segment_state_mix(_segments(spark, root), read_table(spark, root, "buyers"))


def segment_migration(spark: SparkSession, root: str, dates=MIGRATION_DATES) -> DataFrame:
    """Customers moving between segments from one date to a later one."""
    earlier, later = dates
    snaps = rfm.snapshot_segments(*_orders_and_lines(spark, root), [earlier, later])
    return segments.segment_migration(snaps, earlier, later)


def monthly_rfm_snapshots(spark: SparkSession, root: str, dates=SNAPSHOT_DATES) -> DataFrame:
    """Segment sizes and revenue at every month end, rescored per date."""
    snaps = rfm.snapshot_segments(*_orders_and_lines(spark, root), dates)
    return segments.snapshot_summary(snaps)


def customer_sample_by_segment(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION,
                               seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable 1% sample of scored customers within each segment."""
    return segments.sample_customers(_segments(spark, root), fraction, seed)


SEGMENT_LIST_COLUMNS = ("customer_id", "monetary", "rfm_total", "rfm_segment")


def export_segment_lists(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write each segment's customers to its own sub-folder of ``output``
    (replacing earlier lists) and read the folder back."""
    output = output or scratch_path(spark, "segment-lists")
    lists = _segments(spark, root).select(*SEGMENT_LIST_COLUMNS)
    lists.write.mode("overwrite").partitionBy("rfm_segment").parquet(output)
    return spark.read.schema(lists.schema).parquet(output).select(*SEGMENT_LIST_COLUMNS)


def segment_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and low-score share per segment."""
    purchases, lines = _orders_and_lines(spark, root)
    return segments.segment_review_scores(rfm.rfm_segments(purchases, lines), purchases, lines,
                                          read_table(spark, root, "reviews"))


def customer_segment_history(spark: SparkSession, root: str, dates=SNAPSHOT_DATES) -> DataFrame:
    """Each customer's segments as dated periods, over the month-end snapshots."""
    return segments.segment_history(rfm.snapshot_segments(*_orders_and_lines(spark, root), dates, by_customer=True))


def publish_sorted_reports(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The retention and segment reports, each as one CSV file in reading order in
    a folder of its own under ``output``, and read back with the lines' numbers.
    Earlier files of these reports are replaced."""
    output = output or scratch_path(spark, "reports")
    retention = write_sorted_csv(cohort_retention(spark, root), f"{output}/cohort_retention", ["cohort_month", "period_number"])
    summary = write_sorted_csv(segment_summary(spark, root), f"{output}/segment_summary", [F.desc_nulls_last("total_revenue"), "rfm_segment"])
    first = retention.select(F.lit("cohort_retention").alias("report"), "position", "cohort_month", F.col("period_number").cast("bigint"),
                             F.lit(None).cast("string").alias("rfm_segment"), F.col("num_active_customers").alias("num_customers"),
                             F.col("retention_pct").alias("share_pct"), F.lit(None).cast("decimal(38,2)").alias("total_revenue"))
    second = summary.select(F.lit("segment_summary").alias("report"), "position", F.lit(None).cast("string").alias("cohort_month"),
                            F.lit(None).cast("bigint").alias("period_number"), "rfm_segment", "num_customers",
                            F.col("pct_of_revenue").alias("share_pct"), "total_revenue")
    return first.unionByName(second)
