"""Reports over scored customers: score grids, revenue concentration,
campaign lists, category, payment and state mixes, migrations and samples.

All of them start from the labelled customer table of ``rfm.rfm_segments``
(or its snapshot form) and are aggregations or joins on customer or order
keys; none collects customer-level rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.hashing import uniform_from_key, weighted_label
from cohortlens.functions.labels import segment_label
from cohortlens.functions.rounding import cents, half_up_ratio, money
from cohortlens.operators.orders import (DELIVERED, buyer_states, delivered_orders, unique_lines,
                                         unique_orders)
from cohortlens.operators.ranking import add_row_number

AT_RISK = "At Risk (high value)"
CONCENTRATION_LABELS = ("Champion", AT_RISK)


def score_grid(segments: DataFrame) -> DataFrame:
    """Customers and revenue per (r, f, m) score triple, with its label."""
    grid = (segments.groupBy("r_score", "f_score", "m_score")
            .agg(F.count(F.lit(1)).alias("num_customers"), F.sum("monetary").alias("total_revenue")))
    return grid.select(
        "r_score", "f_score", "m_score",
        F.col("num_customers").cast("bigint"),
        money(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("total_revenue"),
        segment_label("r_score", "f_score", "m_score").alias("rfm_segment"))


def revenue_concentration(segments: DataFrame, labels: Sequence[str] = CONCENTRATION_LABELS) -> DataFrame:
    """Combined share of customers and revenue of the chosen labels, from
    totals rounded once (not a sum of rounded per-label shares)."""
    chosen = F.col("rfm_segment").isin(list(labels))
    totals = segments.agg(
        F.count_if(chosen).alias("num_customers"),
        F.count(F.lit(1)).alias("all_customers"),
        F.sum(F.when(chosen, F.col("monetary"))).alias("total_revenue"),
        F.sum("monetary").alias("all_revenue"))
    return totals.select(
        F.col("num_customers").cast("bigint"),
        half_up_ratio("num_customers", "all_customers", 1, scale=100).alias("pct_of_customers"),
        money("total_revenue").alias("total_revenue"),
        half_up_ratio(cents(F.coalesce(F.col("total_revenue"), F.lit(0))), cents("all_revenue"), 1,
                      scale=100).alias("pct_of_revenue"))


def _spend_desc_order(df: DataFrame, null_as_zero: bool = False) -> tuple[DataFrame, list[str]]:
    """Helper columns whose ascending order is monetary descending (nulls
    last, or as zero), then customer id ascending."""
    value = F.coalesce(F.col("monetary"), F.lit(0)) if null_as_zero else F.col("monetary")
    out = df.withColumn("_spend_null", value.isNull()).withColumn("_spend_neg", -value)
    return out, ["_spend_null", "_spend_neg", "customer_id"]


def campaign_targets(segments: DataFrame, label: str = AT_RISK) -> DataFrame:
    """All customers of ``label``, ranked 1..n by spend (highest first)."""
    chosen = segments.filter(F.col("rfm_segment") == F.lit(label)) \
        .select("customer_id", "recency_days", "frequency", "monetary")
    ordered, cols = _spend_desc_order(chosen)
    ranked = add_row_number(ordered, cols, "target_rank")
    return ranked.select("customer_id", "recency_days", "frequency", "monetary",
                         F.col("target_rank").cast("bigint"))


def top_customers(metrics: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the highest spend.  Planned as a top-k
    (each task keeps its best ``limit`` rows), never a full sort."""
    top = (metrics.select("customer_id", "frequency", "monetary")
           .orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id").asc())
           .limit(limit))
    w = Window.orderBy(F.col("monetary").desc_nulls_last(), F.col("customer_id").asc())
    return top.withColumn("revenue_rank", F.row_number().over(w).cast("bigint"))


def pareto_curve(metrics: DataFrame, deciles: int = 10) -> DataFrame:
    """Revenue share of the top 10%, 20%, ... of customers by spend.

    The top ``ceil(n*d/10)`` customers are those with rank ``r`` and
    ``d >= floor(10 (r-1) / n) + 1``; so each customer adds to one decile
    bucket and a running sum over the ten buckets gives the curve.
    """
    n = metrics.count()
    ordered, cols = _spend_desc_order(metrics.select("customer_id", "monetary"), null_as_zero=True)
    ranked = add_row_number(ordered, cols, "_rank")
    bucket = F.call_function("div", (F.col("_rank") - 1) * deciles, F.lit(max(n, 1))) + 1
    per_bucket = (ranked.groupBy(bucket.cast("int").alias("customer_decile"))
                  .agg(F.sum(F.coalesce(F.col("monetary"), F.lit(0))).alias("revenue")))
    spark = metrics.sparkSession
    all_deciles = spark.range(1, deciles + 1).select(F.col("id").cast("int").alias("customer_decile"))
    w = Window.orderBy("customer_decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (all_deciles.join(per_bucket, "customer_decile", "left")
             .withColumn("cumulative_revenue",
                         F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(w))
             .withColumn("total", F.sum(F.coalesce(F.col("revenue"), F.lit(0))).over(Window.partitionBy())))
    kept = F.call_function("div", F.lit(n).cast("bigint") * F.col("customer_decile") + (deciles - 1), F.lit(deciles))
    return curve.select(
        F.col("customer_decile"),
        kept.cast("bigint").alias("num_customers"),
        money("cumulative_revenue").alias("cumulative_revenue"),
        half_up_ratio(cents("cumulative_revenue"), cents("total"), 1, scale=100).alias("pct_of_revenue"))


def scored_order_lines(purchases: DataFrame, lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Distinct lines of scored orders (delivered orders that have a line):
    ``order_id, customer_id, order_item_id, product_category, line_value``."""
    orders = unique_orders(delivered_orders(purchases, status)).select("order_id", "customer_id")
    return orders.join(unique_lines(lines, "product_category"), "order_id", "inner")


def category_revenue_by_segment(segments: DataFrame, purchases: DataFrame, lines: DataFrame,
                                status: str = DELIVERED) -> DataFrame:
    """Lines and revenue per (segment, product category) of scored orders.

    Lines are first summed per (customer, category), which collapses a hot
    customer before it meets the one-row-per-customer segment table.
    """
    per_customer = (scored_order_lines(purchases, lines, status)
                    .groupBy("customer_id", "product_category")
                    .agg(F.count(F.lit(1)).alias("num_lines"), F.sum("line_value").alias("revenue")))
    joined = per_customer.join(segments.select("customer_id", "rfm_segment"), "customer_id", "inner")
    out = (joined.groupBy("rfm_segment", "product_category")
           .agg(F.sum("num_lines").alias("num_lines"), F.sum("revenue").alias("revenue")))
    return out.select("rfm_segment", "product_category", F.col("num_lines").cast("bigint"),
                      money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"))


def payment_mix_by_segment(segments: DataFrame, purchases: DataFrame, lines: DataFrame,
                           payments: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Payment rows, amounts and mean instalments per segment and type."""
    scored = (unique_orders(delivered_orders(purchases, status)).select("order_id", "customer_id")
              .join(unique_lines(lines).select("order_id").distinct(), "order_id", "left_semi"))
    per_customer = (payments.join(scored, "order_id", "inner")
                    .groupBy("customer_id", "payment_type")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("amount"),
                         F.sum("payment_installments").alias("inst")))
    joined = per_customer.join(segments.select("customer_id", "rfm_segment"), "customer_id", "inner")
    out = (joined.groupBy("rfm_segment", "payment_type")
           .agg(F.sum("n").alias("num_payments"), F.sum("amount").alias("amount"),
                F.sum("inst").alias("inst")))
    return out.select("rfm_segment", "payment_type", F.col("num_payments").cast("bigint"),
                      money("amount").alias("amount"),
                      half_up_ratio("inst", "num_payments", 2).alias("mean_installments"))


def segment_state_mix(segments: DataFrame, buyers: DataFrame) -> DataFrame:
    """Customers and revenue per (cleaned state, segment)."""
    joined = segments.select("customer_id", "monetary", "rfm_segment") \
        .join(buyer_states(buyers), "customer_id", "left")
    out = (joined.groupBy("customer_state", "rfm_segment")
           .agg(F.count(F.lit(1)).alias("num_customers"), F.sum("monetary").alias("total_revenue")))
    return out.select("customer_state", "rfm_segment", F.col("num_customers").cast("bigint"),
                      money(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("total_revenue"))


def segment_migration(snapshots: DataFrame, earlier, later) -> DataFrame:
    """Customers per (label at ``earlier``, label at ``later``), for
    customers scored at the later date; null ``from_segment`` if new."""
    before = snapshots.filter(F.col("snapshot_date") == F.lit(earlier)) \
        .select("customer_id", F.col("rfm_segment").alias("from_segment"))
    after = snapshots.filter(F.col("snapshot_date") == F.lit(later)) \
        .select("customer_id", F.col("rfm_segment").alias("to_segment"))
    moved = after.join(before, "customer_id", "left")
    return (moved.groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("num_customers")))


def snapshot_summary(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date and label: customers, revenue and customer share."""
    per = (snapshots.groupBy("snapshot_date", "rfm_segment")
           .agg(F.count(F.lit(1)).alias("num_customers"), F.sum("monetary").alias("total_revenue")))
    w = Window.partitionBy("snapshot_date")
    per = per.withColumn("all_customers", F.sum("num_customers").over(w))
    return per.select("snapshot_date", "rfm_segment", F.col("num_customers").cast("bigint"),
                      money(F.coalesce(F.col("total_revenue"), F.lit(0))).alias("total_revenue"),
                      half_up_ratio("num_customers", "all_customers", 1, scale=100)
                      .alias("pct_of_customers"))


def sample_customers(segments: DataFrame, fraction: float = 0.01, seed: int = 2024) -> DataFrame:
    """Keep each customer independently with probability ``fraction``,
    decided only by the seed and the customer id (stable under reruns and
    any partitioning), so each segment is sampled in proportion."""
    return (segments.filter(uniform_from_key("customer_id", seed) < F.lit(fraction))
            .select("customer_id", "monetary", "rfm_segment"))


def segment_review_scores(segments: DataFrame, purchases: DataFrame, lines: DataFrame,
                          reviews: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Review scores per segment: reviews with a score of the customers'
    scored orders, summed per customer first so a hot customer is one row
    when it meets the segment table."""
    scored = (unique_orders(delivered_orders(purchases, status)).select("order_id", "customer_id")
              .join(unique_lines(lines).select("order_id").distinct(), "order_id", "left_semi"))
    per_customer = (reviews.filter(F.col("review_score").isNotNull()).select("order_id", "review_score")
                    .join(scored, "order_id", "inner")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("total"),
                         F.count_if(F.col("review_score") <= 2).alias("low")))
    per_segment = (per_customer.join(segments.select("customer_id", "rfm_segment"), "customer_id", "inner")
                   .groupBy("rfm_segment")
                   .agg(F.sum("n").alias("num_reviews"), F.sum("total").alias("total"), F.sum("low").alias("low")))
    return per_segment.select("rfm_segment", F.col("num_reviews").cast("bigint"),
                              half_up_ratio("total", "num_reviews", 2).alias("mean_score"),
                              half_up_ratio("low", "num_reviews", 2, scale=100).alias("low_score_pct"))


# Campaign arms and their relative weights: one in ten targets is held out.
CAMPAIGN_ARMS = (("control", 1.0), ("test", 9.0))
ARM_SEED = "campaign-arms"


def campaign_test_arms(targets: DataFrame, arms=CAMPAIGN_ARMS, seed: int | str = ARM_SEED) -> DataFrame:
    """Campaign targets split into arms by relative weight.  The arm depends
    only on the seed and the customer id, so a customer keeps their arm when
    the list is rebuilt, and the hold-out share is the same in every spend
    band."""
    return targets.select("customer_id", "monetary", "target_rank",
                          weighted_label("customer_id", arms, seed).alias("campaign_arm"))


def segment_history(snapshots: DataFrame) -> DataFrame:
    """``customer_id, rfm_segment, valid_from, valid_to, num_snapshots``: each
    unbroken run of snapshots at which a customer had the same label.

    ``valid_to`` is the snapshot that brought the next label, null for the
    current one.  A customer has one row per snapshot date at most.
    """
    by_date = Window.partitionBy("customer_id").orderBy("snapshot_date")
    numbered = snapshots.select("customer_id", "rfm_segment", "snapshot_date", F.row_number().over(by_date).alias("nth"),
                                F.lag("rfm_segment").over(by_date).alias("before"),
                                F.count("*").over(Window.partitionBy("customer_id")).alias("all"))
    starts = numbered.filter(F.col("before").isNull() | (F.col("before") != F.col("rfm_segment")))
    until = F.coalesce(F.lead("nth").over(by_date), F.col("all") + 1)
    return starts.select("customer_id", "rfm_segment", F.col("snapshot_date").alias("valid_from"),
                         F.lead("snapshot_date").over(by_date).alias("valid_to"), (until - F.col("nth")).cast("int").alias("num_snapshots"))
