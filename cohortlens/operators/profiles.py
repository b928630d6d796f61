"""Descriptive profiles of the order data: delivery performance, review
scores, value and category mixes, per-customer summaries and sequence
numbers.

Per-customer figures are built from per-order aggregates joined on the order
key (never skewed) and then grouped by customer with partial aggregation, so
an account holding a large share of orders costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.calendar import month_index, month_label
from cohortlens.functions.rounding import half_up_ratio, money
from cohortlens.operators.orders import (DELIVERED, PURCHASE_TS, buyer_states, delivered_orders,
                                         delivered_with_revenue, order_line_totals, unique_lines,
                                         unique_orders)
from cohortlens.operators.ranking import add_row_number

DELIVERY = "order_delivered_timestamp"
ESTIMATE = "order_estimated_delivery_date"


def timed_deliveries(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders with purchase, delivery and estimated times, one row
    per order: ``order_id, customer_id, delivery_days, delay_days``."""
    orders = (purchases.filter((F.col("order_status") == F.lit(status))
                               & F.col(PURCHASE_TS).isNotNull() & F.col(DELIVERY).isNotNull()
                               & F.col(ESTIMATE).isNotNull())
              .dropDuplicates(["order_id"]))
    return orders.select(
        "order_id", "customer_id",
        F.datediff(F.to_date(DELIVERY), F.to_date(PURCHASE_TS)).alias("delivery_days"),
        F.datediff(F.to_date(DELIVERY), F.to_date(ESTIMATE)).alias("delay_days"))


def delivery_performance_by_state(purchases: DataFrame, buyers: DataFrame,
                                  status: str = DELIVERED) -> DataFrame:
    per_customer = (timed_deliveries(purchases, status).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("num_orders"), F.sum("delivery_days").alias("days"),
                         F.count_if(F.col("delay_days") > 0).alias("late")))
    out = (per_customer.join(buyer_states(buyers), "customer_id", "left").groupBy("customer_state")
           .agg(*[F.sum(c).alias(c) for c in ("num_orders", "days", "late")]))
    return out.select("customer_state", F.col("num_orders").cast("bigint"),
                      half_up_ratio("days", "num_orders", 2).alias("mean_delivery_days"),
                      half_up_ratio("late", "num_orders", 2, scale=100).alias("late_pct"))


def delay_bucket(delay: Column) -> Column:
    return (F.when(delay < 0, F.lit("early")).when(delay == 0, F.lit("on_time"))
            .when(delay <= 7, F.lit("late_1_7")).otherwise(F.lit("late_8_plus")))


def _score_stats(df: DataFrame, key: str) -> DataFrame:
    out = (df.groupBy(key)
           .agg(F.count(F.lit(1)).alias("num_reviews"), F.sum("review_score").alias("total"),
                F.count_if(F.col("review_score") <= 2).alias("low")))
    return out.select(key, F.col("num_reviews").cast("bigint"),
                      half_up_ratio("total", "num_reviews", 2).alias("mean_score"),
                      half_up_ratio("low", "num_reviews", 2, scale=100).alias("low_score_pct"))


def scored_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("review_score").isNotNull()).select("order_id", "review_score")


def review_score_by_delivery_delay(purchases: DataFrame, reviews: DataFrame,
                                   status: str = DELIVERED) -> DataFrame:
    orders = timed_deliveries(purchases, status).select(
        "order_id", delay_bucket(F.col("delay_days")).alias("delay_bucket"))
    return _score_stats(scored_reviews(reviews).join(orders, "order_id", "inner"), "delay_bucket")


def category_review_scores(purchases: DataFrame, lines: DataFrame, reviews: DataFrame,
                           status: str = DELIVERED) -> DataFrame:
    """Review scores of delivered orders per product category they contain."""
    delivered = purchases.filter(F.col("order_status") == F.lit(status)).select("order_id").distinct()
    categories = unique_lines(lines, "product_category").select("order_id", "product_category").distinct()
    per_order = categories.join(delivered, "order_id", "left_semi")
    pairs = per_order.join(scored_reviews(reviews), "order_id", "inner")
    return _score_stats(pairs, "product_category")


def order_value_histogram(values: DataFrame, width: int = 50, cap: int = 1000) -> DataFrame:
    """Orders per bin of ``width``; the last bin starts at ``cap`` and orders
    without a total have a null bin."""
    floor = F.floor(F.col("order_total") / width) * width
    bin_start = F.when(floor > cap, F.lit(cap)).otherwise(floor).cast("int")  # F.least would skip a null
    counts = values.groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("num_orders"))
    from pyspark.sql import Window

    counts = counts.withColumn("all", F.sum("num_orders").over(Window.partitionBy()))
    return counts.select("bin_start", F.col("num_orders").cast("bigint"),
                         half_up_ratio("num_orders", "all", 2, scale=100).alias("pct_of_orders"))


def review_response_times(reviews: DataFrame) -> DataFrame:
    answered = reviews.filter(F.col("review_score").isNotNull()
                              & F.col("review_answer_timestamp").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, review_creation_date, review_answer_timestamp)")
    out = (answered.groupBy("review_score")
           .agg(F.count(F.lit(1)).alias("num_reviews"),
                F.sum(micros.cast("decimal(38,0)")).alias("micros"),
                F.count_if(F.coalesce(F.col("review_comment").rlike(r"\S"), F.lit(False))).alias("commented")))
    return out.select("review_score", F.col("num_reviews").cast("bigint"),
                      half_up_ratio("micros", F.col("num_reviews") * F.lit(3_600_000_000), 2)
                      .alias("mean_hours"),
                      half_up_ratio("commented", "num_reviews", 2, scale=100).alias("with_comment_pct"))


def state_monthly_revenue(purchases: DataFrame, lines: DataFrame, buyers: DataFrame,
                          status: str = DELIVERED) -> DataFrame:
    per_customer = (delivered_with_revenue(purchases, lines, status)
                    .groupBy("customer_id", month_index(PURCHASE_TS).alias("month_idx"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue")))
    tagged = per_customer.join(buyer_states(buyers), "customer_id", "left")
    out = (tagged.groupBy("customer_state", "month_idx")
           .agg(F.sum("n").alias("num_orders"), F.count(F.lit(1)).alias("num_customers"),
                F.sum("revenue").alias("revenue")))
    return out.select("customer_state", month_label("month_idx").alias("order_month"),
                      F.col("num_orders").cast("bigint"), F.col("num_customers").cast("bigint"),
                      money("revenue").alias("revenue"))


def customer_order_summary(purchases: DataFrame, lines: DataFrame, reviews: DataFrame,
                           status: str = DELIVERED) -> DataFrame:
    orders = purchases.filter(F.col("customer_id").isNotNull()).dropDuplicates(["order_id"])
    totals = order_line_totals(lines).select("order_id", "order_total")
    review_stats = (scored_reviews(reviews).groupBy("order_id")
                    .agg(F.sum("review_score").alias("score_sum"), F.count(F.lit(1)).alias("score_n")))
    is_delivered = (F.col("order_status") == F.lit(status)) & F.col(PURCHASE_TS).isNotNull()
    joined = orders.join(totals, "order_id", "left").join(review_stats, "order_id", "left")
    out = (joined.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("num_orders"),
                F.count_if(is_delivered).alias("num_delivered"),
                F.min(F.when(is_delivered, F.col(PURCHASE_TS))).alias("first_delivered"),
                F.max(F.when(is_delivered, F.col(PURCHASE_TS))).alias("last_delivered"),
                F.sum(F.when(is_delivered, F.col("order_total"))).alias("revenue"),
                F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n")))
    return out.select("customer_id", F.col("num_orders").cast("bigint"),
                      F.col("num_delivered").cast("bigint"), "first_delivered", "last_delivered",
                      money(F.coalesce(F.col("revenue"), F.lit(0))).alias("revenue"),
                      half_up_ratio("score_sum", "score_n", 2).alias("mean_review_score"))


def order_sequence_numbers(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Gap-free numbers of delivered orders by purchase time: over the whole
    table and within each customer (a hot customer is split across ranges)."""
    orders = unique_orders(delivered_orders(purchases, status))
    numbered = add_row_number(orders, [PURCHASE_TS, "order_id"], "order_seq")
    numbered = add_row_number(numbered, [PURCHASE_TS, "order_id"], "customer_order_seq",
                              group_cols=["customer_id"])
    return numbered.select("order_id", "customer_id", "order_seq", "customer_order_seq")


def _pct_rows(df: DataFrame, metric: str, category: Column, places: int = 2) -> DataFrame:
    from pyspark.sql import Window

    counts = df.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("all", F.sum("n").over(Window.partitionBy()))
    return counts.select(F.lit(metric).alias("metric"), F.col("category").cast("string"),
                         half_up_ratio("n", "all", places, scale=100).alias("value"))


def dataset_profile(purchases: DataFrame, lines: DataFrame, payments: DataFrame,
                    reviews: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Headline rows ``metric, category, value`` (value half up, 2 places)."""
    orders = purchases.dropDuplicates(["order_id"])
    per_customer = (orders.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    one_time = per_customer.agg(
        F.lit("one_time_buyer_pct").alias("metric"), F.lit(None).cast("string").alias("category"),
        half_up_ratio(F.count_if(F.col("n") == 1), F.count(F.lit(1)), 2, scale=100).alias("value"))
    delivered = orders.filter(F.col("order_status") == F.lit(status))
    timed = delivered.filter(F.col(PURCHASE_TS).isNotNull() & F.col(DELIVERY).isNotNull())
    delivery = timed.agg(
        F.lit("mean_delivery_days").alias("metric"), F.lit(None).cast("string").alias("category"),
        half_up_ratio(F.sum(F.datediff(F.to_date(DELIVERY), F.to_date(PURCHASE_TS))),
                      F.count(F.lit(1)), 2).alias("value"))
    review_rows = scored_reviews(reviews).join(delivered.select("order_id"), "order_id", "left_semi")
    scores = _pct_rows(review_rows, "review_score_pct", F.col("review_score").cast("string"))
    categories = _pct_rows(unique_lines(lines, "product_category"), "category_pct", F.col("product_category"))
    pay_types = _pct_rows(payments, "payment_type_pct", F.col("payment_type"))
    return (one_time.unionByName(delivery).unionByName(scores)
            .unionByName(categories).unionByName(pay_types))
