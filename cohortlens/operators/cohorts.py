"""Monthly cohorts of customers and their activity by month offset.

A customer's cohort is the calendar month of their first delivered order.
An order's period is the number of calendar-month boundaries between the
cohort month and the order's month.

Most cohort results count *distinct customers per month*, so they start from
the distinct ``(customer, month)`` pairs of delivered orders.  The aggregation
that forms these pairs collapses a customer's many orders map-side, so even a
placeholder account holding a large share of all orders leaves at most one
row per month and map task; the per-customer window that finds the cohort
then sees at most one row per month of data for any customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.calendar import month_index, month_label, month_label_of, week_index, week_start
from cohortlens.functions.rounding import cents, half_up_decimal, half_up_ratio, money
from cohortlens.operators.orders import (DELIVERED, PURCHASE_TS, delivered_orders,
                                         delivered_with_revenue, unique_orders)
from cohortlens.session import materialize

MAX_PERIOD = 6


def customer_months(purchases: DataFrame, status: str = DELIVERED,
                    period_index=month_index) -> DataFrame:
    """Distinct ``customer_id, month_idx`` of delivered orders, with the
    customer's ``cohort_idx`` (their earliest month).  ``period_index`` maps
    a purchase time to a calendar period; weeks work the same way."""
    pairs = (delivered_orders(purchases, status)
             .select("customer_id", period_index(PURCHASE_TS).alias("month_idx"))
             .distinct())
    return pairs.withColumn(
        "cohort_idx", F.min("month_idx").over(Window.partitionBy("customer_id")))


def first_purchase(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``customer_id, first_order_date, cohort_month`` per delivered buyer."""
    first = (delivered_orders(purchases, status)
             .groupBy("customer_id")
             .agg(F.min(PURCHASE_TS).alias("first_ts")))
    return first.select("customer_id", F.to_date("first_ts").alias("first_order_date"),
                        month_label_of("first_ts").alias("cohort_month"))


def customer_cohorts(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``customer_id, cohort_idx`` per delivered buyer."""
    return (delivered_orders(purchases, status)
            .groupBy("customer_id")
            .agg(F.min(month_index(PURCHASE_TS)).alias("cohort_idx")))


def order_periods(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``order_id, customer_id, cohort_month, order_month, period_number`` per
    delivered order.  The cohorts are written once, so the join is a plain one
    of two tables, in which adaptive execution splits a customer with very many
    orders."""
    orders = unique_orders(delivered_orders(purchases, status))
    cohorts = materialize(customer_cohorts(purchases, status), "cohorts")
    return (orders.join(cohorts, "customer_id")
            .select("order_id", "customer_id",
                    month_label("cohort_idx").alias("cohort_month"),
                    month_label_of(PURCHASE_TS).alias("order_month"),
                    (month_index(PURCHASE_TS) - F.col("cohort_idx")).alias("period_number")))


def cohort_sizes(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``cohort_month, num_customers``."""
    return (customer_cohorts(purchases, status)
            .groupBy("cohort_idx").agg(F.count(F.lit(1)).alias("num_customers"))
            .select(month_label("cohort_idx").alias("cohort_month"), "num_customers"))


def activity_grid(purchases: DataFrame, status: str = DELIVERED,
                  period_index=month_index) -> DataFrame:
    """``cohort_idx, period_number, num_active_customers`` for every cell with
    a buyer.  A customer counts once per period; no upper cut."""
    months = customer_months(purchases, status, period_index)
    return (months.groupBy("cohort_idx", (F.col("month_idx") - F.col("cohort_idx")).alias("period_number"))
            .agg(F.count(F.lit(1)).alias("num_active_customers")))


def cohort_activity(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``cohort_month, period_number, num_active_customers`` over all periods."""
    return activity_grid(purchases, status).select(
        month_label("cohort_idx").alias("cohort_month"),
        F.col("period_number").cast("bigint"),
        F.col("num_active_customers").cast("bigint"))


def _with_cohort_size(grid: DataFrame) -> DataFrame:
    """Attach the period-0 count as ``cohort_size``.  Every cohort member is
    active in period 0, so it is the cohort size; the grid is small
    (cohorts x periods), so a window per cohort is cheap."""
    w = Window.partitionBy("cohort_idx")
    return grid.withColumn(
        "cohort_size",
        F.max(F.when(F.col("period_number") == 0, F.col("num_active_customers"))).over(w))


def cohort_retention(purchases: DataFrame, status: str = DELIVERED,
                     max_period: int = MAX_PERIOD) -> DataFrame:
    """Sparse retention grid for periods 0 to ``max_period``:
    ``cohort_month, period_number, num_active_customers, cohort_size,
    retention_pct`` (half up to 2 places)."""
    grid = _with_cohort_size(activity_grid(purchases, status)) \
        .filter(F.col("period_number").between(0, max_period))
    return retention_columns(grid)


MAX_WEEK = 12


def cohort_retention_weekly(purchases: DataFrame, status: str = DELIVERED,
                            max_period: int = MAX_WEEK) -> DataFrame:
    """Weekly cohort retention for offsets 0 to ``max_period`` weeks:
    ``cohort_week`` (the Monday opening the week of the first delivered
    order), ``period_number`` (Monday-to-Sunday weeks crossed since), active
    buyers, cohort size and ``retention_pct`` half up to 2 places.  The grid
    is sparse like the monthly one; weeks suit campaigns that move faster
    than a month."""
    grid = _with_cohort_size(activity_grid(purchases, status, week_index)) \
        .filter(F.col("period_number").between(0, max_period))
    return grid.select(
        week_start("cohort_idx").alias("cohort_week"),
        F.col("period_number").cast("bigint"),
        F.col("num_active_customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        half_up_ratio("num_active_customers", "cohort_size", 2, scale=100).alias("retention_pct"))


def retention_columns(grid: DataFrame) -> DataFrame:
    return grid.select(
        month_label("cohort_idx").alias("cohort_month"),
        F.col("period_number").cast("bigint"),
        F.col("num_active_customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        half_up_ratio("num_active_customers", "cohort_size", 2, scale=100).alias("retention_pct"))


def _last_month_idx(purchases: DataFrame, status: str) -> object:
    """Month index of the latest delivered purchase, as a scalar subquery."""
    return (delivered_orders(purchases, status)
            .agg(F.max(month_index(PURCHASE_TS))).scalar())


def _dense_cells(cohorts: DataFrame, last_idx, max_period: int, first_period: int = 0) -> DataFrame:
    """Every (cohort, period) with period in [first, max] whose month is not
    after the last month.  Cohorts are few (one per month of data)."""
    periods = F.sequence(F.lit(first_period), F.lit(max_period))
    return (cohorts.select("cohort_idx", "cohort_size", F.explode(periods).alias("period_number"))
            .filter(F.col("cohort_idx") + F.col("period_number") <= last_idx))


def cohort_retention_dense(purchases: DataFrame, status: str = DELIVERED,
                           max_period: int = MAX_PERIOD) -> DataFrame:
    """Retention grid with every period 0 to ``max_period`` up to the last
    month of data, zero where nobody returned."""
    grid = activity_grid(purchases, status).filter(F.col("period_number").between(0, max_period))
    sizes = (grid.filter(F.col("period_number") == 0)
             .select("cohort_idx", F.col("num_active_customers").alias("cohort_size")))
    cells = _dense_cells(sizes, _last_month_idx(purchases, status), max_period)
    dense = (cells.join(grid, ["cohort_idx", "period_number"], "left")
             .withColumn("num_active_customers",
                         F.coalesce(F.col("num_active_customers"), F.lit(0).cast("bigint"))))
    return retention_columns(dense)


def cumulative_cohort_retention(purchases: DataFrame, status: str = DELIVERED,
                                max_period: int = MAX_PERIOD) -> DataFrame:
    """Share of each cohort back at least once within periods 1..k."""
    months = customer_months(purchases, status)
    sizes = (months.filter(F.col("month_idx") == F.col("cohort_idx"))
             .groupBy("cohort_idx").agg(F.count(F.lit(1)).alias("cohort_size")))
    first_return = (months.filter(F.col("month_idx") > F.col("cohort_idx"))
                    .groupBy("customer_id", "cohort_idx")
                    .agg(F.min(F.col("month_idx") - F.col("cohort_idx")).alias("first_period"))
                    .filter(F.col("first_period") <= max_period)
                    .groupBy("cohort_idx", "first_period")
                    .agg(F.count(F.lit(1)).alias("returned")))
    cells = _dense_cells(sizes, _last_month_idx(purchases, status), max_period, first_period=1)
    joined = cells.join(first_return.withColumnRenamed("first_period", "period_number"),
                        ["cohort_idx", "period_number"], "left")
    w = (Window.partitionBy("cohort_idx").orderBy("period_number")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = joined.withColumn("num_returned_customers",
                            F.sum(F.coalesce(F.col("returned"), F.lit(0))).over(w))
    return cum.select(
        month_label("cohort_idx").alias("cohort_month"),
        F.col("period_number").cast("bigint"),
        F.col("num_returned_customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        half_up_ratio("num_returned_customers", "cohort_size", 2, scale=100)
        .alias("cumulative_retention_pct"))


def customer_month_revenue(purchases: DataFrame, lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``customer_id, month_idx, revenue, num_orders, cohort_idx``: delivered
    orders (with or without lines) summed per customer and month.  The
    aggregation runs before any per-customer step, so a hot customer adds at
    most one row per month."""
    per_month = (delivered_with_revenue(purchases, lines, status)
                 .groupBy("customer_id", month_index(PURCHASE_TS).alias("month_idx"))
                 .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("num_orders")))
    return per_month.withColumn(
        "cohort_idx", F.min("month_idx").over(Window.partitionBy("customer_id")))


def _order_revenue_by_period(purchases: DataFrame, lines: DataFrame, status: str) -> DataFrame:
    """``cohort_idx, period_number, revenue`` summed over delivered orders."""
    return (customer_month_revenue(purchases, lines, status)
            .groupBy("cohort_idx", (F.col("month_idx") - F.col("cohort_idx")).alias("period_number"))
            .agg(F.sum("revenue").alias("revenue")))


def cohort_revenue_retention(purchases: DataFrame, lines: DataFrame, status: str = DELIVERED,
                             max_period: int = MAX_PERIOD) -> DataFrame:
    """Revenue per cohort and period 0..max, and its share of period 0."""
    rev = _order_revenue_by_period(purchases, lines, status) \
        .filter(F.col("period_number").between(0, max_period))
    w = Window.partitionBy("cohort_idx")
    rev = rev.withColumn("base", F.max(F.when(F.col("period_number") == 0, F.col("revenue"))).over(w))
    return rev.select(
        month_label("cohort_idx").alias("cohort_month"),
        F.col("period_number").cast("bigint"),
        money("revenue").alias("revenue"),
        half_up_ratio(cents("revenue"), cents("base"), 2, scale=100).alias("revenue_pct"))


def cohort_lifetime_value(purchases: DataFrame, lines: DataFrame, status: str = DELIVERED,
                          max_period: int = MAX_PERIOD) -> DataFrame:
    """Cumulative revenue per cohort customer by period 0..max."""
    rev = _order_revenue_by_period(purchases, lines, status) \
        .filter(F.col("period_number").between(0, max_period))
    sizes = (customer_cohorts(purchases, status)
             .groupBy("cohort_idx").agg(F.count(F.lit(1)).alias("cohort_size")))
    cells = _dense_cells(sizes, _last_month_idx(purchases, status), max_period)
    joined = cells.join(rev, ["cohort_idx", "period_number"], "left")
    w = (Window.partitionBy("cohort_idx").orderBy("period_number")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = joined.withColumn(
        "cumulative_revenue",
        F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(18,2)"))).over(w))
    return cum.select(
        month_label("cohort_idx").alias("cohort_month"),
        F.col("period_number").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        money("cumulative_revenue").alias("cumulative_revenue"),
        half_up_decimal(cents("cumulative_revenue"), "cohort_size").alias("revenue_per_customer"))


def monthly_active_buyers(purchases: DataFrame, lines: DataFrame,
                          status: str = DELIVERED) -> DataFrame:
    """Per calendar month: active, new and returning buyers, orders, revenue."""
    months = customer_months(purchases, status)
    buyers = (months.groupBy("month_idx")
              .agg(F.count(F.lit(1)).alias("active_customers"),
                   F.count_if(F.col("month_idx") == F.col("cohort_idx")).alias("new_customers")))
    orders = (delivered_with_revenue(purchases, lines, status)
              .groupBy(month_index(PURCHASE_TS).alias("month_idx"))
              .agg(F.count(F.lit(1)).alias("num_orders"), F.sum("revenue").alias("revenue")))
    return (buyers.join(orders, "month_idx", "inner")
            .select(month_label("month_idx").alias("order_month"),
                    F.col("active_customers").cast("bigint"),
                    F.col("new_customers").cast("bigint"),
                    (F.col("active_customers") - F.col("new_customers")).cast("bigint")
                    .alias("returning_customers"),
                    F.col("num_orders").cast("bigint"),
                    money("revenue").alias("revenue")))


def one_time_buyer_share(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per cohort: customers with exactly one delivered order."""
    per_customer = (unique_orders(delivered_orders(purchases, status))
                    .groupBy("customer_id")
                    .agg(F.min(month_index(PURCHASE_TS)).alias("cohort_idx"),
                         F.count(F.lit(1)).alias("num_orders")))
    grouped = (per_customer.groupBy("cohort_idx")
               .agg(F.count(F.lit(1)).alias("cohort_size"),
                    F.count_if(F.col("num_orders") == 1).alias("one_time_customers")))
    return grouped.select(
        month_label("cohort_idx").alias("cohort_month"),
        F.col("cohort_size").cast("bigint"),
        F.col("one_time_customers").cast("bigint"),
        half_up_ratio("one_time_customers", "cohort_size", 1, scale=100).alias("one_time_pct"))


def cohort_retention_by_state(purchases: DataFrame, buyers: DataFrame,
                              status: str = DELIVERED, max_period: int = MAX_PERIOD) -> DataFrame:
    """Retention grid split by the buyer's cleaned state (null if unknown)."""
    from cohortlens.operators.orders import buyer_states

    months = customer_months(purchases, status)
    states = buyer_states(buyers)
    cells = (months.filter((F.col("month_idx") - F.col("cohort_idx")).between(0, max_period))
             .join(states, "customer_id", "left")
             .groupBy("customer_state", "cohort_idx",
                      (F.col("month_idx") - F.col("cohort_idx")).alias("period_number"))
             .agg(F.count(F.lit(1)).alias("num_active_customers")))
    w = Window.partitionBy("customer_state", "cohort_idx")
    cells = cells.withColumn(
        "cohort_size",
        F.max(F.when(F.col("period_number") == 0, F.col("num_active_customers"))).over(w))
    return cells.select(
        "customer_state",
        month_label("cohort_idx").alias("cohort_month"),
        F.col("period_number").cast("bigint"),
        F.col("num_active_customers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
        half_up_ratio("num_active_customers", "cohort_size", 2, scale=100).alias("retention_pct"))
