"""The flow of the active customer base from month to month.

A customer is active for some days after each delivered order.  Only the ends
of months are looked at, so an order covers a range of month ends, and ranges that
meet or overlap merge into one stay.  A stay adds a customer in its first month
and loses them in the month after its last; running sums of these few numbers
give every month's counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.calendar import month_index, month_label
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, delivered_orders

ACTIVE_DAYS = 90


def active_stays(purchases: DataFrame, active_days: int = ACTIVE_DAYS, status: str = DELIVERED) -> DataFrame:
    """``customer_id, first_month, last_month, is_first`` (month indexes): each
    unbroken run of month ends at which a customer is active.

    A customer's orders are first reduced to the latest of each month, which
    reaches furthest, so the window sees one row per month at most.  With 30
    active days or more, every order counts at the end of its own month.
    """
    if active_days < 30:
        raise ValueError("active_days must be 30 or more")
    latest = (delivered_orders(purchases, status)
              .groupBy("customer_id", month_index(PURCHASE_TS).alias("month"))
              .agg(F.max(F.to_date(PURCHASE_TS)).alias("day")))
    # The last month end in reach lies in the month before the day after the reach.
    covered = latest.select("customer_id", "month", (month_index(F.date_add("day", active_days + 1)) - 1).alias("until"))
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    breaks = F.coalesce(F.col("month") > F.lag("until").over(by_customer) + 1, F.lit(True))
    return (covered.withColumn("starts", breaks)
            .withColumn("stay", F.count_if("starts").over(by_customer))
            .groupBy("customer_id", "stay").agg(F.min("month").alias("first_month"), F.max("until").alias("last_month"))
            .select("customer_id", "first_month", "last_month", (F.col("stay") == 1).alias("is_first")))


def customer_base_flow(purchases: DataFrame, active_days: int = ACTIVE_DAYS, status: str = DELIVERED) -> DataFrame:
    """``month, opening_active, new_customers, won_back, lapsed, closing_active``.

    One row per month from the first to the last with a delivered order in which
    any count is above zero.
    """
    stays = active_stays(purchases, active_days, status)
    events = F.explode(F.array(
        F.struct(F.col("first_month").alias("month"), F.col("is_first").cast("int").alias("new"),
                 (~F.col("is_first")).cast("int").alias("back"), F.lit(0).alias("lost")),
        F.struct((F.col("last_month") + 1).alias("month"), F.lit(0).alias("new"), F.lit(0).alias("back"), F.lit(1).alias("lost"))))
    changes = (stays.select(events.alias("e")).groupBy("e.month")
               .agg(F.sum("e.new").alias("new_customers"), F.sum("e.back").alias("won_back"), F.sum("e.lost").alias("lapsed")))
    span = delivered_orders(purchases, status).agg(F.min(month_index(PURCHASE_TS)).alias("a"), F.max(month_index(PURCHASE_TS)).alias("b"))
    months = span.filter("a is not null").select(F.explode(F.sequence("a", "b")).alias("month"))
    # From here on there is one row per month.
    filled = months.join(changes, "month", "left").fillna(0)
    growth = F.col("new_customers") + F.col("won_back") - F.col("lapsed")
    flow = filled.withColumn("closing_active", F.sum(growth).over(Window.orderBy("month")))
    flow = flow.withColumn("opening_active", F.col("closing_active") - growth)
    counts = ["opening_active", "new_customers", "won_back", "lapsed", "closing_active"]
    return flow.filter(F.greatest(*counts) > 0).select(month_label("month").alias("month"), *[F.col(c).cast("bigint").alias(c) for c in counts])
