"""What was known of each customer at given dates, and whether they came back:
the table that churn models are trained and tested on.

Everything known is filed under the first snapshot that could know it: an order
by its purchase date, a late delivery by its delivery date, a review by its
answer date.  Each customer is summed per snapshot first, so a busy customer adds
one row per snapshot and no more, and nothing that came after a snapshot can leak
into its features.  What was known is stored once for all snapshots until something
new came; the rows of each snapshot are read from there and moved no more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rounding import money
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, delivered_orders, order_line_totals, unique_orders
from cohortlens.session import materialize

HORIZON_DAYS = 180
#: Stored rows that one task reads for a snapshot.
TASK_ROWS = 1_000_000


def customer_features(purchases: DataFrame, lines: DataFrame, reviews: DataFrame, dates: Sequence[dt.date],
                      horizon: int = HORIZON_DAYS, status: str = DELIVERED) -> DataFrame:
    """One row per date and customer with a delivered order by then: days since the
    first and last order, orders, spend, late deliveries, mean review score, and
    ``returned``: whether another order followed within ``horizon`` days, null where
    the orders do not reach that far."""
    dates = sorted(set(dates))

    def known(day: Column) -> Column:
        """Index of the first snapshot on or after ``day``."""
        return reduce(add, [(day > F.lit(d)).cast("int") for d in dates])

    ordered, arrived = F.to_date(PURCHASE_TS), F.to_date("order_delivered_timestamp")
    late = F.when(arrived > F.to_date("order_estimated_delivery_date"), F.greatest(arrived, ordered))
    orders = unique_orders(delivered_orders(purchases, status, "order_delivered_timestamp", "order_estimated_delivery_date"))
    orders = materialize(orders.join(order_line_totals(lines), "order_id", "left")
                         .select("order_id", "customer_id", ordered.alias("day"), "order_total", late.alias("late_day")), "dated-orders")
    scores = (reviews.filter("review_score is not null and review_answer_timestamp is not null")
              .select("order_id", "review_score", F.to_date("review_answer_timestamp").alias("answered"))
              .join(orders, "order_id")
              .select("customer_id", known(F.greatest("answered", "day")).alias("known"), "review_score"))
    facts = (orders.select("customer_id", known(F.col("day")).alias("known"), "day", "order_total")
             .unionByName(orders.filter("late_day is not null").select("customer_id", known(F.col("late_day")).alias("known"), "late_day"), True)
             .unionByName(scores, True))
    news = facts.groupBy("customer_id", "known").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.count("day").alias("orders"), F.sum("order_total").alias("spend"),
        F.count("late_day").alias("late"), F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))
    so_far = Window.partitionBy("customer_id").orderBy("known")
    later = so_far.rowsBetween(1, Window.unboundedFollowing)
    spans = materialize(news.select(
        "customer_id", "known", (F.lead("known", 1, len(dates)).over(so_far) - 1).alias("until"),
        F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last"), F.min("first").over(later).alias("next"),
        *[F.sum(total).over(so_far).alias(total) for total in ("orders", "spend", "late", "score", "scores")])
        .filter((F.col("known") < len(dates)) & (F.col("orders") > 0)), "known-features")
    final_day = orders.agg(F.max("day")).first()[0]
    tasks = 1 + spans.count() // TASK_ROWS

    def snapshot(at: int, date: dt.date) -> DataFrame:
        day, end = F.lit(date), date + dt.timedelta(days=horizon)
        returned = F.coalesce(F.col("next") <= F.lit(end), F.lit(False)) if final_day and end <= final_day else F.lit(None).cast("boolean")
        since = lambda column: F.datediff(day, column).cast("bigint")
        return spans.coalesce(tasks).filter(F.lit(at).between(F.col("known"), F.col("until"))).select(
            day.alias("snapshot_date"), "customer_id", since("first").alias("days_since_first"), since("last").alias("days_since_last"),
            F.col("orders").alias("num_orders"), money(F.coalesce("spend", F.lit(0))).alias("spend"), F.col("late").alias("num_late"),
            (F.col("score") / F.nullif("scores", F.lit(0))).alias("mean_score"), returned.alias("returned"))

    return reduce(DataFrame.unionAll, [snapshot(at, date) for at, date in enumerate(dates)])
