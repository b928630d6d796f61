"""Shared building blocks over orders and lines.

Conventions used by every analysis:

* A *delivered order* has ``order_status`` exactly equal to the delivered
  code (no trimming or recasing, so the filter reaches the Parquet scan) and a
  non-null customer and purchase time.
* Repeated rows of an order or a line are identical copies, so one row per
  ``order_id`` / ``order_item_id`` is kept.  Copies are removed with an
  aggregation, whose map-side partial step collapses even a very large group
  of copies before anything is shuffled.
* A line is worth ``price + freight_value``; a line with either part null adds
  nothing, and a total over no adding line is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIVERED = "delivered"
PURCHASE_TS = "order_purchase_timestamp"
#: The account of all guest checkouts: many people, so no customer to follow from order to order.
GUEST = "0" * 32


def delivered_orders(purchases: DataFrame, status: str = DELIVERED, *extra: str) -> DataFrame:
    """Rows of delivered orders (copies not yet removed): id, customer, time, and
    the columns named in ``extra``."""
    return (purchases
            .filter((F.col("order_status") == F.lit(status))
                    & F.col("customer_id").isNotNull()
                    & F.col(PURCHASE_TS).isNotNull())
            .select("order_id", "customer_id", PURCHASE_TS, *extra))


def without_guests(purchases: DataFrame, guest: str = GUEST) -> DataFrame:
    """Orders of customers who can be followed; the filter reaches the scan."""
    return purchases.filter(F.col("customer_id") != guest)


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``; the rows of an order are identical copies."""
    return orders.dropDuplicates(["order_id"])


def line_value(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    price = F.col(price) if isinstance(price, str) else price
    freight = F.col(freight) if isinstance(freight, str) else freight
    return price + freight


def unique_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """One row per line with its value: ``order_id, order_item_id, line_value``.

    ``extra`` names further line columns to keep (copies agree on them).
    """
    aggs = [F.max(line_value()).alias("line_value")] + [F.max(c).alias(c) for c in extra]
    return lines.groupBy("order_id", "order_item_id").agg(*aggs)


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per ``order_id`` of the line table: ``order_total`` and ``num_lines``.

    The result is hash-partitioned on ``order_id``, so a join to orders on
    that key needs no further shuffle of this side.
    """
    return (unique_lines(lines)
            .groupBy("order_id")
            .agg(F.sum("line_value").alias("order_total"),
                 F.count(F.lit(1)).alias("num_lines")))


def order_values(purchases: DataFrame, lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders that have a line: ``order_id, customer_id, order_ts,
    order_date, order_total`` (total null when no line adds)."""
    orders = unique_orders(delivered_orders(purchases, status))
    totals = order_line_totals(lines).select("order_id", "order_total")
    return (orders.join(totals, "order_id", "inner")
            .select("order_id", "customer_id",
                    F.col(PURCHASE_TS).alias("order_ts"),
                    F.to_date(PURCHASE_TS).alias("order_date"),
                    "order_total"))


def delivered_with_revenue(purchases: DataFrame, lines: DataFrame,
                           status: str = DELIVERED) -> DataFrame:
    """Every delivered order, with or without lines, and its line revenue.

    ``revenue`` is 0 when the order has no line or no line adds; used where
    orders without lines still count as activity.
    """
    orders = unique_orders(delivered_orders(purchases, status))
    totals = order_line_totals(lines).select("order_id", "order_total")
    return (orders.join(totals, "order_id", "left")
            .select("order_id", "customer_id", PURCHASE_TS,
                    F.coalesce(F.col("order_total"), F.lit(0).cast("decimal(18,2)")).alias("revenue")))


def clean_state(state: Column | str = "customer_state") -> Column:
    """A state code with surrounding spaces removed and upper-cased."""
    state = F.col(state) if isinstance(state, str) else state
    return F.upper(F.trim(state))


def buyer_states(buyers: DataFrame) -> DataFrame:
    """``customer_id, customer_state`` with the state cleaned; one row per id."""
    return (buyers.select("customer_id", clean_state().alias("customer_state"))
            .dropDuplicates(["customer_id"]))
