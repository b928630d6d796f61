"""What customers buy next, what they buy again, and from whom.

Orders are followed per customer, so the guest account is left out.  No
analysis joins a customer's orders with each other in pairs: successive orders
meet by their number, and what follows a purchase is read from the next order alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rounding import half_up_ratio
from cohortlens.operators.churn import latest_date, numbered_orders
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, delivered_orders, unique_orders, without_guests
from cohortlens.session import materialize

RETURN_DAYS = 180


def next_category_transitions(purchases: DataFrame, lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``from_category, to_category, num_steps, next_pct, lift`` over steps from
    one delivered order to the same customer's next, both with lines.

    Few customers come back, so orders are paired before categories are looked up.
    """
    orders = materialize(numbered_orders(without_guests(purchases), status).select("customer_id", "seq", "order_id"), "numbered-orders")
    later = orders.select("customer_id", (F.col("seq") - 1).alias("seq"), F.col("order_id").alias("next_id"))
    # A struct keeps the null category, which a set would drop.
    held = lines.groupBy("order_id").agg(F.collect_set(F.struct("product_category")).alias("categories"))
    steps = (orders.join(later, ["customer_id", "seq"])
             .join(held.withColumnRenamed("categories", "bought"), "order_id")
             .join(held.select(F.col("order_id").alias("next_id"), F.col("categories").alias("bought_next")), "next_id"))
    steps = materialize(steps.select("bought", "bought_next"), "steps")

    def counted(name: str, *sides: str) -> DataFrame:
        rows = steps
        for side in sides:
            rows = rows.withColumn(side, F.explode(side))
        return rows.groupBy(*[F.col(s).product_category.alias(s) for s in sides]).agg(F.count("*").alias(name))

    pairs = counted("num_steps", "bought", "bought_next").alias("p")
    before, after = counted("num_from", "bought").alias("f"), counted("num_to", "bought_next").alias("t")
    rows = (pairs.join(before, F.col("p.bought").eqNullSafe(F.col("f.bought")))
            .join(after, F.col("p.bought_next").eqNullSafe(F.col("t.bought_next"))))
    all_steps = steps.agg(F.count("*")).scalar()
    return rows.select(
        F.col("p.bought").alias("from_category"), F.col("p.bought_next").alias("to_category"), "num_steps",
        half_up_ratio("num_steps", "num_from", 2, scale=100).alias("next_pct"),
        half_up_ratio(F.col("num_steps") * all_steps, F.col("num_from") * F.col("num_to"), 2).alias("lift"))


def order_offers(lines: DataFrame, offers: DataFrame, column: str) -> DataFrame:
    """Each order with each distinct product or seller of its lines, once."""
    sold = offers.filter(F.col(column).isNotNull()).select("order_item_id", column)
    return lines.select("order_item_id", "order_id").distinct().join(sold, "order_item_id").select("order_id", column).distinct()


def product_repurchase_rates(purchases: DataFrame, lines: DataFrame, offers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``product_id, num_customers, num_repeat_customers, num_repurchases,
    repurchase_pct, mean_gap_days``.

    The gaps between a customer's purchases of a product add up to the days from
    the first to the last, so neither a popular product nor a busy customer has
    to be sorted anywhere.
    """
    orders = unique_orders(delivered_orders(without_guests(purchases), status))
    bought = (orders.join(order_offers(lines, offers, "product_id"), "order_id")
              .groupBy("product_id", "customer_id")
              .agg(F.count("*").alias("n"), F.datediff(F.max(PURCHASE_TS), F.min(PURCHASE_TS)).alias("days")))
    totals = bought.groupBy("product_id").agg(
        F.count("*").alias("num_customers"), F.count_if(F.col("n") > 1).alias("num_repeat_customers"),
        F.sum(F.col("n") - 1).alias("num_repurchases"), F.sum("days").alias("days"))
    return totals.select("product_id", "num_customers", "num_repeat_customers", "num_repurchases",
                         half_up_ratio("num_repeat_customers", "num_customers", 2, scale=100).alias("repurchase_pct"),
                         half_up_ratio("days", "num_repurchases", 1).alias("mean_gap_days"))


def seller_return_rates(purchases: DataFrame, lines: DataFrame, offers: DataFrame, horizon: int = RETURN_DAYS,
                        status: str = DELIVERED) -> DataFrame:
    """Per seller: customers, those seen for ``horizon`` days since their first
    order with the seller, and how many of these bought again by then, from
    anyone (``num_returned``) and from the same seller (``num_returned_same``).
    """
    orders = materialize(numbered_orders(without_guests(purchases), status)
                         .select("customer_id", "seq", "order_id", "order_date"), "numbered-orders")
    later = orders.select("customer_id", (F.col("seq") - 1).alias("seq"), F.col("order_date").alias("next_date"))
    sold = (orders.join(later, ["customer_id", "seq"], "left")
            .join(order_offers(lines, offers, "seller_id"), "order_id"))
    # Two rows per customer and seller: the limit applies in each task, before the shuffle.
    turn = F.row_number().over(Window.partitionBy("seller_id", "customer_id").orderBy("seq"))
    firsts = (sold.withColumn("turn", turn).filter("turn <= 2").groupBy("seller_id", "customer_id")
              .agg(F.min("order_date").alias("first_date"), F.min_by("next_date", "seq").alias("next_date"),
                   F.max(F.when(F.col("turn") == 2, F.col("order_date"))).alias("same_date")))
    seen = F.datediff(latest_date(purchases, status), "first_date") >= horizon
    totals = firsts.groupBy("seller_id").agg(
        F.count("*").alias("num_customers"), F.count_if(seen).alias("num_eligible"),
        F.count_if(seen & (F.datediff("next_date", "first_date") <= horizon)).alias("num_returned"),
        F.count_if(seen & (F.datediff("same_date", "first_date") <= horizon)).alias("num_returned_same"))
    return totals.select("*", half_up_ratio("num_returned", "num_eligible", 2, scale=100).alias("return_pct"),
                         half_up_ratio("num_returned_same", "num_eligible", 2, scale=100).alias("same_seller_pct"))
