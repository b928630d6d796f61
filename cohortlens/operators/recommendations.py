"""Products to offer each customer next, and how such offers did.

Customers lean towards products they bought before, so these come first, and
the best sellers fill the rest.  The best sellers of a customer's categories
were tried between the two and sold less than those of the whole shop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rounding import half_up_ratio
from cohortlens.operators.baskets import order_offers
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, delivered_orders, unique_orders, without_guests
from cohortlens.session import materialize

OFFERS = 10
HORIZON_DAYS = 180


def product_purchases(purchases: DataFrame, lines: DataFrame, offers: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS,
                      status: str = DELIVERED) -> DataFrame:
    """``customer_id, product_id, times, last_day, later``: orders with the product up to
    the cutoff and the date of the last, and whether one followed in the horizon after it."""
    orders = unique_orders(delivered_orders(without_guests(purchases), status)).withColumn("day", F.to_date(PURCHASE_TS))
    past, end = F.col("day") <= F.lit(cutoff), F.date_add(F.lit(cutoff), horizon)
    return (orders.filter(F.col("day") <= end).join(order_offers(lines, offers, "product_id"), "order_id")
            .groupBy("customer_id", "product_id")
            .agg(F.count_if(past).alias("times"), F.max(F.when(past, F.col("day"))).alias("last_day"), F.max(~past).alias("later")))


def _best_sellers(past: DataFrame, size: int) -> DataFrame:
    """One row with the list ``best`` of the most sold products."""
    sold = past.groupBy("product_id").agg(F.sum("times").alias("sold"))
    top = sold.orderBy(F.desc("sold"), "product_id").limit(size)
    return top.agg(F.collect_list(F.struct("product_id", "sold")).alias("best"))


def best_for_everyone(past: DataFrame, size: int = OFFERS) -> DataFrame:
    """Each customer with each of the most sold products: ``customer_id, product_id, sold``."""
    return past.select("customer_id").distinct().withColumn("best", _best_sellers(past, size).scalar()).select("customer_id", F.inline("best"))


def recommend_products(bought: DataFrame, size: int = OFFERS) -> DataFrame:
    """``customer_id, offer_rank, product_id`` from ``product_purchases``: ``size``
    offers for every customer with a product, or as many as there are products.

    A customer's own products are ordered by how often and how lately they bought
    them.  Only purchases up to the cutoff play a part.
    """
    past = bought.filter("times > 0")
    found = past.select("customer_id", "product_id", "times", "last_day").unionByName(best_for_everyone(past, size), True)
    offers = found.groupBy("customer_id", "product_id").agg(F.max("times").alias("times"), F.max("last_day").alias("last_day"), F.max("sold").alias("sold"))
    order = [F.desc_nulls_last(c) for c in ("times", "last_day", "sold")]
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(*order, "product_id"))
    return offers.withColumn("offer_rank", rank).filter(F.col("offer_rank") <= size).select("customer_id", "offer_rank", "product_id")


def with_outcome(offers: DataFrame, bought: DataFrame) -> DataFrame:
    """``offers`` with ``bought_later``: whether the customer bought the product in
    the horizon after the cutoff."""
    later = bought.filter("later").select("customer_id", "product_id", F.lit(True).alias("bought_later"))
    return offers.join(later, ["customer_id", "product_id"], "left").withColumn("bought_later", F.coalesce("bought_later", F.lit(False)))


def product_recommendations(purchases: DataFrame, lines: DataFrame, offers: DataFrame, cutoff: dt.date, size: int = OFFERS) -> DataFrame:
    """The offers as of ``cutoff`` with what became of them: ``customer_id, offer_rank, product_id, bought_later``."""
    bought = materialize(product_purchases(purchases, lines, offers, cutoff), "product-purchases")
    return with_outcome(recommend_products(bought, size), bought).select("customer_id", "offer_rank", "product_id", "bought_later")


def offer_hit_rates(purchases: DataFrame, lines: DataFrame, offers: DataFrame, cutoff: dt.date, size: int = OFFERS) -> DataFrame:
    """``method, num_offers, num_bought, bought_pct``: the share of offers bought
    later, beside that of offering everyone the best sellers."""
    bought = materialize(product_purchases(purchases, lines, offers, cutoff), "product-purchases")
    same = best_for_everyone(bought.filter("times > 0"), size)
    both = (recommend_products(bought, size).select(F.lit("own offers").alias("method"), "customer_id", "product_id")
            .unionAll(same.select(F.lit("best sellers"), "customer_id", "product_id")))
    totals = with_outcome(both, bought).groupBy("method").agg(F.count("*").alias("num_offers"), F.count_if("bought_later").alias("num_bought"))
    return totals.select("*", half_up_ratio("num_bought", "num_offers", 3, scale=100).alias("bought_pct"))
