"""Jobs on what customers buy next and again, per category, product and seller."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import baskets, recommendations
from cohortlens.sources.tables import read_table

CUTOFF = dt.date(2020, 9, 30)


def next_category_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which categories follow each category in a customer's next order."""
    return baskets.next_category_transitions(read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines"))


def product_repurchase_rates(spark: SparkSession, root: str) -> DataFrame:
    """How many of each product's customers buy it again, and after how many days."""
    return baskets.product_repurchase_rates(*[read_table(spark, root, t) for t in ("purchases", "purchase_lines", "line_offers")])


def seller_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """How many of each seller's customers buy again within 180 days, from anyone and from the seller."""
    return baskets.seller_return_rates(*[read_table(spark, root, t) for t in ("purchases", "purchase_lines", "line_offers")])


def product_recommendations(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    """Ten products to offer each customer after ``cutoff``, and whether they bought them."""
    return recommendations.product_recommendations(*[read_table(spark, root, t) for t in ("purchases", "purchase_lines", "line_offers")], cutoff)


def offer_hit_rates(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    """The share of these offers that was bought, beside that of the best sellers for everyone."""
    return recommendations.offer_hit_rates(*[read_table(spark, root, t) for t in ("purchases", "purchase_lines", "line_offers")], cutoff)
