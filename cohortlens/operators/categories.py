"""Product categories made whole: missing and misspelled ones are taken from the
other lines of the same product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that count as white space, in a regular expression.
SPACE = r"\p{IsWhite_Space}"


def clean_category(category: Column | str) -> Column:
    """Lower case, no white space at the ends, and one ``_`` for each run of white
    space, ``_`` and ``-``; null if nothing is left."""
    category = F.col(category) if isinstance(category, str) else category
    trimmed = F.regexp_replace(F.lower(category), f"^{SPACE}+|{SPACE}+$", "")
    return F.nullif(F.regexp_replace(trimmed, f"[{SPACE}_-]+", "_"), F.lit(""))


def product_categories(sold: DataFrame) -> DataFrame:
    """``product_id, category``: the clean category that most of a product's lines
    have, the first by code point among equals.  Lines are counted per product and
    category first, so a popular product stays small."""
    counted = (sold.filter("product_id is not null and clean is not null")
               .groupBy("product_id", "clean").agg(F.count("*").alias("n")))
    return counted.groupBy("product_id").agg(F.min(F.struct(-F.col("n"), "clean"))["clean"].alias("category"))


def repair_categories(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Every line once, its ``product_category`` repaired, with ``old_category`` as
    it was and ``change``: 'unknown' without any category, 'filled' where it was
    missing, 'same', 'respelled' to its clean form, or 'replaced' by the product's.

    A line without a product, or whose product has no category, gets its own clean form.
    """
    sold = (lines.dropDuplicates(["order_item_id"]).withColumn("clean", clean_category("product_category"))
            .join(offers.select("order_item_id", "product_id"), "order_item_id", "left"))
    new, old = F.col("new"), F.col("product_category")
    change = (F.when(new.isNull(), "unknown").when(F.col("clean").isNull(), "filled").when(new == old, "same")
              .when(new == F.col("clean"), "respelled").otherwise("replaced"))
    repaired = (sold.join(product_categories(sold), "product_id", "left").withColumn("new", F.coalesce("category", "clean"))
                .withColumns({"change": change, "old_category": old}).withColumn("product_category", new))
    return repaired.select(*lines.columns, "old_category", "change")
