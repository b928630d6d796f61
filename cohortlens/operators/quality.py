"""Data-quality checks over the raw tables: repeated keys, orphans, payment
reconciliation, status spelling, delivery-time contradictions, column
profiles and validated loading.

Checks that count rows per key aggregate first (map-side partial counts) and
only then join, so a key repeated on a large share of rows is one row by the
time it meets the other table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, order_line_totals, unique_lines
from cohortlens.schemas import KEYS, TABLE_NAMES

# Order status values the marketplace writes.
KNOWN_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved")

# child table, child key, parent table, parent key
RELATIONS = (
    ("purchases.customer_id->buyers", "purchases", "customer_id", "buyers", "customer_id"),
    ("purchase_lines.order_id->purchases", "purchase_lines", "order_id", "purchases", "order_id"),
    ("payments.order_id->purchases", "payments", "order_id", "purchases", "order_id"),
    ("reviews.order_id->purchases", "reviews", "order_id", "purchases", "order_id"),
)


def key_text(table: str) -> Column:
    """The key of a row as text, e.g. ``order_id:2`` for a payment."""
    cols = KEYS[table]
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


def key_present(table: str) -> Column:
    cond = F.lit(True)
    for c in KEYS[table]:
        cond = cond & F.col(c).isNotNull()
    return cond


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, key_value, num_rows`` for keys on two or more rows."""
    parts = []
    for name in TABLE_NAMES:
        df = tables[name]
        parts.append(df.filter(key_present(name))
                     .groupBy(key_text(name).alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("num_rows"))
                     .filter(F.col("num_rows") > 1)
                     .select(F.lit(name).alias("table_name"), "key_value",
                             F.col("num_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``relation, key_value, num_rows``: child keys with no parent row."""
    parts = []
    for relation, child, ckey, parent, pkey in RELATIONS:
        counts = (tables[child].filter(F.col(ckey).isNotNull())
                  .groupBy(F.col(ckey).alias("key_value"))
                  .agg(F.count(F.lit(1)).alias("num_rows")))
        parents = tables[parent].select(F.col(pkey).alias("key_value")).distinct()
        parts.append(counts.join(parents, "key_value", "left_anti")
                     .select(F.lit(relation).alias("relation"), "key_value",
                             F.col("num_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_totals(lines: DataFrame) -> DataFrame:
    """What each order of the line table should be paid, whatever its status."""
    return order_line_totals(lines).select(
        "order_id", F.col("order_total").cast("decimal(38,2)").alias("payment_value"))


def payment_reconciliation(purchases: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not match their lines, or lack either."""
    orders = purchases.select("order_id").distinct()
    line_parts = (unique_lines(lines, "price", "freight_value")
                  .groupBy("order_id")
                  .agg((F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0)))
                       .alias("line_total")))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    joined = orders.join(line_parts, "order_id", "left").join(paid, "order_id", "left")
    issue = (F.when(F.col("line_total").isNull(), F.lit("no_lines"))
             .when(F.col("paid_total").isNull(), F.lit("no_payment"))
             .when(F.col("paid_total") != F.col("line_total"), F.lit("mismatch")))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("order_id",
                    F.col("line_total").cast("decimal(38,2)").alias("line_total"),
                    F.col("paid_total").cast("decimal(38,2)").alias("paid_total"),
                    (F.col("paid_total") - F.col("line_total")).cast("decimal(38,2)").alias("difference"),
                    "issue"))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [tables[n].agg(F.count(F.lit(1)).cast("bigint").alias("num_rows"))
             .select(F.lit(n).alias("table_name"), "num_rows") for n in TABLE_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def status_value_audit(purchases: DataFrame, known=KNOWN_STATUSES) -> DataFrame:
    """Every status spelling with its order count and whether it is clean."""
    orders = purchases.select("order_id", "order_status").distinct()
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).cast("bigint").alias("num_orders"))
    canonical = F.lower(strip_space("order_status"))
    return counts.select(
        "order_status", canonical.alias("canonical_status"), "num_orders",
        ((F.col("order_status") == canonical) & canonical.isin(list(known))).alias("is_canonical"))


def delivery_time_anomalies(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``order_id, issue, customer_id`` for contradictory delivery times."""
    orders = purchases.dropDuplicates(["order_id"])
    delivered = F.col("order_status") == F.lit(status)
    has_time = F.col("order_delivered_timestamp").isNotNull()
    issues = F.array(
        F.when(delivered & ~has_time, F.lit("no_delivery_time")),
        F.when(F.col("order_delivered_timestamp") < F.col(PURCHASE_TS), F.lit("delivered_before_purchase")),
        F.when(~delivered & has_time, F.lit("delivery_without_status")))
    return (orders.select("order_id", "customer_id", F.explode(issues).alias("issue"))
            .filter(F.col("issue").isNotNull())
            .select("order_id", "issue", "customer_id"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    Each column is grouped by itself: its scan reads that column alone, and equal
    values are combined in each task before anything is shuffled.
    """
    def of_column(name: str, column: str) -> DataFrame:
        values = tables[name].groupBy(F.col(column).alias("value")).count()
        return values.agg(F.sum("count").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("nulls"),
                          F.count("value").alias("num_distinct")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("num_rows"),
            F.coalesce("nulls", F.lit(0)).cast("bigint").alias("num_nulls"), "num_distinct")

    return reduce(DataFrame.unionByName, [of_column(name, c) for name in TABLE_NAMES for c in tables[name].columns])


def reject_reasons(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each raw table with a ``reject_reason`` column (null for valid rows).

    A row is rejected for a null key column, a purchase without customer or
    purchase time, or a line, payment or review whose order is in no
    purchases row.
    """
    order_ids = (tables["purchases"].filter(F.col("order_id").isNotNull())
                 .select("order_id").distinct().withColumn("_has_order", F.lit(True)))
    out = {}
    for name in TABLE_NAMES:
        df = tables[name]
        reason = F.when(~key_present(name), F.lit("null_key"))
        if name == "purchases":
            reason = (reason.when(F.col("customer_id").isNull(), F.lit("null_customer"))
                      .when(F.col(PURCHASE_TS).isNull(), F.lit("null_purchase_time")))
        if name in ("purchase_lines", "payments", "reviews"):
            df = df.join(order_ids, "order_id", "left")
            reason = reason.when(F.col("_has_order").isNull(), F.lit("unknown_order"))
        cols = tables[name].columns
        out[name] = df.select(*cols, reason.alias("reject_reason"))
    return out
