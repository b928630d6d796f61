"""Order tables that may leave the house: short ids in place of real keys, and
customers erased on request.

Both jobs write whole tables to a new folder and leave their input alone, so a
rerun after a stop starts over and completes.  Tables meet ids and requests by
joins on the key; adaptive execution splits a key that holds a large share of a
table, as the guest account does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ranking import add_row_number
from cohortlens.session import materialize
from cohortlens.sources.tables import table_path
from cohortlens.sources.writers import write_result

#: For each id column: what it identifies, and the form of its short ids.  Longer numbers keep all their digits.
SHORT_IDS = {"customer_id": ("customer", "C%06d"), "order_id": ("order", "O%07d")}


def short_ids(ids: DataFrame, pattern: str) -> DataFrame:
    """``source_id, short_id, num_rows``: the distinct non-null ids of a one-column
    table, numbered from 1 in the order of their code points."""
    counted = ids.toDF("source_id").filter("source_id is not null").groupBy("source_id").agg(F.count("*").alias("num_rows"))
    return (add_row_number(counted, ["source_id"], "number")
            .select("source_id", F.format_string(pattern, "number").alias("short_id"), "num_rows"))


def _replace_ids(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    known = keys.select(F.col("source_id").alias(column), F.col("short_id").alias("_short_id"))
    return table.join(known, column, "left").drop(column).withColumnRenamed("_short_id", column).select(*table.columns)


def release_with_short_ids(tables: dict[str, DataFrame], output: str, keys_output: str) -> DataFrame:
    """Write ``tables`` to ``output`` with short ids, and the key lists to
    ``keys_output``, which is not to be released.

    Returns ``id_kind, source_id, short_id, num_rows``: every id, and the rows
    that hold it.  An id gets the same short id in every table, whether or not
    the table it refers to has it; nulls, repeated rows and other columns stay.
    """
    keys = {}
    for column, (kind, pattern) in SHORT_IDS.items():
        ids = reduce(DataFrame.unionAll, [t.select(column) for t in tables.values() if column in t.columns])
        keys[column] = write_result(short_ids(ids, pattern).select(F.lit(kind).alias("id_kind"), "*"), f"{keys_output}/{kind}")
    for name, table in tables.items():
        for column in keys:
            if column in table.columns:
                table = _replace_ids(table, column, keys[column])
        table.write.mode("overwrite").parquet(table_path(output, name))
    return reduce(DataFrame.unionAll, keys.values())


def erase_customers(tables: dict[str, DataFrame], requests: DataFrame, output: str) -> DataFrame:
    """Write ``tables`` to ``output`` without the customers of ``requests``, their
    orders, and what belongs to these: lines with their offers, payments and reviews.

    Returns ``table_name, rows_before, rows_erased, rows_left`` with repeated rows
    counted.  Rows that refer to missing ones stay, as do null ids.
    """
    asked = materialize(requests.select("customer_id").distinct(), "erasure-requests")
    orders = materialize(tables["purchases"].join(asked, "customer_id", "left_semi").select("order_id").distinct(), "erased-orders")
    items = materialize(tables["purchase_lines"].join(orders, "order_id", "left_semi").select("order_item_id").distinct(), "erased-lines")
    erased = {"buyers": asked, "purchases": asked, "purchase_lines": orders, "payments": orders, "reviews": orders, "line_offers": items}
    rows = []
    for name, gone in erased.items():
        kept = write_result(tables[name].join(gone, gone.columns, "left_anti").select(*tables[name].columns), table_path(output, name))
        if gone is asked and not kept.join(asked, "customer_id", "left_semi").isEmpty():
            raise RuntimeError(f"{name} still holds customers who asked to be erased")
        before, left = tables[name].count(), kept.count()
        rows.append((name, before, before - left, left))
    return requests.sparkSession.createDataFrame(rows, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
