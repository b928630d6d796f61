"""Sinks: typed Parquet results and table folders.

Writes go to a folder that is replaced as a whole (``overwrite``), so a rerun
after a failure leaves no partial earlier output behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Orders that one task sorts and writes.
TASK_ROWS = 2_000_000


def write_result(df: DataFrame, path: str, by: str | None = None, gather: bool = True) -> DataFrame:
    """Write ``df`` to ``path``, replacing an earlier result, and read it back.

    With ``by``, each value of that column gets a sub-folder; Spark gathers its
    rows into few files and splits a value with many rows between tasks.  Without
    ``gather`` tasks write the rows that they have: for tables of which each task
    holds few values already."""
    if by is None:
        df.write.mode("overwrite").parquet(path)
    else:
        (df.hint("rebalance", F.col(by)) if gather else df).write.mode("overwrite").partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_month_partitions(orders: DataFrame, path: str, ts_col: str = "order_purchase_timestamp",
                           month_col: str = "purchase_month", task_rows: int = TASK_ROWS) -> DataFrame:
    """Write orders to ``path`` split into one sub-folder per purchase month
    ('YYYY-MM', null for a missing time), each file sorted by customer, and
    read the folder back.  The whole folder is replaced.

    Rows are range-partitioned on (month, customer, order) before writing, so
    a large month is written by many tasks and a customer holding a large
    share of a month is split too; a month filter on the result reads only
    that month's folder.  There is a task for every ``task_rows`` orders.
    """
    spark = orders.sparkSession
    with_month = orders.withColumn(month_col, F.date_format(ts_col, "yyyy-MM"))
    parts = 1 + orders.count() // task_rows
    laid_out = (with_month.repartitionByRange(parts, F.col(month_col), F.col("customer_id"), F.col("order_id"))
                .sortWithinPartitions(month_col, "customer_id", "order_id"))
    laid_out.write.mode("overwrite").partitionBy(month_col).parquet(path)
    return spark.read.schema(with_month.schema).parquet(path).select(*with_month.columns)


def write_sorted_csv(report: DataFrame, path: str, order: Sequence[Column | str]) -> DataFrame:
    """Write a report to a folder holding one CSV file with a header, sorted by
    ``order``, and read it back with each line's ``position`` from 1.

    An earlier report in the folder is replaced.  For reports that people read:
    one file means one task, so larger results belong in ``write_result``.
    """
    (report.repartition(1).sortWithinPartitions(*order).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    # With line breaks allowed in fields, the file is read in one piece and in order.
    lines = (report.sparkSession.read.schema(report.schema).option("header", True).option("escape", '"').option("multiLine", True)
             .option("nullValue", "\0")  # so that only unquoted empty fields are null
             .csv(path))
    return lines.select((F.monotonically_increasing_id() + 1).alias("position"), "*")
