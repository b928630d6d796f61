"""Streaming and incremental jobs over a folder of order tables.

Each job streams ``purchases.parquet`` from the table folder (every file of
the folder matching that name, oldest first) with an available-now trigger,
waits until everything has arrived, and returns the result table.  Work
folders (checkpoints, per-epoch changes, current tables) go to a fresh folder
under the session's checkpoint root unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schemas import BUYERS
from cohortlens.session import scratch_path
from cohortlens.sources.tables import read_table
from cohortlens.streaming import cohort_retention, daily_revenue, quarantine
from cohortlens.streaming.incremental import KeyedTable, refresh_first_order_dates

SOURCE_PATTERN = "purchases.parquet"


def _source(spark: SparkSession, root: str, pattern: str = SOURCE_PATTERN, max_files: int | None = None):
    return cohort_retention.stream_source(spark, root, pattern, max_files)


def streaming_cohort_retention(spark: SparkSession, root: str, work_dir: str | None = None,
                               pattern: str = SOURCE_PATTERN, max_files: int | None = None) -> DataFrame:
    """Cohort retention maintained over a stream of order rows."""
    work_dir = work_dir or scratch_path(spark, "cohort-stream")
    query = cohort_retention.start(spark, _source(spark, root, pattern, max_files), work_dir)
    query.awaitTermination()
    return cohort_retention.read_current(spark, work_dir)


def streaming_daily_revenue(spark: SparkSession, root: str, work_dir: str | None = None,
                            pattern: str = SOURCE_PATTERN, max_files: int | None = None) -> DataFrame:
    """Daily delivered orders, buyers and revenue over a stream of order rows."""
    work_dir = work_dir or scratch_path(spark, "daily-stream")
    query = daily_revenue.start(spark, _source(spark, root, pattern, max_files),
                                read_table(spark, root, "purchase_lines"), work_dir)
    query.awaitTermination()
    return daily_revenue.read_current(spark, work_dir)


def streaming_order_quarantine(spark: SparkSession, root: str, work_dir: str | None = None,
                               pattern: str = SOURCE_PATTERN, max_files: int | None = None) -> DataFrame:
    """Invalid streamed order rows with their reason (clean orders go to
    ``work_dir/clean``, once per order id)."""
    work_dir = work_dir or scratch_path(spark, "order-quarantine")
    for query in quarantine.start(spark, lambda: _source(spark, root, pattern, max_files), work_dir):
        query.awaitTermination()
    return quarantine.read_quarantine(spark, work_dir).select("order_id", "reason")


def buyer_first_order_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the buyer table, then upsert each customer's first order date
    from the order table, adding customers it lacks."""
    target = target or scratch_path(spark, "buyers")
    table = KeyedTable(spark, target, BUYERS, ["customer_id"])
    if not table.committed():
        table.upsert(read_table(spark, root, "buyers").dropDuplicates(["customer_id"]), 0)
    version = max(table.committed()) + 1
    purchases = read_table(spark, root, "purchases").dropDuplicates(["order_id"])
    return refresh_first_order_dates(spark, target, BUYERS, purchases, version)
