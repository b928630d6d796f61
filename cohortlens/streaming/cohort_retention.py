"""Cohort retention kept current while order rows stream in.

State is kept per customer in Spark's state store: the customer's cohort
month and a 7-bit mask of the periods 0 to 6 in which they bought.  A late
order can only set a bit or move the cohort earlier (shifting the mask), so
each micro-batch turns into +1 / -1 changes of a few grid cells.  Repeated
order rows set the same bit again and change nothing.

Before the stateful step each input partition drops repeated
``(customer, month)`` pairs, so a hot customer reaches the state store as a
handful of rows per task rather than all of its orders.

The sink adds each epoch's changes to the cells of the epoch before, writes them
to the epoch's own folder and then the current retention table, so a replay after
a restart replaces rather than adds.  State grows with the number of customers: there is no watermark,
because a backfilled order of any age must still count in its own cohort.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlens.functions.calendar import month_index
from cohortlens.operators.cohorts import MAX_PERIOD, retention_columns
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS
from cohortlens.schemas import PURCHASES
from cohortlens.streaming.epochs import latest_epoch, write_epoch

PAIRS = T.StructType([T.StructField("customer_id", T.StringType()), T.StructField("month_idx", T.LongType())])
CHANGES = T.StructType([T.StructField("cohort_idx", T.LongType()), T.StructField("period_number", T.LongType()),
                        T.StructField("delta", T.LongType())])
CELLS = T.StructType([T.StructField("cohort_idx", T.LongType()), T.StructField("period_number", T.LongType()),
                      T.StructField("num_active_customers", T.LongType())])
STATE = T.StructType([T.StructField("cohort_idx", T.LongType()), T.StructField("mask", T.LongType())])


def stream_source(spark: SparkSession, folder: str, pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchases rows streamed from the files of ``folder`` (optionally only
    file names matching ``pattern``), oldest file first."""
    reader = spark.readStream.schema(PURCHASES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drop_local_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop repeated rows within each Arrow batch of a partition (stateless)."""
    for pdf in batches:
        yield pdf.drop_duplicates()


def cells_of(cohort: int | None, mask: int, max_period: int = MAX_PERIOD) -> set[tuple[int, int]]:
    if cohort is None:
        return set()
    return {(cohort, p) for p in range(max_period + 1) if mask >> p & 1}


def advance(cohort: int | None, mask: int, months, max_period: int = MAX_PERIOD) -> tuple[int, int]:
    """New (cohort, mask) after seeing delivered ``months`` of a customer."""
    first = min(months)
    if cohort is None:
        cohort, mask = first, 0
    elif first < cohort:
        mask = (mask << (cohort - first)) & ((1 << (max_period + 1)) - 1)
        cohort = first
    for m in months:
        p = m - cohort
        if 0 <= p <= max_period:
            mask |= 1 << p
    return cohort, mask


def _update_customer(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    months = set()
    for pdf in batches:
        months.update(int(m) for m in pdf["month_idx"])
    old_cohort, old_mask = (state.get if state.exists else (None, 0))
    new_cohort, new_mask = advance(old_cohort, old_mask, months)
    state.update((new_cohort, new_mask))
    before, after = cells_of(old_cohort, old_mask), cells_of(new_cohort, new_mask)
    rows = [(c, p, -1) for c, p in before - after] + [(c, p, 1) for c, p in after - before]
    if rows:
        yield pd.DataFrame(rows, columns=["cohort_idx", "period_number", "delta"])


def cell_changes(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Streaming +1/-1 changes of (cohort, period) cells."""
    pairs = (purchases.filter((F.col("order_status") == F.lit(status)) & F.col("customer_id").isNotNull()
                              & F.col(PURCHASE_TS).isNotNull())
             .select("customer_id", month_index(PURCHASE_TS).alias("month_idx")))
    local = pairs.mapInPandas(drop_local_repeats, PAIRS)
    return local.groupBy("customer_id").applyInPandasWithState(
        _update_customer, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)


def current_table(spark: SparkSession, cells_dir: str) -> DataFrame:
    """The retention table of the latest epoch's cells."""
    cells = latest_epoch(spark, cells_dir, CELLS)
    w = Window.partitionBy("cohort_idx")
    cells = cells.withColumn("cohort_size", F.max(F.when(F.col("period_number") == 0,
                                                         F.col("num_active_customers"))).over(w))
    return retention_columns(cells)


def start(spark: SparkSession, source: DataFrame, work_dir: str, available_now: bool = True,
          status: str = DELIVERED) -> StreamingQuery:
    """Start the stream.  ``work_dir`` holds ``checkpoint/``, ``cells/``
    and ``current/`` (the retention table after the latest micro-batch)."""
    work_dir = work_dir.rstrip("/")
    cells_dir, current_dir = f"{work_dir}/cells", f"{work_dir}/current"

    def sink(batch: DataFrame, epoch: int) -> None:
        changes = batch.select("cohort_idx", "period_number", F.col("delta").alias("num_active_customers"))
        cells = (latest_epoch(spark, cells_dir, CELLS, before=epoch).unionByName(changes)
                 .groupBy("cohort_idx", "period_number").agg(F.sum("num_active_customers").alias("num_active_customers"))
                 .filter(F.col("num_active_customers") > 0))
        write_epoch(cells, cells_dir, epoch)
        current_table(spark, cells_dir).write.mode("overwrite").parquet(current_dir)

    writer = (cell_changes(source, status).writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, work_dir: str) -> DataFrame:
    return current_table(spark, f"{work_dir.rstrip('/')}/cells")
