"""Daily delivered orders, buyers and revenue while order rows stream in.

The stream keeps each delivered ``order_id`` once in the state store
(``dropDuplicates`` without a watermark, since a repeat or a backfilled order
may arrive at any time).  Each micro-batch of new orders is joined to the
line totals, which are computed once from the static line table and written
under the checkpoint folder before the stream starts.

Distinct buyers per day need memory across batches: the sink keeps the
``(day, customer)`` pairs it has counted, partitioned by day, and each batch
reads back only the days it touches.  Every epoch writes the days' totals so far,
made from those of the epoch before, to its own folder, so a replay after a
restart replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions.rounding import money
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, order_line_totals
from cohortlens.session import materialize
from cohortlens.streaming.epochs import latest_epoch, read_epochs, write_epoch

PAIRS = T.StructType([T.StructField("customer_id", T.StringType()),
                      T.StructField("purchase_date", T.DateType())])
DAILY = T.StructType([T.StructField("purchase_date", T.DateType()), T.StructField("num_orders", T.LongType()),
                      T.StructField("num_customers", T.LongType()),
                      T.StructField("revenue", T.DecimalType(38, 2))])


def new_orders(source: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders, each order id once across all micro-batches."""
    rows = (source.filter((F.col("order_status") == F.lit(status)) & F.col("customer_id").isNotNull()
                          & F.col(PURCHASE_TS).isNotNull())
            .select("order_id", "customer_id", PURCHASE_TS))
    return rows.dropDuplicates(["order_id"])


def current_table(spark: SparkSession, daily_dir: str) -> DataFrame:
    """The days' totals of the latest epoch."""
    return latest_epoch(spark, daily_dir, DAILY).withColumn("revenue", money("revenue"))


def start(spark: SparkSession, source: DataFrame, lines: DataFrame, work_dir: str,
          available_now: bool = True, status: str = DELIVERED) -> StreamingQuery:
    work_dir = work_dir.rstrip("/")
    pairs_dir, daily_dir = f"{work_dir}/pairs", f"{work_dir}/daily"
    totals = materialize(order_line_totals(lines).select("order_id", "order_total"), "line-totals")

    def sink(batch: DataFrame, epoch: int) -> None:
        orders = batch.select("order_id", "customer_id", F.to_date(PURCHASE_TS).alias("purchase_date")).persist()
        valued = orders.join(totals, "order_id", "left")
        per_day = valued.groupBy("purchase_date").agg(
            F.count(F.lit(1)).alias("num_orders"),
            F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
        pairs = orders.select("customer_id", "purchase_date").distinct()
        days = [r[0] for r in pairs.select("purchase_date").distinct().collect()]
        seen = read_epochs(spark, pairs_dir, PAIRS, before=epoch) \
            .filter(F.col("purchase_date").isin(days)).select("customer_id", "purchase_date")
        fresh = pairs.join(seen, ["customer_id", "purchase_date"], "left_anti")
        write_epoch(fresh, pairs_dir, epoch, partition_by=("purchase_date",))
        counted = read_epochs(spark, pairs_dir, PAIRS, upto=epoch).filter(F.col("epoch") == F.lit(epoch)) \
            .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("num_customers"))
        changes = per_day.join(counted, "purchase_date", "left").select(
            "purchase_date", F.col("num_orders").cast("bigint"),
            F.coalesce(F.col("num_customers"), F.lit(0)).cast("bigint").alias("num_customers"), "revenue")
        totals_so_far = (latest_epoch(spark, daily_dir, DAILY, before=epoch).unionByName(changes).groupBy("purchase_date")
                         .agg(*[F.sum(c).cast(DAILY[c].dataType).alias(c) for c in ("num_orders", "num_customers", "revenue")]))
        write_epoch(totals_so_far, daily_dir, epoch)
        current_table(spark, daily_dir).write.mode("overwrite").parquet(f"{work_dir}/current")
        orders.unpersist()

    writer = (new_orders(source, status).writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, work_dir: str) -> DataFrame:
    return current_table(spark, f"{work_dir.rstrip('/')}/daily")
