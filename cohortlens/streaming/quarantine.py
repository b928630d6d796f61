"""Validation of order rows as they stream in.

Two streaming queries read the same source:

* the quarantine query tags every invalid row with the first failing reason
  and appends it, repeats included, to a Parquet sink;
* the clean query keeps valid rows, drops repeats of an ``order_id`` across
  all batches with ``dropDuplicates`` (the state store remembers every id),
  and appends each order once to another Parquet sink.

Spark's file sink commits files through its own log, so after a restart from
the checkpoints readers see every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortlens.operators.orders import PURCHASE_TS
from cohortlens.operators.quality import KNOWN_STATUSES
from cohortlens.schemas import PURCHASES


def reason(known=KNOWN_STATUSES) -> Column:
    """The first reason a purchases row is invalid, or null."""
    return (F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
            .when(F.col(PURCHASE_TS).isNull(), F.lit("null_purchase_time"))
            .when(~F.coalesce(F.col("order_status").isin(list(known)), F.lit(False)), F.lit("unknown_status")))


def start(spark: SparkSession, source_factory, work_dir: str,
          available_now: bool = True) -> list[StreamingQuery]:
    """Start both queries; ``source_factory()`` returns a fresh streaming
    DataFrame of purchases rows for each."""
    work_dir = work_dir.rstrip("/")
    tagged = source_factory().withColumn("reason", reason())
    bad = (tagged.filter(F.col("reason").isNotNull()).writeStream.format("parquet")
           .option("path", f"{work_dir}/quarantine")
           .option("checkpointLocation", f"{work_dir}/checkpoint-quarantine"))
    valid = source_factory().withColumn("reason", reason()).filter(F.col("reason").isNull()).drop("reason")
    clean_rows = valid.dropDuplicates(["order_id"])
    good = (clean_rows.writeStream.format("parquet").option("path", f"{work_dir}/clean")
            .option("checkpointLocation", f"{work_dir}/checkpoint-clean"))
    queries = []
    for w in (bad, good):
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = T.StructType(list(PURCHASES.fields) + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(f"{work_dir.rstrip('/')}/quarantine")


def read_clean(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(PURCHASES).parquet(f"{work_dir.rstrip('/')}/clean")
