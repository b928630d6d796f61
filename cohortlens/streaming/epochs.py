"""Results kept as one folder per micro-batch (epoch).

A ``foreachBatch`` sink writes the changes of epoch ``e`` to ``<base>/epoch=e``
with ``overwrite``.  When a query restarts from its checkpoint, Spark replays
the last unfinished epoch with the same input rows and the same state, so the
replay simply replaces that epoch's folder: no loss and no double count.
Epochs of running totals hold all totals so far, made from the latest earlier
epoch, so a reader needs only one of them; others are read together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_path(base: str, epoch: int) -> str:
    return f"{base.rstrip('/')}/epoch={int(epoch)}"


def write_epoch(df: DataFrame, base: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(epoch_path(base, epoch))


def read_epochs(spark: SparkSession, base: str, schema: T.StructType, upto: int | None = None,
                before: int | None = None) -> DataFrame:
    """All epoch folders under ``base`` (``epoch`` column added), optionally
    only those ``<= upto`` or ``< before``; empty when nothing is written."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    try:
        df = spark.read.schema(full).option("basePath", base).parquet(base)
    except Exception as err:  # the folder does not exist before the first epoch
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)
    if upto is not None:
        df = df.filter(F.col("epoch") <= F.lit(upto))
    if before is not None:
        df = df.filter(F.col("epoch") < F.lit(before))
    return df


def latest_epoch(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the latest epoch that has any, optionally of those ``< before``."""
    rows = read_epochs(spark, base, schema, before=before)
    return rows.filter(F.col("epoch") == F.lit(rows.agg(F.max("epoch")).first()[0])).drop("epoch")
