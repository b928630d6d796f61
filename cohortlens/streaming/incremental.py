"""Keyed tables updated by batches: order upserts, buyer first-order dates
and RFM metrics refreshed per load.

A keyed table is stored as *change sets*: version ``v`` of the rows that
changed in batch ``v`` goes to ``changes/version=v``, and a marker in
``commits/version=v`` records that the batch is complete.  The current table
is, per key, the row of the highest committed version.  Applying a batch
writes only its own rows, never rewrites unrelated ones; applying it twice,
or replaying it after a stop, overwrites the same uncommitted or committed
change set with the same rows.  Readers ignore change sets without a commit
marker, so a half-written batch is invisible until it is replayed.
``compact`` stores the current rows as a base, and later readers need only that
and the change sets after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators import rfm
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, order_values
from cohortlens.session import materialize

_VERSION = "version"


class KeyedTable:
    """A table of rows identified by ``key`` columns, stored as change sets."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, list(key)

    def committed(self, kind: str = "commits") -> list[int]:
        try:
            df = self.spark.read.schema("committed boolean, version long").json(f"{self.path}/{kind}")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return []
        return sorted({r[0] for r in df.select(_VERSION).distinct().collect()})

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Apply ``rows`` (one per key) as ``version``; False if it was
        already committed and nothing was done."""
        if version in self.committed():
            return False
        self._store(rows, "changes", "commits", version)
        return True

    def compact(self) -> None:
        """Store the current rows as the base of later reads; versions come in
        ascending order from then on.  Older change sets stay on disk for
        readers that already use them."""
        if (versions := self.committed()) and versions[-1] not in self.committed("base-commits"):
            self._store(self.read(), "bases", "base-commits", versions[-1])

    def _store(self, rows: DataFrame, kind: str, markers: str, version: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{kind}/{_VERSION}={version}")
        self.spark.createDataFrame([(True,)], "committed boolean").write.mode("overwrite") \
            .json(f"{self.path}/{markers}/{_VERSION}={version}")

    def _stored(self, kind: str, versions: list[int]) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField(_VERSION, T.LongType())])
        if not versions:
            return self.spark.createDataFrame([], full)
        return (self.spark.read.schema(full).option("basePath", f"{self.path}/{kind}")
                .parquet(*[f"{self.path}/{kind}/{_VERSION}={v}" for v in versions]))

    def read(self, before: int | None = None) -> DataFrame:
        """Current rows: per key, the row of the latest committed version, or
        of the latest one below ``before``."""
        versions = [v for v in self.committed() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        bases = [v for v in self.committed("base-commits") if v <= versions[-1]][-1:]
        changes = self._stored("changes", [v for v in versions if v > max(bases, default=versions[0] - 1)])
        if bases:
            changes = changes.unionByName(self._stored("bases", bases))
        row = F.max_by(F.struct(*self.schema.fieldNames()), _VERSION).alias("row")
        return changes.groupBy(*self.key).agg(row).select("row.*")


def merge_order_batches(spark: SparkSession, target: str, batches: Iterable[tuple[int, DataFrame]],
                        schema: T.StructType, key: Sequence[str] = ("order_id",)) -> DataFrame:
    """Upsert batches of order rows into a keyed order table.

    Each batch's repeats collapse to one row per key; a new key is inserted
    and an existing key takes the batch's values.  Committed batches are
    skipped, so rerunning after a stop resumes where it left off.
    """
    table = KeyedTable(spark, target, schema, key)
    done = set(table.committed())
    for batch_id, rows in batches:
        if batch_id in done:
            continue
        table.upsert(rows.dropDuplicates(list(key)), batch_id)
    return table.read()


def refresh_first_order_dates(spark: SparkSession, target: str, buyers_schema: T.StructType,
                              purchases: DataFrame, version: int) -> DataFrame:
    """Upsert the buyer table so ``first_order_date`` is the customer's
    earliest purchase time of any status; customers seen only in orders are
    added with a null state.  Only changed or new customers are written."""
    table = KeyedTable(spark, target, buyers_schema, ["customer_id"])
    current = table.read()
    firsts = (purchases.filter(F.col("customer_id").isNotNull() & F.col(PURCHASE_TS).isNotNull())
              .groupBy("customer_id").agg(F.min(PURCHASE_TS).alias("first_ts")))
    joined = firsts.join(current, "customer_id", "left")
    changed = joined.filter(~F.col("first_order_date").eqNullSafe(F.col("first_ts")))
    table.upsert(changed.select("customer_id", "customer_state", F.col("first_ts").alias("first_order_date")),
                 version)
    return table.read()


TOTALS = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("last_date", T.DateType()),
    T.StructField("frequency", T.LongType()), T.StructField("monetary", T.DecimalType(38, 2)),
])


ORDER_IDS = T.StructType([T.StructField("order_id", T.StringType())])


def refresh_rfm(spark: SparkSession, store: str, new_purchases: DataFrame, lines: DataFrame,
                load_id: int, status: str = DELIVERED) -> DataFrame:
    """Fold one load of orders into the stored customer totals and rescore.

    Only lines of the load's orders are summed, and an order that an earlier
    load brought does not count again (the store remembers order ids).  Only
    customers with new orders get a new totals row (their stored totals plus the
    load's); then every customer is rescored, since the recency anchor moves.
    Loads come in ascending ``load_id``.  The segment table is written to
    ``store/segments`` after each load and returned.
    """
    store = store.rstrip("/")
    table = KeyedTable(spark, f"{store}/totals", TOTALS, ["customer_id"])
    if load_id not in table.committed():
        stored = table.read()
        orders = KeyedTable(spark, f"{store}/orders", ORDER_IDS, ["order_id"])
        arrived = new_purchases.join(orders.read(before=load_id), "order_id", "left_anti")
        own_lines = lines.join(arrived.select("order_id").distinct(), "order_id", "left_semi")
        values = materialize(order_values(arrived, own_lines, status), "load-orders")
        orders.upsert(values.select("order_id"), load_id)
        fresh = rfm.customer_totals(values)
        touched = stored.join(fresh.select("customer_id"), "customer_id", "left_semi")
        merged = (touched.unionByName(fresh.select(*TOTALS.fieldNames()))
                  .groupBy("customer_id")
                  .agg(F.max("last_date").alias("last_date"), F.sum("frequency").alias("frequency"),
                       F.sum("monetary").cast("decimal(38,2)").alias("monetary")))
        table.upsert(merged, load_id)
    totals = materialize(table.read(), "rfm-totals")
    anchor = totals.agg(F.max("last_date")).first()[0]
    metrics = rfm.with_recency(totals, F.lit(anchor).cast("date"))
    segments = rfm.label_customers(rfm.score_customers(metrics))
    segments.write.mode("overwrite").parquet(f"{store}/segments")
    return spark.read.schema(segments.schema).parquet(f"{store}/segments")
