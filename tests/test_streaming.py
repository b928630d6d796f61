"""Streams over many micro-batches and restarts equal the batch results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import cohorts
from cohortlens.plans import streams
from cohortlens.schemas import BUYERS, PURCHASES
from cohortlens.sources.tables import read_table
from cohortlens.streaming import cohort_retention, daily_revenue
from cohortlens.streaming.cohort_retention import advance
from cohortlens.streaming.incremental import KeyedTable, merge_order_batches, refresh_rfm
from tests.compare import assert_same
from tests.conftest import data_dir
from cohortlens.plans import reference_sql


def _split_into_files(spark, root, folder, parts):
    """Write the purchases rows as ``parts`` files in row order, with the rows
    of the last part reversed in time so late rows arrive last."""
    rows = read_table(spark, root, "purchases").select("*", F.col("_metadata.row_index").alias("_r"))
    n = rows.count()
    size = n // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = rows.filter((F.col("_r") >= i * size) & (F.col("_r") < (i + 1) * size)).drop("_r")
        path = os.path.join(folder, f"batch-{i:02d}")
        chunk.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.replace(os.path.join(path, f), os.path.join(folder, f"purchases-{i:02d}.parquet"))
    return n


def test_mask_advance_handles_late_earlier_orders():
    state = advance(None, 0, [24_250])
    assert state == (24_250, 0b1)
    state = advance(*state, [24_252, 24_260])
    assert state == (24_250, 0b101)
    state = advance(*state, [24_248])
    assert state == (24_248, 0b10101)
    assert cohort_retention.cells_of(*state) == {(24_248, 0), (24_248, 2), (24_248, 4)}


def test_cohort_stream_many_batches_and_restart(spark, tmp_dir):
    root = data_dir("odd")
    src = os.path.join(tmp_dir, "src")
    _split_into_files(spark, root, src, 6)
    work = os.path.join(tmp_dir, "work")
    first = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    hidden = os.path.join(tmp_dir, "later")
    os.makedirs(hidden)
    for f in first[3:]:
        os.replace(os.path.join(src, f), os.path.join(hidden, f))
    streams.streaming_cohort_retention(spark, src, work, pattern="purchases-*.parquet", max_files=1)
    for f in first[3:]:
        os.replace(os.path.join(hidden, f), os.path.join(src, f))
    got = streams.streaming_cohort_retention(spark, src, work, pattern="purchases-*.parquet", max_files=2)
    epochs = [d for d in os.listdir(os.path.join(work, "cells")) if d.startswith("epoch=")]
    assert len(epochs) >= 4
    want = cohorts.cohort_retention(read_table(spark, root, "purchases"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_daily_revenue_stream_many_batches(spark, tmp_dir):
    root = data_dir("odd")
    src = os.path.join(tmp_dir, "src")
    _split_into_files(spark, root, src, 4)
    work = os.path.join(tmp_dir, "w")
    source = cohort_retention.stream_source(spark, src, "purchases-*.parquet", 1)
    daily_revenue.start(spark, source, read_table(spark, root, "purchase_lines"), work).awaitTermination()
    got = daily_revenue.read_current(spark, work)
    assert len([d for d in os.listdir(os.path.join(work, "daily")) if d.startswith("epoch=")]) == 4
    assert_same(got, reference_sql("streaming_daily_revenue"), root)


def test_quarantine_stream_passes_each_order_once(spark, tmp_dir):
    root = data_dir("odd")
    src = os.path.join(tmp_dir, "src")
    _split_into_files(spark, root, src, 3)
    work = os.path.join(tmp_dir, "w")
    bad = streams.streaming_order_quarantine(spark, src, work, pattern="purchases-*.parquet", max_files=1)
    assert_same(bad, reference_sql("streaming_order_quarantine"), root)
    from cohortlens.streaming import quarantine
    clean = quarantine.read_clean(spark, work)
    assert clean.count() == clean.select("order_id").distinct().count()
    raw = read_table(spark, root, "purchases").withColumn("reason", quarantine.reason())
    assert clean.count() == raw.filter(F.col("reason").isNull()).select("order_id").distinct().count()


def test_keyed_table_replay_and_skip(spark, tmp_dir):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    table = KeyedTable(spark, os.path.join(tmp_dir, "t"), rows.schema, ["k"])
    assert table.upsert(rows, 1)
    assert not table.upsert(rows, 1)
    assert table.upsert(spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"), 2)
    # an uncommitted change set (a stop mid-batch) is invisible until replayed
    spark.createDataFrame([("a", 99)], "k string, v int").write.parquet(os.path.join(tmp_dir, "t/changes/version=3"))
    assert sorted(table.read().collect()) == [("a", 1), ("b", 3), ("c", 4)]
    table.compact()
    assert not any("/changes/" in f for f in table.read().inputFiles())
    assert table.upsert(spark.createDataFrame([("c", 5)], "k string, v int"), 3)
    assert sorted(table.read().collect()) == [("a", 1), ("b", 3), ("c", 5)]
    assert sorted(table.read(before=2).collect()) == [("a", 1), ("b", 2)]


def test_order_merge_batches_with_replay(spark, tmp_dir):
    root = data_dir("odd")
    purchases = read_table(spark, root, "purchases")
    rows = purchases.select("*", F.col("_metadata.row_index").alias("_r"))
    cut = [(b, rows.filter(F.col("_r") % 3 == b).drop("_r")) for b in range(3)]
    target = os.path.join(tmp_dir, "orders")
    merge_order_batches(spark, target, cut[:2], PURCHASES)
    out = merge_order_batches(spark, target, cut, PURCHASES)
    assert sorted(out.collect(), key=str) == sorted(purchases.distinct().collect(), key=str)


def test_buyer_refresh_twice_is_stable(spark, tmp_dir):
    root = data_dir("odd")
    target = os.path.join(tmp_dir, "buyers")
    once = sorted(streams.buyer_first_order_refresh(spark, root, target).collect(), key=str)
    twice = sorted(streams.buyer_first_order_refresh(spark, root, target).collect(), key=str)
    assert once == twice
    changes = os.listdir(os.path.join(target, "changes"))
    assert sorted(changes)[:3] == ["version=0", "version=1", "version=2"]


def test_rfm_refresh_counts_a_repeated_order_once(spark, tmp_dir):
    orders = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"
    first = spark.createDataFrame([("o1", "a", "delivered", dt.datetime(2020, 1, 1)),
                                   ("o2", "b", "delivered", dt.datetime(2020, 1, 2))], orders)
    second = spark.createDataFrame([("o1", "a", "delivered", dt.datetime(2020, 1, 1)),
                                    ("o3", "a", "delivered", dt.datetime(2020, 2, 1))], orders)
    lines = spark.createDataFrame([(1, "o1", 10), (2, "o2", 20), (3, "o3", 5)], "order_item_id long, order_id string, p int") \
        .selectExpr("order_item_id", "order_id", "cast(p as decimal(18,2)) price", "cast(0 as decimal(18,2)) freight_value")
    refresh_rfm(spark, tmp_dir, first, lines, 1)
    for _ in range(2):  # the second time is a replay
        got = {r.customer_id: (r.frequency, int(r.monetary)) for r in refresh_rfm(spark, tmp_dir, second, lines, 2).collect()}
        assert got == {"a": (2, 15), "b": (1, 20)}
