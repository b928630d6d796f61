"""Approximate jobs within their error bounds; CSV, partitioned and SQL I/O."""

import csv
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import approx as approx_jobs
from cohortlens.plans import io as io_jobs
from cohortlens.schemas import PURCHASES
from cohortlens.sources.csv_exports import load_csv_table, load_csv_tables
from cohortlens.sources.sql import sql_report
from cohortlens.sources.tables import read_table
from tests.compare import duckdb_rows
from tests.conftest import data_dir

DELIVERED = """SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_distinct_buyers_within_five_percent(spark, scale):
    root = data_dir(scale)
    _, exact = duckdb_rows(f"SELECT strftime(ts, '%Y-%m'), count(DISTINCT customer_id) FROM ({DELIVERED}) GROUP BY 1", root)
    got = {r[0]: r[1] for r in approx_jobs.approx_monthly_distinct_buyers(spark, root).collect()}
    assert set(got) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spend_quantiles_rank_error(spark, scale):
    root = data_dir(scale)
    _, spends = duckdb_rows(f"""
        WITH d AS ({DELIVERED}),
        l AS (SELECT DISTINCT order_item_id, order_id, price + freight_value AS v FROM purchase_lines),
        o AS (SELECT d.order_id, d.customer_id, sum(l.v) AS t FROM d JOIN l USING (order_id) GROUP BY 1, 2)
        SELECT sum(t) FROM o GROUP BY customer_id HAVING sum(t) IS NOT NULL""", root)
    values = sorted(float(r[0]) for r in spends)
    n = len(values)
    rows = approx_jobs.approx_spend_quantiles(spark, root).orderBy("quantile").collect()
    assert [r[0] for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    prev = -math.inf
    for q, v in rows:
        v = float(v)
        assert v >= prev
        prev = v
        below = sum(1 for x in values if x < v) / n
        at_most = sum(1 for x in values if x <= v) / n
        assert below - 0.01 <= q <= at_most + 0.01


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, scale):
    root = data_dir(scale)
    _, counts = duckdb_rows("""SELECT product_category, count(*) FROM
        (SELECT DISTINCT order_item_id, product_category FROM purchase_lines) GROUP BY 1""", root)
    n = sum(c for _, c in counts)
    got = {r[0]: r[1] for r in approx_jobs.approx_category_heavy_hitters(spark, root).collect()}
    for cat, c in counts:
        if cat is None:
            continue
        if c >= 0.05 * n:
            assert cat in got
        if c < 0.04 * n:
            assert cat not in got
        if cat in got:
            assert abs(got[cat] - c) <= 0.01 * n


def test_csv_binds_by_name_and_reports_bad_fields(spark, tmp_dir):
    # made-up rows for the test, with a reordered header, spaces, accents and a bad time
    path = os.path.join(tmp_dir, "export")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("order_status,order_id,order_purchase_timestamp,customer_id,"
                 "order_delivered_timestamp,order_estimated_delivery_date\n")
        fh.write(" Delivered ,o1,2020-01-02T03:04:05,c1,2020-01-05T00:00:00,\n")
        fh.write("entregue ção,o2,not-a-time,,,2020-02-01T00:00:00\n")
        fh.write(" Delivered ,o1,2020-01-02T03:04:05,c1,2020-01-05T00:00:00,\n")
    out = load_csv_table(spark, path, "purchases", os.path.join(tmp_dir, "loaded"))
    rows = sorted(out.collect())
    assert out.schema == PURCHASES
    assert [r["order_id"] for r in rows] == ["o1", "o1", "o2"]
    o1 = [r for r in rows if r["order_id"] == "o1"][0]
    assert o1["order_status"] == " Delivered " and o1["customer_id"] == "c1"
    assert o1["order_purchase_timestamp"] == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert o1["order_estimated_delivery_date"] is None
    o2 = [r for r in rows if r["order_id"] == "o2"][0]
    assert o2["order_status"] == "entregue ção" and o2["order_purchase_timestamp"] is None
    rejects = spark.read.parquet(os.path.join(tmp_dir, "loaded", "rejects")).collect()
    assert [(r["order_id"], list(r["failed_columns"])) for r in rejects] == [("o2", ["order_purchase_timestamp"])]


def test_exports_with_other_headers_and_comments_of_many_lines(spark, tmp_dir):
    # made-up exports for the test
    comment = 'Chegou tarde.\nDisseram "amanhã", e nada\\'
    with open(os.path.join(tmp_dir, "avaliacoes.csv"), "w", encoding="utf-8", newline="") as fh:
        csv.writer(fh).writerows([["comment", "id", "order_id", "stars", "created"],
                                  [comment, "r1", "o1", "2", "2020-01-02 03:04:05"], ["", "r2", "o2", "five", ""]])
    with open(os.path.join(tmp_dir, "customers.csv"), "w", encoding="utf-8", newline="") as fh:
        csv.writer(fh).writerows([["row_id", "person_id", "customer_state", "first_order_date"], ["x", "c1", "SP", ""]])
    out = os.path.join(tmp_dir, "tables")
    report = load_csv_tables(
        spark, {"reviews": os.path.join(tmp_dir, "avaliacoes.csv"), "buyers": os.path.join(tmp_dir, "customers.csv")}, out,
        columns={"reviews": {"review_id": "id", "review_comment": "comment", "review_score": "stars", "review_creation_date": "created"},
                 "buyers": {"customer_id": "person_id"}})
    assert [tuple(r) for r in report.collect()] == [("reviews", 2, 1, ["review_answer_timestamp"]), ("buyers", 1, 0, [])]
    reviews = {r.review_id: r for r in read_table(spark, out, "reviews").collect()}
    assert reviews["r1"].review_comment == comment and reviews["r1"].review_score == 2
    assert reviews["r1"].review_creation_date == dt.datetime(2020, 1, 2, 3, 4, 5)
    assert reviews["r2"].review_comment is None and reviews["r2"].review_score is None
    assert read_table(spark, out, "buyers").first().customer_id == "c1"
    with pytest.raises(ValueError, match="review_answer_timestamp"):
        load_csv_table(spark, os.path.join(tmp_dir, "avaliacoes.csv"), "reviews", os.path.join(tmp_dir, "one"))


def test_month_partitions_round_trip_and_prune(spark, tmp_dir):
    root = data_dir("odd")
    out_dir = os.path.join(tmp_dir, "by-month")
    out = io_jobs.write_order_partitions(spark, root, out_dir)
    src = spark.read.schema(PURCHASES).parquet(os.path.join(root, "purchases.parquet"))
    assert sorted(out.drop("purchase_month").collect(), key=str) == sorted(src.collect(), key=str)
    months = [d for d in os.listdir(out_dir) if d.startswith("purchase_month=")]
    assert "purchase_month=2020-01" in months
    one = out.filter(F.col("purchase_month") == "2020-01")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2020-01" in plan
    month_dir = os.path.join(out_dir, "purchase_month=2020-01")
    files = [os.path.join(month_dir, f) for f in os.listdir(month_dir) if f.endswith(".parquet")]
    assert files
    for f in files:
        ids = [r[0] for r in spark.read.parquet(f).select("customer_id").collect()]
        keyed = [(i is not None, i or "") for i in ids]
        assert keyed == sorted(keyed)


def test_sql_report_binds_parameters_and_limits(spark):
    root = data_dir("sf0.01")
    full = sql_report(spark, root, "SELECT order_status, count(*) AS n FROM purchases "
                                   "WHERE order_status = :s GROUP BY 1", {"s": "delivered"})
    assert [r[0] for r in full.collect()] == ["delivered"]
    top = io_jobs.sql_report(spark, root, limit=3).collect()
    assert len(top) == 3
    with pytest.raises(ValueError):
        sql_report(spark, root, "SELECT 1", limit=-1)


def test_orders_report_covers_every_order(spark):
    root = data_dir("odd")
    rows = io_jobs.sql_report(spark, root).collect()
    orders = duckdb_rows("SELECT count(*), count(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM (SELECT DISTINCT * FROM purchases)", root)[1][0]
    assert (sum(r.num_orders for r in rows), sum(r.num_orders for r in rows if r.purchase_month is None)) == orders and orders[1] > 0
    paid = duckdb_rows("SELECT sum(payment_value) FROM payments WHERE order_id IN (SELECT order_id FROM purchases)", root)[1][0][0]
    assert sum(r.amount_paid or 0 for r in rows) == paid
