"""RFM scoring on a hand-built fixture and consistency between code paths."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.functions.labels import SEGMENT_NAMES, label_of_triple
from cohortlens.operators import cohorts, rfm
from cohortlens.schemas import PURCHASE_LINES, PURCHASES
from cohortlens.sources.tables import read_table
from tests.conftest import data_dir

ORDERS = [
    ("O01", "C01", "delivered", "2017-12-31 23:59:59", [(100, 10)]),
    ("O02", "C01", "delivered", "2018-01-01 00:00:01", [(200, 20), (50, 5)]),
    ("O03", "C01", "delivered", "2018-07-31 08:00:00", [(300, 30)]),
    ("O04", "C02", "delivered", "2017-12-05 10:00:00", [(400, 40)]),
    ("O05", "C02", "delivered", "2017-12-20 10:00:00", [(100, 10)]),
    ("O06", "C03", "canceled", "2017-12-10 10:00:00", [(999, 99)]),
    ("O07", "C03", "delivered", "2018-01-15 10:00:00", [(10, 1)]),
    ("O08", "C04", "delivered", "2018-01-20 10:00:00", [(50, 5)]),
    ("O09", "C05", "delivered", "2018-01-20 18:00:00", [(50, 5)]),
    ("O10", "C06", "delivered", "2018-01-10 10:00:00", [(60, 6)]),
    ("O11", "C06", "delivered", "2018-07-05 10:00:00", [(70, 7)]),
    ("O12", "C07", "delivered", "2018-07-20 23:00:00", [(20, 2)]),
    ("O13", "C08", "delivered", "2018-08-15 10:00:00", []),
    ("O14", "C09", "shipped", "2018-09-01 10:00:00", [(80, 8)]),
]


@pytest.fixture()
def fixture_tables(spark):
    orders, lines = [], []
    item = 0
    for oid, cid, status, ts, items in ORDERS:
        t = dt.datetime.fromisoformat(ts)
        orders.append((oid, cid, status, t, None, None))
        for price, freight in items:
            item += 1
            lines.append((item, oid, "cat", Decimal(price), Decimal(freight)))
    # one exact repeat of an order row and of a line row
    orders.append(orders[0])
    lines.append(lines[0])
    return spark.createDataFrame(orders, PURCHASES), spark.createDataFrame(lines, PURCHASE_LINES)


EXPECTED_SEGMENTS = {
    "C01": (0, 3, "715.00", 5, 5, 5, 15, "Champion"),
    "C06": (26, 2, "143.00", 4, 3, 3, 10, "Regular"),
    "C02": (223, 2, "550.00", 1, 4, 4, 9, "At Risk (high value)"),
    "C04": (192, 1, "55.00", 4, 2, 2, 8, "New / Promising"),
    "C05": (192, 1, "55.00", 3, 2, 2, 7, "Regular"),
    "C07": (11, 1, "22.00", 5, 1, 1, 7, "New / Promising"),
    "C03": (197, 1, "11.00", 2, 1, 1, 4, "Lost"),
}


def test_hand_fixture_segments(spark, fixture_tables):
    purchases, lines = fixture_tables
    got = {r["customer_id"]: (r["recency_days"], r["frequency"], str(r["monetary"]), r["r_score"],
                              r["f_score"], r["m_score"], r["rfm_total"], r["rfm_segment"])
           for r in rfm.rfm_segments(purchases, lines).collect()}
    assert got == EXPECTED_SEGMENTS


def test_hand_fixture_retention(spark, fixture_tables):
    purchases, _ = fixture_tables
    got = sorted(tuple(r) for r in cohorts.cohort_retention(purchases).collect())
    assert got == [("2017-12", 0, 2, 2, 100.0), ("2017-12", 1, 1, 2, 50.0),
                   ("2018-01", 0, 4, 4, 100.0), ("2018-01", 6, 1, 4, 25.0),
                   ("2018-07", 0, 1, 1, 100.0), ("2018-08", 0, 1, 1, 100.0)]


def test_hand_fixture_summary(spark, fixture_tables):
    purchases, lines = fixture_tables
    got = {r[0]: (r[1], r[2], str(r[3]), r[4], str(r[5]))
           for r in rfm.segment_summary(rfm.rfm_segments(purchases, lines)).collect()}
    assert got == {
        "Champion": (1, 14.3, "715.00", 46.1, "715.00"),
        "At Risk (high value)": (1, 14.3, "550.00", 35.5, "550.00"),
        "Regular": (2, 28.6, "198.00", 12.8, "99.00"),
        "New / Promising": (2, 28.6, "77.00", 5.0, "38.50"),
        "Lost": (1, 14.3, "11.00", 0.7, "11.00"),
    }


def test_label_counts_over_all_triples():
    counts = {}
    for r in range(1, 6):
        for f in range(1, 6):
            for m in range(1, 6):
                label = label_of_triple(r, f, m)
                counts[label] = counts.get(label, 0) + 1
    assert counts == {"Champion": 8, "New / Promising": 20, "At Risk (high value)": 8,
                      "Lost": 20, "Regular": 69}
    assert set(counts) == set(SEGMENT_NAMES)


def test_scores_equal_one_window_over_all_customers(spark):
    root = data_dir("odd")
    purchases, lines = read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines")
    scored = rfm.rfm_segments(purchases, lines)
    tile = {name: F.ntile(5).over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order]))
            for name, order in (("m", rfm.M_ORDER), ("f", rfm.F_ORDER), ("r", rfm.R_ORDER))}
    want = scored.select("customer_id", 6 - tile["r"], tile["f"], tile["m"])
    assert sorted(scored.select("customer_id", "r_score", "f_score", "m_score").collect()) == sorted(want.collect())


def test_snapshots_equal_single_as_of_runs(spark):
    root = data_dir("sf0.01")
    purchases, lines = read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines")
    dates = [dt.date(2020, 6, 30), dt.date(2020, 12, 31)]
    snaps = rfm.snapshot_segments(purchases, lines, dates)
    for d in dates:
        got = sorted(snaps.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date").collect())
        want = sorted(rfm.rfm_segments(purchases, lines, as_of=d).collect())
        assert got == want


def test_snapshots_cost_no_more_with_more_dates(fixture_tables):
    days = [dt.date(2018, 1, 31) + dt.timedelta(days=d) for d in range(60)]
    totals = rfm.snapshot_totals(rfm.order_values(*fixture_tables), days)
    held = {(r.customer_id, r.first_at, r.last_at, r.frequency) for r in totals.collect()}
    assert held == {(c, 0, 59, n) for c, n in [("C01", 2), ("C02", 2), ("C03", 1), ("C04", 1), ("C05", 1), ("C06", 1)]}
