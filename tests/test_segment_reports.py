"""Reports over labelled customers, on made-up rows with nulls, ties and repeats, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.operators import churn, segments

DAY = dt.datetime(2020, 1, 1, 12)
AT_RISK = "At Risk (high value)"


@pytest.fixture()
def scored(spark):
    """Four customers; c has no revenue and d none that is known."""
    rows = [("a", 5, 5, 5, "Champion", "30.00"), ("b", 1, 5, 5, AT_RISK, "10.00"), ("c", 3, 1, 1, "Regular", None), ("d", 3, 1, 1, "Regular", "0.05")]
    return spark.createDataFrame([(*r[:5], r[5] and Decimal(r[5])) for r in rows],
                                 "customer_id string, r_score int, f_score int, m_score int, rfm_segment string, monetary decimal(38,2)")


@pytest.fixture()
def shop(table):
    """Orders 1 to 4 of a, a, b and c, and one more of a that was canceled; order 4 has no line.  Rows repeat."""
    orders = [("1", "a", "delivered"), ("2", "a", "delivered"), ("3", "b", "delivered"), ("4", "c", "delivered"), ("5", "a", "canceled")]
    lines = [(1, "1", "x", "9.00", "1.00"), (2, "1", None, "5.00", "0.00"), (3, "2", "x", "7.00", None), (4, "3", "X", "1.00", "0.50"), (5, "5", "x", "99.00", "1.00")]
    money = lambda v: v and Decimal(v)
    return (table("purchases", "order_id customer_id order_status order_purchase_timestamp", 2 * [(*o, DAY) for o in orders]),
            table("purchase_lines", "order_item_id order_id product_category price freight_value", 2 * [(*r[:3], money(r[3]), money(r[4])) for r in lines]))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_score_grid(scored):
    assert rows_of(segments.score_grid(scored)) == [
        (1, 5, 5, 1, Decimal("10.00"), AT_RISK), (3, 1, 1, 2, Decimal("0.05"), "Regular"), (5, 5, 5, 1, Decimal("30.00"), "Champion")]


def test_revenue_concentration(scored):
    # 40.00 of 40.05 is 99.875 percent.
    assert rows_of(segments.revenue_concentration(scored)) == [(2, 50.0, Decimal("40.00"), 99.9)]
    assert rows_of(segments.revenue_concentration(scored.filter("customer_id = 'd'"))) == [(0, 0.0, None, 0.0)]


def test_category_revenue(scored, shop):
    assert rows_of(segments.category_revenue_by_segment(scored, *shop)) == [
        (AT_RISK, "X", 1, Decimal("1.50")), ("Champion", "x", 2, Decimal("10.00")), ("Champion", None, 1, Decimal("5.00"))]


def test_payment_mix(scored, shop, table):
    paid = [("1", 1, "voucher", 1, "4.00"), ("1", 2, "credit_card", 2, "11.00"), ("2", 1, "credit_card", 3, "7.00"), ("4", 1, "boleto", 1, "5.00"),
            ("5", 1, "boleto", 1, "100.00"), ("none", 1, "boleto", 1, "1.00")]
    payments = table("payments", "order_id payment_sequential payment_type payment_installments payment_value", [(*p[:4], Decimal(p[4])) for p in paid])
    assert rows_of(segments.payment_mix_by_segment(scored, *shop, payments)) == [
        ("Champion", "credit_card", 2, Decimal("18.00"), 2.5), ("Champion", "voucher", 1, Decimal("4.00"), 1.0)]


def test_review_scores(scored, shop, table):
    reviews = table("reviews", "review_id order_id review_score", [("r1", "1", 5), ("r2", "1", 2), ("r3", "2", 1), ("r4", "2", None), ("r5", "4", 1), ("r6", "5", 1)])
    assert rows_of(segments.segment_review_scores(scored, *shop, reviews)) == [("Champion", 3, 2.67, 66.67)]


def test_state_mix(scored, table):
    buyers = table("buyers", "customer_id customer_state", [("a", "SP"), ("b", "sp "), ("c", None), ("e", "RJ")])
    assert rows_of(segments.segment_state_mix(scored, buyers)) == [
        ("SP", AT_RISK, 1, Decimal("10.00")), ("SP", "Champion", 1, Decimal("30.00")), (None, "Regular", 2, Decimal("0.05"))]


def test_migration(spark):
    first, later = dt.date(2020, 6, 30), dt.date(2020, 12, 31)
    snapshots = spark.createDataFrame([(first, "a", "Lost"), (first, "b", "Lost"), (later, "a", "Champion"), (later, "b", "Lost"), (later, "new", "Lost")],
                                      "snapshot_date date, customer_id string, rfm_segment string")
    assert rows_of(segments.segment_migration(snapshots, first, later)) == [("Lost", "Champion", 1), ("Lost", "Lost", 1), (None, "Lost", 1)]


def test_segment_return_rates(scored, table):
    # a is back after 90 days, b after 91, c only on the cutoff itself; the data end after 100 days.
    cutoff = dt.date(2020, 9, 30)
    back = [("a", 90), ("a", 95), ("b", 91), ("c", 0), ("other", 100)]
    orders = table("purchases", "order_id customer_id order_status order_purchase_timestamp",
                   [(f"o{i}", who, "delivered", dt.datetime(2020, 9, 30, 23) + dt.timedelta(days)) for i, (who, days) in enumerate(back)])
    assert rows_of(churn.segment_return_rates(scored, orders, cutoff)) == [
        (AT_RISK, 180, 0, 0, None, None), (AT_RISK, 90, 1, 0, 0.0, 100.0), ("Champion", 180, 0, 0, None, None), ("Champion", 90, 1, 1, 100.0, 0.0),
        ("Regular", 180, 0, 0, None, None), ("Regular", 90, 2, 0, 0.0, 100.0)]
