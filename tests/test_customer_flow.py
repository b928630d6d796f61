"""Customers over time, on made-up rows whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.operators import activity, baskets, forecast, rfm, segments, words
from cohortlens.operators.orders import GUEST

D = dt.date


@pytest.fixture()
def orders(table):
    """Delivered orders from (customer, 'YYYY-MM-DD'), numbered o0, o1, ..."""
    def make(*rows):
        return table("purchases", "order_id customer_id order_status order_purchase_timestamp",
                     [(f"o{i}", who, "delivered", dt.datetime.fromisoformat(f"{day} 12:00:00")) for i, (who, day) in enumerate(rows)])

    return make


def test_active_base(orders):
    # a buys again in time, b is active to the last day of March and comes back in June, c's reach ends a day before May does.
    rows = orders(("a", "2020-01-31"), ("a", "2020-04-15"), ("b", "2020-01-01"), ("b", "2020-06-10"), ("c", "2020-03-01"), (None, "2020-02-01"))
    got = {r[0]: tuple(r)[1:] for r in activity.customer_base_flow(rows).collect()}
    assert got == {"2020-01": (0, 2, 0, 0, 2), "2020-02": (2, 0, 0, 0, 2), "2020-03": (2, 1, 0, 0, 3),
                   "2020-04": (3, 0, 0, 1, 2), "2020-05": (2, 0, 0, 1, 1), "2020-06": (1, 0, 1, 0, 2)}
    assert activity.customer_base_flow(orders()).count() == 0


def test_months_without_anyone_are_left_out(orders):
    got = [r.month for r in activity.customer_base_flow(orders(("a", "2019-01-10"), ("a", "2020-01-10"))).orderBy("month").collect()]
    assert got == ["2019-01", "2019-02", "2019-03", "2019-04", "2020-01"]


def test_segment_periods(spark):
    dates = [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30)]
    labels = {"back again": "AABA", "late": " BBB", "last only": "   C"}
    snapshots = spark.createDataFrame([(who, day, label) for who, run in labels.items() for day, label in zip(dates, run) if label != " "],
                                      "customer_id string, snapshot_date date, rfm_segment string")
    got = sorted(map(tuple, segments.segment_history(snapshots).collect()))
    assert got == [("back again", "A", dates[0], dates[2], 2), ("back again", "A", dates[3], None, 1), ("back again", "B", dates[2], dates[3], 1),
                   ("last only", "C", dates[3], None, 1), ("late", "B", dates[1], None, 3)]


def line_table(table, *rows):
    """Lines from (order, category), each worth 10 and there twice."""
    return table("purchase_lines", "order_item_id order_id product_category price freight_value",
                 2 * [(i, order, category, Decimal("9.00"), Decimal("1.00")) for i, (order, category) in enumerate(rows)])


def test_next_categories(orders, table):
    # o0 -> o1 -> o2 are a's, o3 -> o4 are b's; o5 and o6 are guests', and o7 -> o8 lacks lines.
    bought = orders(("a", "2020-01-01"), ("a", "2020-01-02"), ("a", "2020-01-03"), ("b", "2020-01-01"), ("b", "2020-01-01"),
                    (GUEST, "2020-01-01"), (GUEST, "2020-01-02"), ("c", "2020-01-01"), ("c", "2020-01-02"))
    lines = line_table(table, ("o0", "x"), ("o0", "x"), ("o0", None), ("o1", "x"), ("o2", "Y"), ("o3", "x"), ("o4", "y"), ("o5", "x"), ("o6", "x"), ("o7", "x"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in baskets.next_category_transitions(bought, lines).collect()}
    assert got == {("x", "x"): (1, 33.33, 1.0), (None, "x"): (1, 100.0, 3.0), ("x", "Y"): (1, 33.33, 1.0), ("x", "y"): (1, 33.33, 1.0)}


def test_products_and_sellers(orders, table):
    bought = orders(("a", "2020-01-01"), ("a", "2020-01-11"), ("a", "2020-01-31"), ("b", "2020-01-01"), ("c", "2020-12-01"), (GUEST, "2020-12-31"))
    lines = line_table(table, ("o0", "x"), ("o0", "x"), ("o1", "x"), ("o2", "x"), ("o3", "x"), ("o4", "x"), ("o5", "x"))
    offers = table("line_offers", "order_item_id product_id seller_id",
                   [(0, "p", "s"), (1, "p", "t"), (2, "p", None), (3, "p", "s"), (4, None, "s"), (5, "q", "s"), (6, "p", "s"), (99, "r", "u")])
    assert sorted(map(tuple, baskets.product_repurchase_rates(bought, lines, offers).collect())) == [
        ("p", 1, 1, 2, 100.0, 15.0), ("q", 1, 0, 0, 0.0, None)]
    # c can't be judged yet; with t, a came back to others only.
    assert sorted(map(tuple, baskets.seller_return_rates(bought, lines, offers).collect())) == [
        ("s", 3, 2, 1, 1, 50.0, 50.0), ("t", 1, 1, 1, 0, 100.0, 0.0)]


def test_complaint_words(table):
    # The third comment has a combining accent, the last one no word.
    comments = [(1, "Ruim, ruim! Não"), (2, "NÃO2ruim"), (5, "café"), (4, "bom não"), (3, "12 🙂"), (None, "ruim"), (5, None)]
    reviews = table("reviews", "review_id review_score review_comment", [(f"r{i}", *row) for i, row in enumerate(comments)])
    got = {r.word: tuple(r)[1:] for r in words.complaint_words(reviews).collect()}
    assert {w: row[:2] for w, row in got.items()} == {"ruim": (2, 0), "não": (2, 1), "café": (0, 1), "bom": (0, 1)}
    assert got["ruim"][2] == pytest.approx((2.5 * 2.5) / (0.5 * 0.5)) and got["bom"][2] == pytest.approx((0.5 * 1.5) / (1.5 * 2.5))


def test_forecast_learns_nothing_from_later_orders(orders, table):
    cutoff = D(2020, 9, 30)
    old = [(f"c{i}", "2020-01-15") for i in range(40)] + [(f"c{i}", "2020-06-15") for i in range(10)]
    new = [("c0", "2020-10-01"), ("c0", "2021-03-29"), ("c0", "2021-03-30"), ("new", "2020-12-01")]
    lines = line_table(table, *[(f"o{i}", "x") for i in range(len(old + new))])
    full = {r.customer_id: r for r in forecast.customer_value_forecast(orders(*old, *new), lines, cutoff).collect()}
    past = {r.customer_id: r for r in forecast.customer_value_forecast(orders(*old), lines, cutoff).collect()}
    assert {c: tuple(r)[1:3] for c, r in full.items()} == {c: tuple(r)[1:3] for c, r in past.items()}
    assert len(full) == 40 and tuple(full["c0"])[3:] == (2, Decimal("20.00")) and tuple(past["c0"])[3:] == (0, Decimal("0.00"))
    # Ten of forty customers had come back: so may a quarter of those who bought once.
    assert full["c20"].expected_orders == full["c30"].expected_orders == pytest.approx(0.25)
    assert full["c20"].expected_spend == pytest.approx(2.5) and full["c1"].expected_orders > full["c20"].expected_orders
    judged = forecast.forecast_errors(forecast.customer_value_forecast(orders(*old, *new), lines, cutoff)).first()
    assert judged.num_customers == 40 and judged.actual_orders == 2
    assert judged.orders_error_pct == pytest.approx(100 * (sum(r.expected_orders for r in full.values()) - 2) / 2)


def test_forecast_without_history(orders, table):
    lines = line_table(table, ("o0", "x"))
    row = forecast.customer_value_forecast(orders(("a", "2020-09-01")), lines, D(2020, 9, 30)).first()
    assert tuple(row) == ("a", 0.0, 0.0, 0, Decimal("0.00"))


def test_history_moves_no_snapshots(table):
    orders = table("purchases", "order_id customer_id order_status order_purchase_timestamp", [("o1", "a", "delivered", dt.datetime(2020, 1, 1))])
    lines = table("purchase_lines", "order_item_id order_id", [(1, "o1")])
    dates = [dt.date(2020, 1, 31), dt.date(2020, 2, 29)]
    history = segments.segment_history(rfm.snapshot_segments(orders, lines, dates, by_customer=True))
    assert [tuple(r)[2:] for r in history.collect()] == [(dates[0], None, 2)]
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Generate") < plan.index("RepartitionByExpression")
    assert history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("- Exchange") == 1
