"""Features, return drivers, campaign results and repaired categories on made-up rows."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from cohortlens.operators import campaigns, categories, drivers, features
from cohortlens.operators.orders import GUEST

D = dt.datetime
ORDER = "order_id customer_id order_status order_purchase_timestamp order_delivered_timestamp order_estimated_delivery_date"


def test_features_know_only_the_past(table):
    # The first order arrives late, after the first snapshot; its review is answered later still.
    first = ("o1", "a", "delivered", D(2020, 1, 31, 23), D(2020, 2, 10), D(2020, 2, 9, 12))
    orders = [first, first, ("o2", "a", "delivered", D(2020, 8, 1), None, None), ("o3", "b", "canceled", D(2020, 1, 1), None, None)]
    lines = table("purchase_lines", "order_item_id order_id price freight_value", [(1, "o1", Decimal("5.00"), Decimal("1.00")), (2, "o1", Decimal("5.00"), None)])
    reviews = table("reviews", "review_id order_id review_score review_answer_timestamp",
                    [("r1", "o1", 4, D(2020, 3, 31, 9)), ("r2", "o1", 1, D(2020, 3, 31, 9)), ("r3", "o1", 5, None), ("r4", "o1", None, D(2020, 2, 1))])
    dates = [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31)]
    build = lambda rows: {r[0]: tuple(r)[1:] for r in features.customer_features(table("purchases", ORDER, rows), lines, reviews, dates, horizon=123).collect()}
    six = Decimal("6.00")
    got = build(orders)
    assert got == {dates[0]: ("a", 0, 0, 1, six, 0, None, False), dates[1]: ("a", 29, 29, 1, six, 1, None, False), dates[2]: ("a", 60, 60, 1, six, 1, 2.5, True)}
    assert {d: row[:-1] for d, row in build(orders[:2]).items()} == {d: row[:-1] for d, row in got.items()}
    assert build([]) == {}
    plan = features.customer_features(table("purchases", ORDER, orders), lines, reviews, dates)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan  # what is known is stored once, and not moved once per snapshot


def test_logistic_fit_is_at_the_minimum(spark):
    draw = np.random.default_rng(5)
    x = np.c_[draw.integers(0, 2, 400), draw.exponential(2, 400)].astype(float)
    y = (draw.random(400) < 1 / (1 + np.exp(1 - x[:, 0] + 0.5 * x[:, 1]))).astype(float)
    rows = spark.createDataFrame(np.c_[x, y].tolist(), "a double, b double, outcome double")
    beta, error = drivers.fit_logistic(rows, ["a", "b"])
    full = np.c_[np.ones(400), x]
    p = 1 / (1 + np.exp(-full @ beta))
    assert full.T @ (p - y) + np.r_[0, beta[1:]] == pytest.approx([0, 0, 0], abs=1e-6)
    curve = (full * (p * (1 - p))[:, None]).T @ full + np.diag([0, 1, 1])
    assert error == pytest.approx(np.sqrt(np.diag(np.linalg.inv(curve))))


def test_first_order_factors(table):
    day = D(2020, 1, 1)
    orders = table("purchases", ORDER, [
        ("o1", "late", "delivered", day, D(2020, 1, 9), D(2020, 1, 8)), ("o2", "late", "delivered", D(2020, 2, 1), None, None),
        ("o3", "in time", "delivered", day, D(2020, 1, 8, 20), D(2020, 1, 8)), ("o4", "new", "delivered", D(2020, 6, 1), None, None)])
    line = (1, "o1", Decimal("40.00"), Decimal("10.00"))
    lines = table("purchase_lines", "order_item_id order_id price freight_value", [line, line, (2, "o3", Decimal("1.00"), None), (3, "o3", None, None)])
    payments = table("payments", "order_id payment_installments", [("o1", 1), ("o1", 2), ("o3", 1)])
    reviews = table("reviews", "review_id order_id review_score", [("r1", "o1", 5), ("r2", "o1", 2), ("r3", "o3", None)])
    got = sorted(map(tuple, drivers.first_order_factors(orders, lines, payments, reviews).collect()))
    assert got == [(0, 0, 0, 1, 0, 0), (1, 1, 1, 0, 0.5, 1)]
    assert drivers.first_order_return_drivers(orders.filter("order_id <> 'o2'"), lines, payments, reviews).count() == 0


def test_campaign_lift(spark, table):
    segments = spark.createDataFrame([(c, "A") for c in "abcd"] + [("e", "B"), (GUEST, "A")], "customer_id string, rfm_segment string")
    mailed = spark.createDataFrame([("a",), ("a",), ("b",), ("e",), ("not scored",)], "customer_id string")
    sent = dt.date(2020, 1, 1)
    orders = table("purchases", ORDER, [(f"o{i}", who, "delivered", when, None, None) for i, (who, when) in enumerate(
        [("a", D(2020, 1, 2)), ("b", D(2020, 1, 1, 23)), ("c", D(2020, 6, 30)), ("c", D(2020, 6, 29)), ("d", D(2020, 7, 1)), (GUEST, D(2020, 1, 2))])])
    lines = table("purchase_lines", "order_item_id order_id price freight_value", [(i, f"o{i}", Decimal("8.00"), Decimal("2.00")) for i in (0, 1, 2, 4, 5)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in campaigns.campaign_lift(segments, mailed, orders, lines, sent, horizon=180).collect()}
    assert got["A", "returned"] == pytest.approx((2, 2, 0.5, 0.5, 0, -1.96 * 0.5**0.5, 1.96 * 0.5**0.5))
    assert got["A", "spend"][:5] == (2, 2, 5.0, 0.0, 5.0)
    assert got["B", "spend"] == (1, 0, 0.0, None, None, None, None)


def test_categories_come_from_the_product(spark, table):
    names = {1: "Bed  Linen", 2: "bed_linen", 3: None, 4: " rugs", 5: "rugs", 6: "bed-linen ", 7: " ", 8: "TOYS", 9: "lamps", 10: "desks"}
    rows = [(i, name) for i, name in names.items()]
    lines = table("purchase_lines", "order_item_id product_category", rows + rows[:1])
    products = {1: "p", 2: "p", 3: "p", 5: "p", 4: "q", 7: None, 9: "tie", 10: "tie"}
    offers = table("line_offers", "order_item_id product_id", list(products.items()))
    repaired = categories.repair_categories(lines, offers)
    got = {r.order_item_id: (r.product_category, r.change) for r in repaired.collect()}
    assert got == {1: ("bed_linen", "respelled"), 2: ("bed_linen", "same"), 3: ("bed_linen", "filled"), 4: ("rugs", "respelled"),
                   5: ("bed_linen", "replaced"), 6: ("bed_linen", "respelled"), 7: (None, "unknown"), 8: ("toys", "respelled"),
                   9: ("desks", "replaced"), 10: ("desks", "same")}
    again = categories.repair_categories(repaired.select(*lines.columns), offers)
    assert {r.change for r in again.collect()} == {"same", "unknown"}
