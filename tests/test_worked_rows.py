"""Reports on a few made-up rows whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cohortlens.operators import churn, profiles, quality


def test_payments_against_lines(table):
    orders = table("purchases", "order_id", [("paid",), ("paid",), ("short",), ("unpaid",), ("empty",)])
    money = Decimal
    first = (1, "paid", money("10.00"), money("1.00"))
    lines = table("purchase_lines", "order_item_id order_id price freight_value", [
        first, first, (2, "paid", money("5.00"), None), (3, "short", money("20.00"), money("2.00")),
        (4, "unpaid", money("1.00"), money("1.00")), (5, "not an order", money("9.00"), money("9.00"))])
    payments = table("payments", "order_id payment_value", [
        ("paid", money("10.00")), ("paid", money("6.00")), ("short", money("21.99")), ("unpaid", None), ("empty", money("5.00"))])
    got = {r.order_id: tuple(r)[1:] for r in quality.payment_reconciliation(orders, lines, payments).collect()}
    assert got == {"short": (money("22.00"), money("21.99"), money("-0.01"), "mismatch"),
                   "unpaid": (money("2.00"), None, None, "no_payment"),
                   "empty": (None, money("5.00"), None, "no_lines")}


def test_customer_summary_counts_only_exact_delivered_orders(table):
    day = dt.datetime(2020, 1, 1, 8)
    orders = table("purchases", "order_id customer_id order_status order_purchase_timestamp", [
        ("o1", "x", "delivered", day), ("o1", "x", "delivered", day), ("o2", "x", "canceled", day),
        ("o3", "x", "Delivered", day), ("o4", "y", "delivered", None), ("o5", None, "delivered", day)])
    line = (1, "o1", Decimal("10.00"), Decimal("1.00"))
    lines = table("purchase_lines", "order_item_id order_id price freight_value",
                  [line, line, (2, "o1", Decimal("7.00"), None), (3, "o2", Decimal("50.00"), Decimal("0.00"))])
    reviews = table("reviews", "review_id order_id review_score",
                    [("r1", "o1", 5), ("r2", "o2", 2), ("r3", "o2", None), ("r4", "o3", 3)])
    got = {r.customer_id: tuple(r)[1:] for r in profiles.customer_order_summary(orders, lines, reviews).collect()}
    assert got == {"x": (3, 1, day, day, Decimal("11.00"), 3.33), "y": (1, 0, None, None, Decimal("0.00"), None)}


def test_review_answers_and_comments(table):
    asked = dt.datetime(2020, 1, 1)
    reviews = table("reviews", "review_id review_score review_comment review_creation_date review_answer_timestamp", [
        ("r1", 5, "good", asked, asked + dt.timedelta(hours=1)), ("r2", 5, " \n", asked, asked + dt.timedelta(hours=2)),
        ("r3", 1, None, asked, asked + dt.timedelta(minutes=10)), ("r4", 3, "never answered", asked, None)])
    assert sorted(map(tuple, profiles.review_response_times(reviews).collect())) == [(1, 1, 0.17, 0.0), (5, 2, 1.5, 50.0)]


def test_survival_with_customers_who_have_not_returned(table):
    bought = [("a", 1), ("a", 11), ("b", 1), ("c", 11), ("d", 6), ("d", 8), ("d", 9)]
    orders = table("purchases", "order_id customer_id order_status order_purchase_timestamp",
                   [(f"o{i}", who, "delivered", dt.datetime(2020, 1, day, 12)) for i, (who, day) in enumerate(bought)])
    got = sorted(map(tuple, churn.return_time_survival(orders).collect()))
    assert [row[:4] for row in got] == [(0, 4, 0, 1), (2, 3, 1, 0), (10, 2, 1, 1)]
    assert [row[4] for row in got] == pytest.approx([1, 2 / 3, 1 / 3])
