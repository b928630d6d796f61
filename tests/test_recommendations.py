"""Offers on made-up purchases whose result was worked out by hand."""

import datetime as dt

from cohortlens.operators.orders import GUEST
from cohortlens.operators.recommendations import offer_hit_rates, product_recommendations

CUTOFF = dt.date(2020, 6, 30)


def shop(table, rows):
    """Delivered orders of one product each, from (customer, date, product)."""
    orders = table("purchases", "order_id customer_id order_status order_purchase_timestamp",
                   2 * [(f"o{i}", who, "delivered", dt.datetime.fromisoformat(f"{day} 12:00:00")) for i, (who, day, _) in enumerate(rows)])
    lines = table("purchase_lines", "order_item_id order_id", 2 * [(i, f"o{i}") for i in range(len(rows))])
    return orders, lines, table("line_offers", "order_item_id product_id", [(i, product) for i, (_, _, product) in enumerate(rows)])


PAST = [("a", "2020-01-01", "rug"), ("a", "2020-01-02", "bed"), ("a", "2020-06-30", "bed"), ("b", "2020-01-01", "cup"), ("c", "2020-01-01", "cup"),
        ("d", "2020-01-01", "cup"), (GUEST, "2020-01-01", "toy"), ("e", "2020-01-01", None)]
LATER = [("a", "2020-07-01", "cup"), ("b", "2020-12-27", "bed"), ("c", "2020-12-28", "bed"), ("f", "2020-07-01", "new")]


def test_own_products_come_before_best_sellers(table):
    offers = lambda rows, size: {tuple(r)[:2]: tuple(r)[2:] for r in product_recommendations(*shop(table, rows), CUTOFF, size).collect()}
    got = offers(PAST + LATER, 2)
    assert got == {("a", 1): ("bed", False), ("a", 2): ("rug", False), ("b", 1): ("cup", False), ("b", 2): ("bed", True),
                   ("c", 1): ("cup", False), ("c", 2): ("bed", False), ("d", 1): ("cup", False), ("d", 2): ("bed", False)}
    assert {k: v[0] for k, v in offers(PAST, 2).items()} == {k: v[0] for k, v in got.items()}
    assert len(offers(PAST, 10)) == 4 * 3  # no more offers than products
    assert offers(LATER, 2) == {}


def test_hit_rates(table):
    got = {r.method: tuple(r)[1:] for r in offer_hit_rates(*shop(table, PAST + LATER), CUTOFF, 2).collect()}
    assert got == {"own offers": (8, 1, 12.5), "best sellers": (8, 2, 25.0)}
