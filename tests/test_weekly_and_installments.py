"""Weekly cohorts, and return rates by instalment count and review score,
on small hand-built orders checked against values worked out by hand."""

import datetime as dt

from cohortlens.operators import churn, cohorts
from cohortlens.schemas import PAYMENTS, PURCHASES


def _ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def _order(oid, cust, day, status="delivered", hour=12):
    return (oid, cust, status, _ts(day, hour), None, None)


def test_weekly_cohorts_count_monday_boundaries(spark):
    rows = [
        # a: first order on Sunday 2021-01-03 (week of Mon 2020-12-28); Monday 01-04 is one week on
        _order("a1", "a", "2021-01-03", hour=23), _order("a2", "a", "2021-01-04", hour=0),
        _order("a2", "a", "2021-01-04", hour=0),  # a copied row counts once
        # b: same week as a, back 13 weeks later (outside the 0-12 grid)
        _order("b1", "b", "2020-12-28"), _order("b2", "b", "2021-03-29"),
        # c: two orders inside one week, then a cancelled one that does not count
        _order("c1", "c", "2021-01-04"), _order("c2", "c", "2021-01-10"),
        _order("c3", "c", "2021-01-11", status="canceled"),
        # hot customer with many orders in week 0 and week 2
        *[_order(f"h{i}", "h", "2021-01-05") for i in range(30)],
        *[_order(f"k{i}", "h", "2021-01-19") for i in range(30)],
        # no customer: ignored
        _order("n1", None, "2021-01-05"),
    ]
    purchases = spark.createDataFrame(rows, PURCHASES)
    got = {(r["cohort_week"], r["period_number"]): (r["num_active_customers"], r["cohort_size"], r["retention_pct"])
           for r in cohorts.cohort_retention_weekly(purchases).collect()}
    w0, w1 = dt.date(2020, 12, 28), dt.date(2021, 1, 4)
    assert got == {
        (w0, 0): (2, 2, 100.0),
        (w0, 1): (1, 2, 50.0),
        (w1, 0): (2, 2, 100.0),
        (w1, 2): (1, 2, 50.0),
    }


def test_installment_return_rates_by_first_order(spark):
    rows = [
        # x: first order paid in 3 instalments over two payment rows (one copied), back in 10 days
        _order("x1", "x", "2021-01-01"), _order("x2", "x", "2021-01-11"),
        # y: first order in 1 instalment, never back
        _order("y1", "y", "2021-01-02"),
        # z: first order without any payment row, back after 200 days
        _order("z1", "z", "2021-01-03"), _order("z2", "z", "2021-07-22"),
        # w: first order too late to be eligible for 90 days
        _order("w1", "w", "2021-06-01"),
        # latest delivered purchase date, sets the eligibility horizon
        _order("v1", "v", "2021-07-25"),
    ]
    payments = [
        ("x1", 1, "credit_card", 3, 100.10), ("x1", 2, "voucher", 1, 20.00),
        ("x1", 2, "voucher", 1, 20.00),  # a copy of payment row 2
        ("x2", 1, "credit_card", 10, 500.00),  # second orders do not matter
        ("y1", 1, "boleto", 1, 55.55),
        ("w1", 1, "boleto", 3, 9.99),
    ]
    from decimal import Decimal

    purchases = spark.createDataFrame(rows, PURCHASES)
    pay = spark.createDataFrame([(o, s, t, i, Decimal(str(v))) for o, s, t, i, v in payments], PAYMENTS)
    got = {r["payment_installments"]: (r["num_eligible"], r["num_returned"], r["return_pct"],
                                       r["avg_first_order_paid"])
           for r in churn.installment_return_rates(purchases, pay).collect()}
    assert got == {
        3: (1, 1, 100.0, Decimal("120.10")),
        1: (1, 0, 0.0, Decimal("55.55")),
        None: (1, 0, 0.0, None),
    }


def test_first_review_return_rates_use_the_lowest_score(spark):
    from cohortlens.schemas import REVIEWS

    rows = [
        _order("x1", "x", "2021-01-01"), _order("x2", "x", "2021-02-01"),
        _order("y1", "y", "2021-01-02"),
        _order("z1", "z", "2021-01-03"), _order("z2", "z", "2021-01-04"),
        _order("v1", "v", "2021-07-25"),
    ]
    reviews = [
        ("r1", "x1", 4, None, _ts("2021-01-05"), None), ("r2", "x1", 2, "late", _ts("2021-01-06"), None),
        ("r3", "x2", 1, None, _ts("2021-02-05"), None),  # reviews of later orders do not count
        ("r4", "y1", None, None, _ts("2021-01-07"), None),  # a review without a score
        ("r5", "z1", 5, None, _ts("2021-01-07"), None),
    ]
    purchases = spark.createDataFrame(rows, PURCHASES)
    rev = spark.createDataFrame(reviews, REVIEWS)
    got = {r["first_review_score"]: (r["num_eligible"], r["num_returned"], r["return_pct"])
           for r in churn.first_review_return_rates(purchases, rev).collect()}
    assert got == {2: (1, 1, 100.0), None: (1, 0, 0.0), 5: (1, 1, 100.0)}
