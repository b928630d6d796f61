"""Chi-square test and return-propensity model, checked by brute force."""

import math

import pytest

from cohortlens.operators import churn, propensity, rfm
from cohortlens.plans import churn as churn_jobs
from cohortlens.sources.tables import read_table
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("x, dof, p", [(3.841458820694124, 1, 0.05), (18.307038053275146, 10, 0.05),
                                       (0.0, 3, 1.0), (2.0, 2, math.exp(-1.0)),
                                       (100.0, 30, None)])
def test_chi2_upper_tail_known_values(x, dof, p):
    if p is None:
        # even degrees of freedom have a closed form: exp(-z) * sum z^i / i!
        z = x / 2
        p = math.exp(-z) * sum(z ** i / math.factorial(i) for i in range(dof // 2))
    assert churn.chi2_upper_tail(x, dof) == pytest.approx(p, rel=1e-3)


CONTINGENCY = """
WITH delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS ts FROM purchases
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
n AS (SELECT *, CAST(ts AS DATE) AS d,
             row_number() OVER (PARTITION BY customer_id ORDER BY ts, order_id) AS seq FROM delivered),
f AS (SELECT customer_id, min(ts) FILTER (WHERE seq = 1) AS ft, min(d) FILTER (WHERE seq = 1) AS fd,
             min(d) FILTER (WHERE seq = 2) AS sd FROM n GROUP BY 1)
SELECT strftime(ft, '%Y-%m') AS cohort,
       count(*) FILTER (WHERE coalesce(date_diff('day', fd, sd) <= 90, false)) AS ret,
       count(*) FILTER (WHERE NOT coalesce(date_diff('day', fd, sd) <= 90, false)) AS notret
FROM f WHERE date_diff('day', fd, (SELECT max(d) FROM n)) >= 90 GROUP BY 1
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chi_square_matches_brute_force(spark, scale):
    root = data_dir(scale)
    _, table = duckdb_rows(CONTINGENCY, root)
    col_r = sum(r[1] for r in table)
    col_n = sum(r[2] for r in table)
    grand = col_r + col_n
    stat = 0.0
    for _, ret, notret in table:
        for obs, col in ((ret, col_r), (notret, col_n)):
            exp = (ret + notret) * col / grand
            stat += (obs - exp) ** 2 / exp
    row = churn_jobs.cohort_return_chi_square(spark, root).collect()[0]
    assert row["num_cohorts"] == len(table)
    assert row["degrees_of_freedom"] == len(table) - 1
    assert row["chi_square"] == pytest.approx(stat, rel=1e-9)
    assert row["p_value"] == pytest.approx(churn.chi2_upper_tail(stat, len(table) - 1), rel=1e-9)


def test_propensity_model_beats_chance_on_held_out_customers(spark):
    root = data_dir("sf0.01")
    purchases, lines = read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines")
    segments = rfm.rfm_segments(purchases, lines, as_of=churn_jobs.CUTOFF)
    data = propensity.labelled_features(segments, purchases, churn_jobs.CUTOFF, 180)
    scored, auc = propensity.fit_and_score(data)
    rows = scored.collect()
    assert len(rows) == segments.count()
    assert all(0.0 <= r["return_probability"] <= 1.0 for r in rows)
    assert any(r["is_holdout"] for r in rows) and not all(r["is_holdout"] for r in rows)
    assert auc > 0.5


def test_first_two_orders_keep_two_rows_per_customer_before_the_shuffle(spark):
    import datetime as dt
    import random

    from cohortlens.schemas import PURCHASES

    rng = random.Random(5)
    base = dt.datetime(2021, 1, 1)
    rows = []
    for i in range(600):
        # one hot customer holds about a third of the orders; equal times tie-break on order id
        cust = "hot" if i % 3 == 0 else f"c{rng.randrange(80)}"
        rows.append((f"o{i:04d}", cust, "delivered", base + dt.timedelta(days=rng.randrange(40)), None, None))
    rows += [rows[0], rows[3]]  # copies of orders count once
    rows.append(("x1", "c1", "canceled", base - dt.timedelta(days=9), None, None))
    purchases = spark.createDataFrame(rows, PURCHASES).repartition(6)
    firsts = churn.first_two_orders(purchases)
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    by_customer = {}
    for oid, cust, status, ts, _, _ in set(rows):
        if status == "delivered":
            by_customer.setdefault(cust, []).append((ts, oid))
    want = {}
    for cust, orders in by_customer.items():
        orders.sort()
        second = orders[1][0].date() if len(orders) > 1 else None
        want[cust] = (orders[0][0], orders[0][0].date(), orders[0][1], second)
    got = {r["customer_id"]: (r["first_ts"], r["first_date"], r["first_order_id"], r["second_date"])
           for r in firsts.collect()}
    assert got == want
