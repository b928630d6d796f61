"""What in the first order goes with coming back, each factor net of the others.

A logistic regression with a small penalty on the coefficients, fitted by
Newton's method.  Spark sums the slope and curvature of the loss over all
customers in one pass per step; only those few sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.churn import eligible, first_two_orders, latest_date, returned
from cohortlens.operators.orders import DELIVERED, order_line_totals
from cohortlens.session import materialize

FACTORS = ("late", "low_review", "instalments", "several_items", "value")
PENALTY = 1.0
HORIZON_DAYS = 90
#: Standard errors on each side of a coefficient: a 95% interval.
WIDTH = 1.96


def first_order_factors(purchases: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame, horizon: int = HORIZON_DAYS,
                        status: str = DELIVERED) -> DataFrame:
    """``FACTORS`` of each eligible customer's first order as numbers, 0 where data
    are missing, and ``outcome``: 1 if the customer returned within ``horizon`` days."""
    firsts = (first_two_orders(purchases, status).filter(eligible(F.col("first_date"), latest_date(purchases, status), horizon))
              .select(F.col("first_order_id").alias("order_id"), returned(F.col("first_date"), F.col("second_date"), horizon).alias("back")))
    late = F.to_date("order_delivered_timestamp") > F.to_date("order_estimated_delivery_date")
    arrivals = purchases.groupBy("order_id").agg(F.max(late).alias("late"))
    scores = reviews.groupBy("order_id").agg(F.max(F.col("review_score").isin(1, 2)).alias("low_review"))
    paid = payments.groupBy("order_id").agg(F.max(F.col("payment_installments") >= 2).alias("instalments"))
    joined = firsts
    for side in (arrivals, scores, paid, order_line_totals(lines)):
        joined = joined.join(side, "order_id", "left")
    number = lambda column: F.coalesce(column.cast("double"), F.lit(0.0))
    return joined.select(*[number(F.col(c)).alias(c) for c in ("late", "low_review", "instalments")],
                         number(F.col("num_lines") >= 2).alias("several_items"), (number(F.col("order_total")) / 100).alias("value"),
                         number(F.col("back")).alias("outcome"))


def _loss(rows: DataFrame, names: Sequence[str], beta: np.ndarray, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The penalised log loss at ``beta`` (the constant first), its gradient and Hessian."""
    x = [F.lit(1.0)] + [F.col(n) for n in names]
    z = sum((F.lit(float(b)) * v for b, v in zip(beta[1:], x[1:])), F.lit(float(beta[0])))
    odds = F.exp(-F.abs("z"))
    chance = F.when(F.col("z") >= 0, 1 / (1 + odds)).otherwise(odds / (1 + odds))
    scored = rows.withColumn("z", z).withColumn("p", chance)
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = scored.agg(F.sum(F.greatest("z", F.lit(0.0)) + F.log1p(odds) - F.col("outcome") * F.col("z")),
                      *[F.sum((F.col("p") - F.col("outcome")) * v) for v in x],
                      *[F.sum(F.col("p") * (1 - F.col("p")) * x[i] * x[j]) for i, j in pairs]).first()
    held = penalty * np.r_[0.0, np.ones(len(names))]
    hessian = np.diag(held)
    for (i, j), s in zip(pairs, sums[1 + len(x):]):
        hessian[i, j] += s
        hessian[j, i] = hessian[i, j]
    return sums[0] + held @ beta**2 / 2, np.array(sums[1:1 + len(x)]) + held * beta, hessian


def fit_logistic(rows: DataFrame, names: Sequence[str], penalty: float = PENALTY, tolerance: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients of ``outcome`` on a constant and the columns ``names``, and their
    standard errors.  ``rows`` must hold both outcomes.  A step that would raise the
    loss is halved, so the fit always gets to the minimum."""
    share = rows.agg(F.avg("outcome")).first()[0]
    beta = np.r_[np.log(share / (1 - share)), np.zeros(len(names))]
    loss, gradient, hessian = _loss(rows, names, beta, penalty)
    while True:
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < tolerance:
            return beta - step, np.sqrt(np.diag(np.linalg.inv(hessian)))
        after = _loss(rows, names, beta - step, penalty)
        while after[0] > loss + 1e-12 * abs(loss) and np.abs(step).max() >= tolerance:
            step = step / 2
            after = _loss(rows, names, beta - step, penalty)
        beta, (loss, gradient, hessian) = beta - step, after


def first_order_return_drivers(purchases: DataFrame, lines: DataFrame, payments: DataFrame, reviews: DataFrame, horizon: int = HORIZON_DAYS,
                               status: str = DELIVERED) -> DataFrame:
    """``factor, num_customers, odds_ratio, odds_low, odds_high``: by how much each
    factor multiplies the odds of returning, with a 95% interval, and how many
    customers have it.  No rows if all customers returned, or none."""
    rows = materialize(first_order_factors(purchases, lines, payments, reviews, horizon, status), "first-order-factors")
    counts = rows.agg(F.count("*").alias("all"), F.count_if(F.col("outcome") > 0).alias("back"), *[F.count_if(F.col(n) > 0).alias(n) for n in FACTORS]).first()
    result = []
    if 0 < counts["back"] < counts["all"]:
        beta, error = fit_logistic(rows, FACTORS)
        odds = np.exp(np.stack([beta, beta - WIDTH * error, beta + WIDTH * error], 1))[1:]
        result = [(name, counts[name], *map(float, row)) for name, row in zip(FACTORS, odds)]
    return rows.sparkSession.createDataFrame(result, "factor string, num_customers bigint, odds_ratio double, odds_low double, odds_high double")
