"""Return and churn analyses for a marketplace where most buyers order once.

Churn is read as *failure to return*: a customer churned at horizon N if no
second delivered order followed the first within N days.  Each customer's
delivered orders are numbered by purchase time (then order id) with the
range-split numbering, so a placeholder account holding a large share of
orders is spread over many tasks; consecutive orders are then equi-joins on
the unique ``(customer_id, seq)`` key.  Analyses that need only the first and
second order use a per-customer window limited to two rows, which Spark
applies inside each task before the shuffle.

Day gaps compare dates with the time of day dropped.  A customer is
*eligible* at horizon N when their first order date is at least N days
before the latest delivered purchase date, so everyone counted has had the
full N days to come back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.calendar import month_label_of
from cohortlens.functions.rounding import cents, half_up_decimal, half_up_ratio
from cohortlens.operators.orders import (DELIVERED, PURCHASE_TS, delivered_orders, unique_lines,
                                         unique_orders)
from cohortlens.operators.ranking import add_row_number

HORIZONS = (90, 180, 365)


def numbered_orders(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders with ``order_date`` and ``seq`` (1, 2, ... per customer)."""
    orders = unique_orders(delivered_orders(purchases, status)) \
        .withColumn("order_date", F.to_date(PURCHASE_TS))
    return add_row_number(orders, [PURCHASE_TS, "order_id"], "seq", group_cols=["customer_id"])


def first_two(numbered: DataFrame) -> DataFrame:
    """Per customer: ``first_ts, first_date, first_order_id, second_date``."""
    return (numbered.filter(F.col("seq") <= 2)
            .groupBy("customer_id")
            .agg(F.min(F.when(F.col("seq") == 1, F.col(PURCHASE_TS))).alias("first_ts"),
                 F.min(F.when(F.col("seq") == 1, F.col("order_date"))).alias("first_date"),
                 F.min(F.when(F.col("seq") == 1, F.col("order_id"))).alias("first_order_id"),
                 F.min(F.when(F.col("seq") == 2, F.col("order_date"))).alias("second_date")))


def first_two_orders(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """``first_two`` of each customer's delivered orders, without numbering
    them all.  ``row_number() <= 2`` per customer is planned with a window
    group limit: each task keeps at most two rows per customer before the
    shuffle, so a customer holding a third of all orders still sends only two
    rows per task, and nothing is written or ranked beyond those rows."""
    orders = unique_orders(delivered_orders(purchases, status)) \
        .withColumn("order_date", F.to_date(PURCHASE_TS))
    w = Window.partitionBy("customer_id").orderBy(F.col(PURCHASE_TS).asc_nulls_first(),
                                                  F.col("order_id").asc_nulls_first())
    return first_two(orders.withColumn("seq", F.row_number().over(w)).filter(F.col("seq") <= 2))


def latest_date(purchases: DataFrame, status: str = DELIVERED):
    """Latest delivered purchase date, as a scalar subquery column."""
    return delivered_orders(purchases, status).agg(F.max(F.to_date(PURCHASE_TS))).scalar()


def eligible(first_date, last_date, horizon: int):
    return F.datediff(last_date, first_date) >= horizon


def returned(first_date, second_date, horizon: int):
    return F.coalesce(F.datediff(second_date, first_date) <= horizon, F.lit(False))


def _rates(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        half_up_ratio("num_returned", "num_eligible", 2, scale=100).alias("return_pct"),
        half_up_ratio(F.col("num_eligible") - F.col("num_returned"), "num_eligible", 2, scale=100)
        .alias("churn_pct"))


def return_rates(purchases: DataFrame, horizons: Sequence[int] = HORIZONS,
                 status: str = DELIVERED) -> DataFrame:
    """Share of eligible customers with a second order within N days."""
    firsts = first_two_orders(purchases, status)
    last = latest_date(purchases, status)
    aggs = []
    for n in horizons:
        ok = eligible(F.col("first_date"), last, n)
        aggs += [F.count_if(ok).alias(f"e{n}"),
                 F.count_if(ok & returned(F.col("first_date"), F.col("second_date"), n)).alias(f"r{n}")]
    one = firsts.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("horizon_days"), F.col(f"e{n}").alias("num_eligible"),
                                        F.col(f"r{n}").alias("num_returned")) for n in horizons]))
    flat = one.select(rows.alias("h")).select(
        F.col("h.horizon_days").cast("int").alias("horizon_days"),
        F.col("h.num_eligible").cast("bigint").alias("num_eligible"),
        F.col("h.num_returned").cast("bigint").alias("num_returned"))
    return _rates(flat)


def segment_return_rates(segments: DataFrame, purchases: DataFrame, cutoff,
                         horizons: Sequence[int] = (90, 180), status: str = DELIVERED) -> DataFrame:
    """Return rate per label scored at ``cutoff``, within N days after it."""
    cutoff_col = F.lit(cutoff).cast("date")
    nxt = (delivered_orders(purchases, status)
           .select("customer_id", F.to_date(PURCHASE_TS).alias("d"))
           .filter(F.col("d") > cutoff_col)
           .groupBy("customer_id").agg(F.min("d").alias("next_date")))
    last = latest_date(purchases, status)
    tagged = segments.select("customer_id", "rfm_segment").join(nxt, "customer_id", "left")
    aggs = []
    for n in horizons:
        open_window = F.date_add(cutoff_col, n) <= last
        back = F.coalesce(F.datediff("next_date", cutoff_col) <= n, F.lit(False))
        aggs += [F.count_if(open_window).alias(f"e{n}"), F.count_if(open_window & back).alias(f"r{n}")]
    # one pass over the customers for every horizon, then one row per horizon
    grouped = tagged.groupBy("rfm_segment").agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("horizon_days"), F.col(f"e{n}").alias("num_eligible"),
                                        F.col(f"r{n}").alias("num_returned")) for n in horizons]))
    out = grouped.select("rfm_segment", rows.alias("h")).select(
        "rfm_segment",
        F.col("h.horizon_days").cast("int").alias("horizon_days"),
        F.col("h.num_eligible").cast("bigint").alias("num_eligible"),
        F.col("h.num_returned").cast("bigint").alias("num_returned"))
    return _rates(out)


def repeat_gap_distribution(purchases: DataFrame, width: int = 30, cap: int = 360,
                            status: str = DELIVERED) -> DataFrame:
    """Days between consecutive delivered orders of a customer, in bins."""
    numbered = numbered_orders(purchases, status).select("customer_id", "seq", "order_date")
    prev = numbered.select("customer_id", (F.col("seq") + 1).alias("seq"), F.col("order_date").alias("prev_date"))
    gaps = numbered.join(prev, ["customer_id", "seq"], "inner") \
        .select(F.datediff("order_date", "prev_date").alias("gap"))
    bins = gaps.groupBy(F.least(F.floor(F.col("gap") / width) * width, F.lit(cap)).cast("int")
                        .alias("gap_bin_start")).agg(F.count(F.lit(1)).alias("num_gaps"))
    bins = bins.withColumn("all", F.sum("num_gaps").over(Window.partitionBy()))
    return bins.select("gap_bin_start", F.col("num_gaps").cast("bigint"),
                       half_up_ratio("num_gaps", "all", 2, scale=100).alias("pct_of_gaps"))


def return_time_survival(purchases: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Kaplan-Meier curve of days from first to second delivered order.

    Customers without a second order are censored at the latest delivered
    date.  Per-customer times are reduced to one row per day before the
    running sums and the running product, so the curve costs one small
    table however many customers there are.
    """
    firsts = first_two_orders(purchases, status)
    last = latest_date(purchases, status)
    times = firsts.select(
        F.when(F.col("second_date").isNotNull(), F.datediff("second_date", "first_date"))
        .otherwise(F.datediff(last, F.col("first_date"))).cast("bigint").alias("day"),
        F.col("second_date").isNotNull().alias("event"))
    per_day = times.groupBy("day").agg(F.count_if("event").alias("num_events"),
                                       F.count_if(~F.col("event")).alias("num_censored"))
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = per_day.withColumn("num_at_risk", F.sum(F.col("num_events") + F.col("num_censored")).over(later))
    factor = F.lit(1.0) - F.col("num_events").cast("double") / F.col("num_at_risk").cast("double")
    curve = curve.withColumn("survival", F.product(factor).over(upto))
    return curve.select("day", F.col("num_at_risk").cast("bigint"), F.col("num_events").cast("bigint"),
                        F.col("num_censored").cast("bigint"), F.col("survival").cast("double"))


def chi2_upper_tail(x: float, dof: float) -> float | None:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom:
    the regularised upper incomplete gamma Q(dof/2, x/2), by its power
    series below a + 1 and its continued fraction above."""
    if x is None or dof is None or math.isnan(x) or dof <= 0:
        return None
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    log_front = a * math.log(z) - z - math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        k = a
        for _ in range(10_000):
            k += 1
            term *= z / k
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = z + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return min(1.0, math.exp(log_front) * h)


@F.pandas_udf(T.DoubleType())
def chi2_p_value(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else chi2_upper_tail(float(a), float(b))
                      for a, b in zip(x, dof)], dtype="float64")


def cohort_return_chi_square(purchases: DataFrame, horizon: int = 90,
                             status: str = DELIVERED) -> DataFrame:
    """Pearson's test of whether N-day return rates differ between cohorts.

    The contingency table has one row per cohort month, so everything after
    the per-customer step runs on a table of at most a few hundred rows.
    """
    firsts = first_two_orders(purchases, status)
    last = latest_date(purchases, status)
    ok = eligible(F.col("first_date"), last, horizon)
    table = (firsts.filter(ok)
             .groupBy(month_label_of("first_ts").alias("cohort_month"))
             .agg(F.count_if(returned(F.col("first_date"), F.col("second_date"), horizon)).alias("o_ret"),
                  F.count(F.lit(1)).alias("n")))
    table = table.withColumn("o_not", F.col("n") - F.col("o_ret"))
    everything = Window.partitionBy()
    table = (table.withColumn("col_ret", F.sum("o_ret").over(everything))
             .withColumn("col_not", F.sum("o_not").over(everything))
             .withColumn("grand", F.sum("n").over(everything)))
    e_ret = F.col("n") * F.col("col_ret") / F.col("grand")
    e_not = F.col("n") * F.col("col_not") / F.col("grand")
    term = (F.when(e_ret > 0, F.pow(F.col("o_ret") - e_ret, 2) / e_ret).otherwise(0.0)
            + F.when(e_not > 0, F.pow(F.col("o_not") - e_not, 2) / e_not).otherwise(0.0))
    stats = table.agg(F.count(F.lit(1)).alias("num_cohorts"), F.sum(term).alias("stat"),
                      F.min("col_ret").alias("col_ret"), F.min("col_not").alias("col_not"))
    valid = (F.col("num_cohorts") >= 2) & (F.col("col_ret") > 0) & (F.col("col_not") > 0)
    chi = F.when(valid, F.col("stat").cast("double"))
    dof = (F.col("num_cohorts") - 1).cast("bigint")
    return stats.select(F.col("num_cohorts").cast("bigint"), dof.alias("degrees_of_freedom"),
                        chi.alias("chi_square"),
                        F.when(valid, chi2_p_value(chi, dof.cast("double"))).alias("p_value"))


def first_category_return_rates(purchases: DataFrame, lines: DataFrame, horizon: int = 90,
                                status: str = DELIVERED) -> DataFrame:
    """N-day return rate by the product categories of the first order."""
    firsts = first_two_orders(purchases, status)
    last = latest_date(purchases, status)
    firsts = firsts.filter(eligible(F.col("first_date"), last, horizon)).select(
        "customer_id", F.col("first_order_id").alias("order_id"),
        returned(F.col("first_date"), F.col("second_date"), horizon).alias("back"))
    categories = unique_lines(lines, "product_category").select("order_id", "product_category").distinct()
    grouped = (firsts.join(categories, "order_id", "inner")
               .groupBy("product_category")
               .agg(F.count(F.lit(1)).alias("num_eligible"), F.count_if("back").alias("num_returned")))
    return grouped.select("product_category", F.col("num_eligible").cast("bigint"),
                          F.col("num_returned").cast("bigint"),
                          half_up_ratio("num_returned", "num_eligible", 2, scale=100).alias("return_pct"))


def late_first_delivery_return_rates(purchases: DataFrame, horizon: int = 90,
                                     status: str = DELIVERED) -> DataFrame:
    """N-day return rate split by how the first delivered order arrived
    against its promised date: 'late', 'on_time_or_early' or 'unknown' (no
    delivery or estimate time)."""
    firsts = first_two_orders(purchases, status)
    last = latest_date(purchases, status)
    times = (purchases.select("order_id", "order_delivered_timestamp", "order_estimated_delivery_date")
             .dropDuplicates(["order_id"]))
    tagged = (firsts.filter(eligible(F.col("first_date"), last, horizon))
              .join(times, F.col("first_order_id") == F.col("order_id"), "left")
              .select(F.when(F.col("order_delivered_timestamp").isNull()
                             | F.col("order_estimated_delivery_date").isNull(), F.lit("unknown"))
                      .when(F.to_date("order_delivered_timestamp") > F.to_date("order_estimated_delivery_date"),
                            F.lit("late"))
                      .otherwise(F.lit("on_time_or_early")).alias("first_delivery"),
                      returned(F.col("first_date"), F.col("second_date"), horizon).alias("back")))
    grouped = tagged.groupBy("first_delivery").agg(F.count(F.lit(1)).alias("num_eligible"),
                                                   F.count_if("back").alias("num_returned"))
    return grouped.select("first_delivery", F.col("num_eligible").cast("bigint"),
                          F.col("num_returned").cast("bigint"),
                          half_up_ratio("num_returned", "num_eligible", 2, scale=100).alias("return_pct"))


def first_order_payments(payments: DataFrame) -> DataFrame:
    """Per order of the payment table: ``order_id, payment_installments``
    (the largest instalment count among its payment rows) and ``paid`` (the
    sum of its distinct payment rows; copies share ``payment_sequential``)."""
    rows = (payments.groupBy("order_id", "payment_sequential")
            .agg(F.max("payment_installments").alias("inst"), F.max("payment_value").alias("value")))
    return rows.groupBy("order_id").agg(F.max("inst").alias("payment_installments"),
                                        F.sum("value").alias("paid"))


def installment_return_rates(purchases: DataFrame, payments: DataFrame, horizon: int = 90,
                             status: str = DELIVERED) -> DataFrame:
    """N-day return rate and first-order spend by the instalment count of the
    first delivered order: ``payment_installments`` (null when that order has
    no payment row), eligible and returned customers, ``return_pct`` and
    ``avg_first_order_paid`` (mean paid amount of those first orders, half up
    to cents).  Buyers who spread a first purchase over many instalments may
    be stretched and come back less often."""
    firsts = first_two_orders(purchases, status)
    last = latest_date(purchases, status)
    tagged = (firsts.filter(eligible(F.col("first_date"), last, horizon))
              .join(first_order_payments(payments), F.col("first_order_id") == F.col("order_id"), "left")
              .select("payment_installments", "paid",
                      returned(F.col("first_date"), F.col("second_date"), horizon).alias("back")))
    grouped = tagged.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("num_eligible"), F.count_if("back").alias("num_returned"),
        F.sum("paid").alias("paid"), F.count("paid").alias("num_paid"))
    return grouped.select(
        F.col("payment_installments").cast("int"), F.col("num_eligible").cast("bigint"),
        F.col("num_returned").cast("bigint"),
        half_up_ratio("num_returned", "num_eligible", 2, scale=100).alias("return_pct"),
        half_up_decimal(cents("paid"), "num_paid").alias("avg_first_order_paid"))


def first_review_return_rates(purchases: DataFrame, reviews: DataFrame, horizon: int = 90,
                              status: str = DELIVERED) -> DataFrame:
    """N-day return rate by the review score of the first delivered order:
    ``first_review_score`` is the lowest score given to that order (null when
    it has no scored review), then eligible and returned customers and
    ``return_pct``.  Shows whether a poor first experience drives churn."""
    firsts = first_two_orders(purchases, status)
    last = latest_date(purchases, status)
    scores = (reviews.filter(F.col("review_score").isNotNull())
              .groupBy("order_id").agg(F.min("review_score").alias("first_review_score")))
    tagged = (firsts.filter(eligible(F.col("first_date"), last, horizon))
              .join(scores, F.col("first_order_id") == F.col("order_id"), "left")
              .select("first_review_score",
                      returned(F.col("first_date"), F.col("second_date"), horizon).alias("back")))
    grouped = tagged.groupBy("first_review_score").agg(F.count(F.lit(1)).alias("num_eligible"),
                                                       F.count_if("back").alias("num_returned"))
    return grouped.select(F.col("first_review_score").cast("int"), F.col("num_eligible").cast("bigint"),
                          F.col("num_returned").cast("bigint"),
                          half_up_ratio("num_returned", "num_eligible", 2, scale=100).alias("return_pct"))
