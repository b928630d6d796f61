"""Churn jobs: return rates, repeat gaps, survival and return propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import churn, drivers, features, forecast, propensity, rfm
from cohortlens.plans.segmentation import SNAPSHOT_DATES
from cohortlens.session import scratch_path
from cohortlens.sources.tables import read_table
from cohortlens.sources.writers import write_result

CUTOFF = dt.date(2020, 9, 30)


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers back within 90, 180 and 365 days of their first order."""
    return churn.return_rates(read_table(spark, root, "purchases"))


def segment_return_rates(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    """Return rate within 90 and 180 days after a cutoff, per segment at the cutoff."""
    purchases, lines = read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines")
    segments = rfm.rfm_segments(purchases, lines, as_of=cutoff)
    return churn.segment_return_rates(segments, purchases, cutoff)


def repeat_gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive delivered orders, in 30-day bins."""
    return churn.repeat_gap_distribution(read_table(spark, root, "purchases"))


def return_time_survival(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curve of the time to a second delivered order."""
    return churn.return_time_survival(read_table(spark, root, "purchases"))


def cohort_return_chi_square(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square test of 90-day return rates across monthly cohorts."""
    return churn.cohort_return_chi_square(read_table(spark, root, "purchases"))


def first_category_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """90-day return rate by the categories of the first delivered order."""
    return churn.first_category_return_rates(read_table(spark, root, "purchases"),
                                             read_table(spark, root, "purchase_lines"))


def return_propensity_model(spark: SparkSession, root: str, cutoff=CUTOFF, horizon: int = 180) -> DataFrame:
    """Probability that each customer scored at the cutoff returns within
    ``horizon`` days, from a logistic model fitted on RFM features."""
    purchases, lines = read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines")
    segments = rfm.rfm_segments(purchases, lines, as_of=cutoff)
    scored, _auc = propensity.fit_and_score(
        propensity.labelled_features(segments, purchases, cutoff, horizon))
    return scored


def late_delivery_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """90-day return rate by whether the first delivered order arrived late."""
    return churn.late_first_delivery_return_rates(read_table(spark, root, "purchases"))


def payment_installment_risk(spark: SparkSession, root: str) -> DataFrame:
    """90-day return rate and first-order spend by the first order's instalment count."""
    return churn.installment_return_rates(read_table(spark, root, "purchases"),
                                          read_table(spark, root, "payments"))


def first_review_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """90-day return rate by the lowest review score of the first delivered order."""
    return churn.first_review_return_rates(read_table(spark, root, "purchases"),
                                           read_table(spark, root, "reviews"))


def customer_value_forecast(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    """Each customer's expected orders and spend in the 180 days after a cutoff,
    beside what they then bought."""
    return forecast.customer_value_forecast(read_table(spark, root, "purchases"), read_table(spark, root, "purchase_lines"), cutoff)


def customer_forecast_errors(spark: SparkSession, root: str, cutoff=CUTOFF) -> DataFrame:
    """How far ``customer_value_forecast`` was off, in total and per customer."""
    return forecast.forecast_errors(customer_value_forecast(spark, root, cutoff))


def monthly_customer_features(spark: SparkSession, root: str, output: str | None = None, dates=SNAPSHOT_DATES) -> DataFrame:
    """What was known of each customer at every month end, and whether they came
    back, written to ``output`` with a folder per date."""
    rows = features.customer_features(*[read_table(spark, root, t) for t in ("purchases", "purchase_lines", "reviews")], dates)
    return write_result(rows, output or scratch_path(spark, "customer-features"), by="snapshot_date", gather=False)


def first_order_return_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How late delivery, a poor review, instalments, several items and the value
    of the first order go with returning within 90 days."""
    return drivers.first_order_return_drivers(*[read_table(spark, root, t) for t in ("purchases", "purchase_lines", "payments", "reviews")])
