"""Cohort retention jobs: who comes back, month by month after the first
delivered order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import activity, cohorts
from cohortlens.session import scratch_path
from cohortlens.sources.tables import read_table
from cohortlens.sources.writers import write_result


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered buyer's first delivered order date and cohort month."""
    return cohorts.first_purchase(_purchases(spark, root))


def order_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered order's month offset from its customer's cohort."""
    return cohorts.order_periods(_purchases(spark, root))


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Customers per cohort month."""
    return cohorts.cohort_sizes(_purchases(spark, root))


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active buyers per cohort and month offset, all offsets."""
    return cohorts.cohort_activity(_purchases(spark, root))


def cohort_retention(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Monthly cohort retention for offsets 0 to 6, written to ``output``
    (replacing an earlier result) and read back, sorted by cohort and offset."""
    result = cohorts.cohort_retention(_purchases(spark, root))
    return write_result(result, output or scratch_path(spark, "cohort-retention")).orderBy("cohort_month", "period_number")


def cohort_retention_dense(spark: SparkSession, root: str) -> DataFrame:
    """Retention grid with zero cells filled in, for charting."""
    return cohorts.cohort_retention_dense(_purchases(spark, root))


def cumulative_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cohort back at least once by each month 1 to 6."""
    return cohorts.cumulative_cohort_retention(_purchases(spark, root))


def cohort_revenue_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohort revenue per month offset and its share of the first month."""
    return cohorts.cohort_revenue_retention(_purchases(spark, root),
                                            read_table(spark, root, "purchase_lines"))


def cohort_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue per cohort customer by month offset."""
    return cohorts.cohort_lifetime_value(_purchases(spark, root),
                                         read_table(spark, root, "purchase_lines"))


def monthly_active_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Active, new and returning buyers, orders and revenue per month."""
    return cohorts.monthly_active_buyers(_purchases(spark, root),
                                         read_table(spark, root, "purchase_lines"))


def one_time_buyer_share(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort, the customers who never placed a second delivered order."""
    return cohorts.one_time_buyer_share(_purchases(spark, root))


def cohort_retention_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohort retention split by customer state."""
    return cohorts.cohort_retention_by_state(_purchases(spark, root),
                                             read_table(spark, root, "buyers"))


def cohort_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohort retention for week offsets 0 to 12."""
    return cohorts.cohort_retention_weekly(_purchases(spark, root))


def customer_base_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per month: customers active at its start and end, new, won back and lapsed."""
    return activity.customer_base_flow(read_table(spark, root, "purchases"))
