"""Descriptive profile jobs: delivery, reviews, value mixes, customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import profiles, words
from cohortlens.operators.orders import order_values
from cohortlens.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-time buyers, delivery days, review, category and payment mixes."""
    return profiles.dataset_profile(_t(spark, root, "purchases"), _t(spark, root, "purchase_lines"),
                                    _t(spark, root, "payments"), _t(spark, root, "reviews"))


def delivery_performance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per state."""
    return profiles.delivery_performance_by_state(_t(spark, root, "purchases"), _t(spark, root, "buyers"))


def review_score_by_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Review scores by how early or late the order arrived."""
    return profiles.review_score_by_delivery_delay(_t(spark, root, "purchases"), _t(spark, root, "reviews"))


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    """Review scores of delivered orders per product category."""
    return profiles.category_review_scores(_t(spark, root, "purchases"), _t(spark, root, "purchase_lines"),
                                           _t(spark, root, "reviews"))


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Delivered order values in bins of 50."""
    return profiles.order_value_histogram(order_values(_t(spark, root, "purchases"),
                                                       _t(spark, root, "purchase_lines")))


def review_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours customers take to answer review requests, per score."""
    return profiles.review_response_times(_t(spark, root, "reviews"))


def state_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue and buyers per state and month."""
    return profiles.state_monthly_revenue(_t(spark, root, "purchases"), _t(spark, root, "purchase_lines"),
                                          _t(spark, root, "buyers"))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per customer: orders, delivered span, revenue, reviews."""
    return profiles.customer_order_summary(_t(spark, root, "purchases"), _t(spark, root, "purchase_lines"),
                                           _t(spark, root, "reviews"))


def order_sequence_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free delivered order numbers, overall and per customer."""
    return profiles.order_sequence_numbers(_t(spark, root, "purchases"))


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """Words by how much more often low reviews use them than others do."""
    return words.complaint_words(_t(spark, root, "reviews"))
