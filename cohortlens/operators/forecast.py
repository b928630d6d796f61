"""Forecasts of what each customer will order and spend.

The model looks one horizon back: how many orders followed in the horizon before
the cutoff, for each order that customers had placed by then?  That rate is
learned for customers of like frequency (by powers of two) and like recency (in
months), and drawn towards the rate of the frequency alone, and that towards all
customers' rate, where few customers are alike.  Today's orders times the rate
are the orders to expect, and each is expected to be worth the customer's mean
order, drawn towards the mean of all orders.

Orders after the cutoff only serve to judge the forecast.  All sums are of
whole numbers or decimals, so a rerun gives the same forecast to the last digit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.rounding import money
from cohortlens.operators.orders import DELIVERED, order_values
from cohortlens.session import materialize

HORIZON_DAYS = 180
#: Orders that the wider group's rate counts for beside a narrower group's own.
PRIOR_ORDERS = 50
#: Orders that the mean of all orders counts for beside a customer's own.
PRIOR_VALUES = 3
#: Customers whose last order is older count as one group.
MOST_MONTHS = 12


def customer_history(values: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What each customer had ordered a horizon before the cutoff, at the cutoff,
    and in the horizon after it, from one pass over the orders."""
    day, now = F.col("order_date"), F.lit(cutoff)
    before, until = F.date_sub(now, horizon), F.date_add(now, horizon)
    past = day <= now
    return (values.filter(day <= until).groupBy("customer_id").agg(
        F.count_if(day <= before).alias("orders_before"), F.max(F.when(day <= before, day)).alias("last_before"),
        F.count_if(past).alias("orders"), F.max(F.when(past, day)).alias("last_date"),
        F.sum(F.when(past, F.col("order_total"))).alias("spend"), F.count(F.when(past, F.col("order_total"))).alias("valued"),
        F.count_if(day > now).alias("actual_orders"), F.sum(F.when(day > now, F.col("order_total"))).alias("actual_spend"))
        .filter("orders > 0"))


def _group(orders: str, last: str, at: Column) -> list[Column]:
    months = F.least(F.floor(F.datediff(at, F.col(last)) / 30), F.lit(MOST_MONTHS))
    return [F.floor(F.log2(F.col(orders))).cast("int").alias("often"), months.cast("int").alias("months")]


def order_rates(history: DataFrame, at: Column, prior: float = PRIOR_ORDERS) -> DataFrame:
    """``often, months, rate``: orders that followed per earlier order.  A null
    ``months`` stands for the frequency alone, and a null ``often`` for everyone;
    the table has a few hundred rows at most."""
    followed = F.sum(F.col("orders") - F.col("orders_before")).alias("followed")
    known = history.filter("orders_before > 0").select("*", *_group("orders_before", "last_before", at))
    sums = known.rollup("often", "months").agg(followed, F.sum("orders_before").alias("had"))
    everyone, alike = Window.partitionBy(), Window.partitionBy("often")
    all_rate = F.max(F.when(F.col("often").isNull(), F.col("followed") / F.col("had"))).over(everyone)
    drawn = lambda towards: (F.col("followed") + prior * towards) / (F.col("had") + prior)
    sums = sums.withColumn("all_rate", all_rate).withColumn("own_rate", drawn(F.col("all_rate")))
    often_rate = F.max(F.when(F.col("months").isNull(), F.col("own_rate"))).over(alike)
    return (sums.withColumn("often_rate", often_rate)
            .select("often", "months", F.when(F.col("often").isNull(), F.col("all_rate")).when(F.col("months").isNull(), F.col("own_rate"))
                    .otherwise(drawn(F.col("often_rate"))).alias("rate")))


def customer_value_forecast(purchases: DataFrame, lines: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS,
                            status: str = DELIVERED) -> DataFrame:
    """``customer_id, expected_orders, expected_spend, actual_orders, actual_spend``
    for every customer with an order up to ``cutoff``, over the ``horizon`` days after it.

    Without orders older than a horizon there is nothing to learn from, and nothing is expected.
    """
    history = materialize(customer_history(order_values(purchases, lines, status), cutoff, horizon), "customer-history")
    rates = materialize(order_rates(history, F.date_sub(F.lit(cutoff), horizon)), "order-rates")
    now = history.select("*", *_group("orders", "last_date", F.lit(cutoff)))
    exact = rates.filter("months is not null")
    often = rates.filter("months is null and often is not null").select("often", F.col("rate").alias("often_rate"))
    all_rate = rates.filter("often is null").agg(F.max("rate")).scalar()
    mean = history.agg((F.sum("spend") / F.sum("valued")).cast("double")).scalar()
    value = (F.coalesce(F.col("spend"), F.lit(0)).cast("double") + PRIOR_VALUES * F.coalesce(mean, F.lit(0.0))) / (F.col("valued") + PRIOR_VALUES)
    expected = F.col("orders") * F.coalesce("rate", "often_rate", all_rate, F.lit(0.0))
    return (now.join(F.broadcast(exact), ["often", "months"], "left").join(F.broadcast(often), "often", "left")
            .select("customer_id", expected.alias("expected_orders"), F.greatest(expected * value, F.lit(0.0)).alias("expected_spend"),
                    "actual_orders", money(F.coalesce("actual_spend", F.lit(0))).alias("actual_spend")))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row that judges a forecast: customers, expected and actual totals,
    the error of the total in percent, and the mean absolute error per customer
    beside that of expecting the same of everyone."""
    same_orders, same_spend = forecast.agg(F.avg("actual_orders")).scalar(), forecast.agg(F.avg("actual_spend").cast("double")).scalar()
    off = lambda a, b: F.avg(F.abs(a - F.col(b).cast("double")))
    bias = lambda a, b: 100 * (F.sum(a) - F.sum(F.col(b).cast("double"))) / F.sum(F.col(b).cast("double"))
    return forecast.withColumns({"_orders": same_orders, "_spend": same_spend}).agg(
        F.count("*").alias("num_customers"),
        F.sum("expected_orders").alias("expected_orders"), F.sum("actual_orders").alias("actual_orders"),
        bias("expected_orders", "actual_orders").alias("orders_error_pct"),
        off(F.col("expected_orders"), "actual_orders").alias("orders_mean_error"),
        off(F.col("_orders"), "actual_orders").alias("orders_mean_error_same_for_all"),
        F.sum("expected_spend").alias("expected_spend"), money(F.sum("actual_spend")).alias("actual_spend"),
        bias("expected_spend", "actual_spend").alias("spend_error_pct"),
        off(F.col("expected_spend"), "actual_spend").alias("spend_mean_error"),
        off(F.col("_spend"), "actual_spend").alias("spend_mean_error_same_for_all"))
