"""Whether a campaign paid: customers who were mailed beside those who were not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, delivered_with_revenue, without_guests

HORIZON_DAYS = 180
#: Standard errors on each side of the difference: a 95% interval.
WIDTH = 1.96


def campaign_lift(segments: DataFrame, mailed: DataFrame, purchases: DataFrame, lines: DataFrame, mailed_on: dt.date,
                  horizon: int = HORIZON_DAYS, status: str = DELIVERED) -> DataFrame:
    """Per segment and metric, how much more the customers of ``mailed`` did in the
    ``horizon`` days after the mailing than the others in ``segments``, with a 95%
    confidence interval of the difference.

    ``returned`` is the share with a delivered order, ``spend`` the mean value of
    these orders.  The guest account, which stands for many people, is left out.
    """
    day, sent = F.to_date(PURCHASE_TS), F.lit(mailed_on)
    later = (delivered_with_revenue(without_guests(purchases), lines, status).filter((day > sent) & (day <= F.date_add(sent, horizon)))
             .groupBy("customer_id").agg(F.sum("revenue").cast("double").alias("spend")))
    group = mailed.select("customer_id").distinct().withColumn("mailed", F.lit(True))
    outcomes = (without_guests(segments).select("customer_id", "rfm_segment").join(group, "customer_id", "left").join(later, "customer_id", "left"))
    metrics = F.expr("stack(2, 'returned', if(spend is null, 0D, 1D), 'spend', coalesce(spend, 0D)) as (metric, value)")
    rows = outcomes.select("rfm_segment", F.col("mailed").isNotNull().alias("mailed"), metrics)
    sides = {"mailed": F.when(F.col("mailed"), F.col("value")), "control": F.when(~F.col("mailed"), F.col("value"))}
    stats = rows.groupBy("rfm_segment", "metric").agg(
        *[F.count(v).alias(f"num_{s}") for s, v in sides.items()], *[F.avg(v).alias(f"mean_{s}") for s, v in sides.items()],
        *[F.var_samp(v).alias(f"var_{s}") for s, v in sides.items()])
    # A group of one has no variance, and an empty one no mean: the interval is null then.
    error = WIDTH * F.sqrt(F.try_divide("var_mailed", "num_mailed") + F.try_divide("var_control", "num_control"))
    lift = F.col("mean_mailed") - F.col("mean_control")
    return stats.select("rfm_segment", "metric", "num_mailed", "num_control", "mean_mailed", "mean_control", lift.alias("lift"),
                        (lift - error).alias("lift_low"), (lift + error).alias("lift_high"))
