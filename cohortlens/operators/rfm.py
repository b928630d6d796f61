"""Recency, frequency and monetary (RFM) metrics, exact quintile scores and
segment labels.

* *Scored orders* are delivered orders that have at least one line; an
  order's total is the sum of its line values.
* ``recency_days`` counts whole days from the customer's latest scored order
  date to the anchor: the latest scored order date overall, or an explicit
  ``as_of`` date (which also drops later orders).
* Scores are equal-count tiles over all customers (``ntile`` semantics: the
  first ``n mod 5`` tiles hold one row more), ordered ascending with nulls
  first by these total orders:

  ============  =====================================================
  ``m_score``   ``monetary, customer_id``
  ``f_score``   ``frequency, monetary, customer_id``
  ``r_score``   6 minus the tile of ``recency_days, frequency, monetary, customer_id``
  ============  =====================================================

  When most customers buy once, frequency ties are broken by spend, so
  ``f_score`` then follows ``m_score`` closely; breaking them by id alone
  would scatter one-time buyers across frequency tiles at random.

The customer metrics are written once under the checkpoint folder before
scoring, because the three rankings and their planning jobs all read them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.labels import SEGMENT_RULES, DEFAULT_SEGMENT, segment_label
from cohortlens.functions.rounding import cents, half_up_decimal, half_up_ratio, money
from cohortlens.operators.orders import DELIVERED, PURCHASE_TS, order_values
from cohortlens.operators.ranking import add_tiles, span_tile_starts, tile_columns
from cohortlens.session import materialize

BUCKETS = 5
#: Snapshots of customers that one task sorts.
TASK_SNAPSHOTS = 500_000
M_ORDER = ("monetary", "customer_id")
F_ORDER = ("frequency", "monetary", "customer_id")
R_ORDER = ("recency_days", "frequency", "monetary", "customer_id")
METRIC_COLS = ("customer_id", "recency_days", "frequency", "monetary")
SCORE_COLS = METRIC_COLS + ("r_score", "f_score", "m_score")
SEGMENT_COLS = SCORE_COLS + ("rfm_total", "rfm_segment")


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def customer_totals(values: DataFrame) -> DataFrame:
    """``customer_id, last_date, frequency, monetary`` from order values.

    Map-side partial aggregation keeps a hot customer to one row per task.
    """
    return (values.groupBy("customer_id")
            .agg(F.max("order_date").alias("last_date"),
                 F.count("order_id").alias("frequency"),
                 F.sum("order_total").alias("monetary")))


def with_recency(totals: DataFrame, anchor) -> DataFrame:
    return totals.select(
        "customer_id",
        F.datediff(anchor, F.col("last_date")).cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        money("monetary").alias("monetary"))


def purchased_until(purchases: DataFrame, as_of) -> DataFrame:
    """Purchases up to the end of a day, all if it is None; the filter is on the
    raw purchase time, so it reaches the scan."""
    as_of = _as_date(as_of)
    if as_of is None:
        return purchases
    end = F.lit(f"{as_of + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    return purchases.filter(F.col(PURCHASE_TS) < end)


def rfm_metrics(purchases: DataFrame, lines: DataFrame, as_of=None,
                status: str = DELIVERED) -> DataFrame:
    """Lazy per-customer metrics: ``customer_id, recency_days, frequency,
    monetary``.  The anchor is a scalar subquery over the same totals."""
    totals = customer_totals(order_values(purchased_until(purchases, as_of), lines, status))
    as_of = _as_date(as_of)
    anchor = F.lit(as_of) if as_of is not None else totals.agg(F.max("last_date")).scalar()
    return with_recency(totals, anchor)


def counted_metrics(purchases: DataFrame, lines: DataFrame, as_of=None,
                    status: str = DELIVERED) -> tuple[DataFrame, int]:
    """Customer metrics written under the checkpoint folder and read back,
    with the recency anchor resolved to a literal, and their row count.  One
    small job reads the count and the anchor together."""
    totals = materialize(customer_totals(order_values(purchased_until(purchases, as_of), lines, status)),
                         "customer-totals")
    as_of = _as_date(as_of)
    n, latest = totals.agg(F.count(F.lit(1)), F.max("last_date")).first()
    anchor_value = as_of if as_of is not None else latest
    anchor = F.lit(anchor_value).cast("date") if anchor_value is not None else F.lit(None).cast("date")
    return with_recency(totals, anchor), n


def materialized_metrics(purchases: DataFrame, lines: DataFrame, as_of=None,
                         status: str = DELIVERED) -> DataFrame:
    return counted_metrics(purchases, lines, as_of, status)[0]


def score_customers(metrics: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Add ``r_score, f_score, m_score`` to customer metrics."""
    scored = add_tiles(metrics, [("m_score", M_ORDER, False),
                                 ("f_score", F_ORDER, False),
                                 ("r_score", R_ORDER, True)],
                       buckets=buckets)
    return scored.select(*SCORE_COLS)


def label_customers(scores: DataFrame, rules=SEGMENT_RULES, default: str = DEFAULT_SEGMENT,
                    buckets: int = BUCKETS, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``rfm_total`` and the first matching ``rfm_segment``; the columns ``keep`` come first."""
    return scores.select(
        *keep, *SCORE_COLS,
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"),
        segment_label("r_score", "f_score", "m_score", rules, default, buckets).alias("rfm_segment"))


def rfm_scores(purchases: DataFrame, lines: DataFrame, as_of=None, status: str = DELIVERED) -> DataFrame:
    metrics, n = counted_metrics(purchases, lines, as_of, status)
    return score_customers(metrics)


def rfm_segments(purchases: DataFrame, lines: DataFrame, as_of=None, status: str = DELIVERED) -> DataFrame:
    """Scored and labelled customers: the columns of ``SEGMENT_COLS``."""
    return label_customers(rfm_scores(purchases, lines, as_of, status))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per label: customers, revenue, shares of the whole, mean revenue.

    The grouped result has at most one row per label, so the grand totals are
    a window over that tiny table rather than second scans of the customers.
    """
    per_label = (segments.groupBy("rfm_segment")
                 .agg(F.count(F.lit(1)).alias("num_customers"),
                      F.sum("monetary").alias("total_revenue"),
                      F.count("monetary").alias("num_with_revenue")))
    everything = Window.partitionBy()
    with_totals = (per_label
                   .withColumn("all_customers", F.sum("num_customers").over(everything))
                   .withColumn("all_revenue", F.sum("total_revenue").over(everything)))
    return with_totals.select(
        "rfm_segment",
        F.col("num_customers").cast("bigint"),
        half_up_ratio("num_customers", "all_customers", 1, scale=100).alias("pct_of_customers"),
        money("total_revenue").alias("total_revenue"),
        half_up_ratio(cents("total_revenue"), cents("all_revenue"), 1, scale=100).alias("pct_of_revenue"),
        half_up_decimal(cents("total_revenue"), "num_with_revenue").alias("avg_revenue_per_customer"))


def quantile_scores(values: DataFrame, value_col: str, key_col: str, out_col: str,
                    buckets: int = BUCKETS) -> DataFrame:
    """Equal-count tiles of a whole table ordered by ``(value, key)``.  The values
    are stored first, since ranking reads them more than once."""
    return add_tiles(materialize(values, "values"), [(out_col, (value_col, key_col), False)],
                     buckets=buckets)


def snapshot_totals(values: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Customer totals as they stood on sorted dates: ``customer_id, first_at,
    last_at, last_date, frequency, monetary``, a row for each time that they changed.

    ``first_at`` and ``last_at`` are the places in ``dates`` between which the
    totals held.  Each order is assigned to the first date on or after it and
    summed per customer and date, so a hot customer adds one row per date, and
    one who bought once has a single row however many dates follow.
    """
    at = reduce(add, [(F.col("order_date") > F.lit(d)).cast("int") for d in dates])
    news = (values.filter(F.col("order_date") <= F.lit(dates[-1]))
            .groupBy("customer_id", at.alias("first_at"))
            .agg(F.max("order_date").alias("last_date"),
                 F.count("order_id").alias("frequency"),
                 F.sum("order_total").alias("monetary")))
    so_far = Window.partitionBy("customer_id").orderBy("first_at")
    return news.select(
        "customer_id", "first_at", (F.lead("first_at", 1, len(dates)).over(so_far) - 1).alias("last_at"),
        F.max("last_date").over(so_far).alias("last_date"),
        F.sum("frequency").over(so_far).alias("frequency"),
        money(F.sum("monetary").over(so_far)).alias("monetary"))


def snapshot_segments(purchases: DataFrame, lines: DataFrame, dates, status: str = DELIVERED,
                      by_customer: bool = False) -> DataFrame:
    """RFM scores and labels as they stood on each date (anchor = that date),
    rescored from scratch per date: ``snapshot_date`` plus ``SEGMENT_COLS``.

    Customers are ranked by what changed, not once per date: on any date the one
    who bought last is the most recent, so one order serves all dates.  With
    ``by_customer`` all snapshots of a customer are in one task, so that windows
    over them move no rows.
    """
    dates = sorted({_as_date(d) for d in dates})
    totals = materialize(snapshot_totals(order_values(purchases, lines, status), dates), "snapshot-totals")
    totals = totals.withColumn("age", F.datediff(F.lit(dates[-1]), "last_date"))
    specs = [("m_score", M_ORDER, False), ("f_score", F_ORDER, False), ("r_score", ("age", *R_ORDER[1:]), True)]
    starts = span_tile_starts(totals, "first_at", "last_at", "at", [order for _, order, _ in specs], BUCKETS)
    if by_customer:
        snapshots = totals.agg(F.sum(F.col("last_at") - F.col("first_at") + 1)).first()[0] or 0
        totals = totals.repartition(1 + snapshots // TASK_SNAPSHOTS, "customer_id")
    each = totals.withColumn("at", F.explode(F.sequence("first_at", "last_at"))).join(F.broadcast(starts), "at")
    day = F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("at") + 1)
    scored = each.select(
        day.alias("snapshot_date"), "customer_id", F.datediff(day, "last_date").cast("bigint").alias("recency_days"),
        "frequency", "monetary", *tile_columns(specs, F.col("starts"), BUCKETS))
    return label_customers(scored, keep=("snapshot_date",))
