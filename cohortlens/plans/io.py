"""Input and output jobs: month-partitioned order files and analyst SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import scratch_path
from cohortlens.sources.sql import sql_report as run_sql
from cohortlens.sources.tables import read_table
from cohortlens.sources.writers import write_month_partitions

# An example analyst report over all order tables: what was ordered, paid and
# thought of it, per status, state and purchase month (null for orders without a time).
ORDERS_REPORT_SQL = """
WITH bought AS (SELECT order_id, sum(price + freight_value) AS value FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY order_id),
     paid AS (SELECT order_id, sum(payment_value) AS amount FROM payments GROUP BY order_id),
     told AS (SELECT order_id, sum(review_score) AS score, count(review_score) AS scores FROM reviews GROUP BY order_id)
SELECT order_status, upper(trim(customer_state)) AS state, date_format(order_purchase_timestamp, 'yyyy-MM') AS purchase_month,
       count(*) AS num_orders, count(DISTINCT customer_id) AS num_customers, sum(value) AS order_value, sum(amount) AS amount_paid,
       round(sum(score) / sum(scores), 2) AS mean_score
FROM (SELECT DISTINCT * FROM purchases)
LEFT JOIN buyers USING (customer_id) LEFT JOIN bought USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN told USING (order_id)
GROUP BY ALL
ORDER BY num_orders DESC, order_status, state, purchase_month
"""


def write_order_partitions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Orders written as one folder per purchase month, sorted by customer."""
    output = output or scratch_path(spark, "orders-by-month")
    return write_month_partitions(read_table(spark, root, "purchases"), output)


def sql_report(spark: SparkSession, root: str, sql: str = ORDERS_REPORT_SQL,
               args=None, limit: int | None = None) -> DataFrame:
    """An analyst's SQL over the registered tables, optionally the first N rows."""
    return run_sql(spark, root, sql, args, limit)
