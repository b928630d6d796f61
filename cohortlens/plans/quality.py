"""Data-quality and loading jobs over the five raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import categories, privacy, quality
from cohortlens.schemas import KEYS, TABLE_NAMES
from cohortlens.session import scratch_path
from cohortlens.sources.tables import read_table, read_tables, table_path
from cohortlens.sources.writers import write_result


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, per table."""
    return quality.duplicate_keys(read_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """References to parent rows that do not exist."""
    return quality.orphan_rows(read_tables(spark, root))


def payment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order's expected payment: its line prices plus freight."""
    return quality.payment_totals(read_table(spark, root, "purchase_lines"))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose payments disagree with their lines, or lack either."""
    return quality.payment_reconciliation(read_table(spark, root, "purchases"),
                                          read_table(spark, root, "purchase_lines"),
                                          read_table(spark, root, "payments"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw table."""
    return quality.table_counts(read_tables(spark, root))


def status_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every order status spelling, its count and whether it is clean."""
    return quality.status_value_audit(read_table(spark, root, "purchases"))


def delivery_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose delivery times contradict their status or purchase time."""
    return quality.delivery_time_anomalies(read_table(spark, root, "purchases"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null and exact distinct counts for every column of every table."""
    return quality.column_profile(read_tables(spark, root))


def load_order_tables(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validate and load the five tables.

    Writes ``output/tables/<name>`` (valid rows, one per key, values
    unchanged) and ``output/quarantine/<name>`` (rejected rows with a
    ``reject_reason``), each replaced as a whole so a rerun after a stop
    leaves no partial output, and returns the counts per table.
    """
    output = (output or scratch_path(spark, "loaded-tables")).rstrip("/")
    tables = read_tables(spark, root)
    tagged = quality.reject_reasons(tables)
    rows = []
    for name in TABLE_NAMES:
        df = tagged[name]
        valid = df.filter(F.col("reject_reason").isNull()).drop("reject_reason")
        loaded = valid.dropDuplicates(list(KEYS[name]))
        loaded.write.mode("overwrite").parquet(f"{output}/tables/{name}")
        df.filter(F.col("reject_reason").isNotNull()) \
            .write.mode("overwrite").parquet(f"{output}/quarantine/{name}")
        read = tables[name].count()
        n_loaded = spark.read.parquet(f"{output}/tables/{name}").count()
        n_rejected = spark.read.parquet(f"{output}/quarantine/{name}").count()
        rows.append((name, read, n_loaded, read - n_loaded - n_rejected, n_rejected))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_repeated bigint, "
              "rows_rejected bigint")


def repaired_line_categories(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the line table to ``output`` with missing and misspelled categories
    repaired, and return what changed.  Every line is written once, with the columns
    of the line table, its old category and the change."""
    repaired = categories.repair_categories(read_table(spark, root, "purchase_lines"), read_table(spark, root, "line_offers"))
    written = write_result(repaired, table_path(output or scratch_path(spark, "repaired-lines"), "purchase_lines"))
    return written.select("order_item_id", "old_category", F.col("product_category").alias("new_category"), "change")


def short_id_release(spark: SparkSession, root: str, output: str | None = None, keys_output: str | None = None) -> DataFrame:
    """Write the five tables to ``output`` with short customer and order ids, and the
    list of ids they stand for to ``keys_output``, which stays in the house."""
    return privacy.release_with_short_ids(read_tables(spark, root), output or scratch_path(spark, "released-tables"),
                                          keys_output or scratch_path(spark, "released-keys"))
