"""Parquet tables of the order export, read with their declared schemas.

A table folder holds one ``<name>.parquet`` file or folder per table.  Reads
are lazy; Catalyst pushes column pruning and filters (for example on
``order_status``) down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schemas import SCHEMAS, TABLE_NAMES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def register_tables(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Register the tables as temporary views under their own names."""
    tables = read_tables(spark, root, names)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
