"""CSV exports of the order tables.

Columns are bound by the header name, never by position, so an export with
reordered columns loads correctly; a column map says which header holds a
declared column when the names differ.  Every field is read as text and cast to
the declared type with ``try_cast``; an empty field is null.  A field that is
present but fails its cast becomes null and its row is reported, with the
names of the failing columns, instead of failing the whole load.

Text fields may hold line breaks, commas and (doubled) quotes.  Such files are
read by one task each; exports without line breaks can be split with
``multi_line=False``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.schemas import SCHEMAS


#: Read for an empty field where a quoted empty one is empty text; no text holds it.
NO_VALUE = "\0"


def _raw_csv(spark: SparkSession, path: str, multi_line: bool, no_value: str = "") -> DataFrame:
    return (spark.read.option("nullValue", no_value).option("header", True).option("inferSchema", False)
            .option("multiLine", multi_line).option("mode", "PERMISSIVE").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_table(spark: SparkSession, path: str, table: str, multi_line: bool = True,
                   columns: Mapping[str, str] | None = None) -> tuple[DataFrame, list[str]]:
    """The table's declared columns as text, and the names of those that the
    header lacks, which are null.

    ``columns`` maps declared names to header names; others keep their own.  A
    declared name that the table does not have is an error.
    """
    columns = dict(columns or {})
    names = SCHEMAS[table].fieldNames()
    if unknown := sorted(set(columns) - set(names)):
        raise ValueError(f"{table} has no column {', '.join(unknown)}")
    raw = _raw_csv(spark, path, multi_line)
    missing = [name for name in names if columns.get(name, name) not in raw.columns]
    return raw.select(*[F.lit(None).cast("string").alias(name) if name in missing
                        else F.col(f"`{columns.get(name, name)}`").alias(name) for name in names]), missing


def typed_csv_table(text: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to the declared types.

    Returns ``(typed, rejects)``; ``rejects`` holds the text row and
    ``failed_columns`` for rows where a non-empty field failed its cast.
    """
    fields = SCHEMAS[table].fields
    casts = [F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").alias(f.name) for f in fields]
    failed = F.array_compact(F.array(*[
        F.when(F.col(f.name).isNotNull() & F.expr(f"try_cast(`{f.name}` AS {f.dataType.simpleString()})").isNull(),
               F.lit(f.name)) for f in fields]))
    tagged = text.select(*[F.col(f.name) for f in fields], failed.alias("failed_columns"))
    typed = text.select(*casts)
    rejects = tagged.filter(F.size("failed_columns") > 0)
    return typed, rejects


def load_csv_table(spark: SparkSession, path: str, table: str, output: str, multi_line: bool = True,
                   columns: Mapping[str, str] | None = None) -> DataFrame:
    """Load one CSV export: write ``output/table`` (Parquet, declared types)
    and ``output/rejects`` (rows with fields that failed their cast), each
    replaced as a whole, and return the loaded table read back.  A declared
    column that the header lacks is an error; ``load_csv_tables`` reports it
    instead."""
    text, missing = read_csv_table(spark, path, table, multi_line, columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    output = output.rstrip("/")
    _write_typed(text, table, f"{output}/table", f"{output}/rejects")
    return spark.read.schema(SCHEMAS[table]).parquet(f"{output}/table")


def _write_typed(text: DataFrame, table: str, target: str, rejected: str) -> None:
    typed, rejects = typed_csv_table(text, table)
    typed.write.mode("overwrite").parquet(target)
    rejects.write.mode("overwrite").parquet(rejected)


def load_csv_tables(spark: SparkSession, exports: Mapping[str, str], output: str, multi_line: bool = True,
                    columns: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Load the CSV exports of several tables into a folder that every job reads.

    ``exports`` maps table names to paths and ``columns`` table names to their
    column maps.  Writes ``output/<table>.parquet`` and
    ``output/rejects/<table>`` and returns one row per table: ``table_name,
    num_rows, num_rejects, missing_columns``.
    """
    output, report = output.rstrip("/"), []
    for table, path in exports.items():
        text, missing = read_csv_table(spark, path, table, multi_line, (columns or {}).get(table))
        target, rejected = f"{output}/{table}.parquet", f"{output}/rejects/{table}"
        _write_typed(text, table, target, rejected)
        report.append((table, spark.read.parquet(target).count(), spark.read.parquet(rejected).count(), missing))
    return spark.createDataFrame(report, "table_name string, num_rows bigint, num_rejects bigint, missing_columns array<string>")


def _named_columns(raw: DataFrame, table: str, headers: Mapping[str, str]) -> tuple[DataFrame, list[str]]:
    """The table's declared columns as text, fed by the headers that ``headers``
    maps to them, and the names of those that none feeds, which are null."""
    names = SCHEMAS[table].fieldNames()
    fed: dict[str, int] = {}
    for place, header in enumerate(raw.columns):
        column = headers.get(header)
        if column in names:
            if column in fed:
                raise ValueError(f"two headers of {table} feed {column}")
            fed[column] = place
    # By place, since names that differ in case only are one to Spark.
    placed = raw.toDF(*[f"c{i}" for i in range(len(raw.columns))])
    return placed.select(*[F.col(f"c{fed[n]}").alias(n) if n in fed else F.lit(None).cast("string").alias(n) for n in names]), \
        [n for n in names if n not in fed]


def column_contents(table: DataFrame, table_name: str, missing: Sequence[str] = ()) -> DataFrame:
    """One row per column: ``table_name, column_name, status, num_rows,
    num_values, num_distinct, text_length``.

    Each column is grouped by its values on its own, so its scan reads that column
    alone and equal values meet before they are shuffled.  ``text_length``
    counts the characters of a text column and is null for other types.
    """
    def of_column(name: str, kind: str) -> DataFrame:
        value = F.col("value")
        length = F.coalesce(F.sum(F.length(value) * F.col("count")), F.lit(0)) if kind == "string" else F.lit(None)
        return (table.groupBy(F.col(name).alias("value")).count().agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("num_rows"),
            F.coalesce(F.sum(F.when(value.isNotNull(), F.col("count"))), F.lit(0)).alias("num_values"),
            F.count(value).alias("num_distinct"), length.cast("bigint").alias("text_length"))
            .select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"),
                    F.lit("missing" if name in missing else "loaded").alias("status"), "*"))

    return reduce(DataFrame.unionByName, [of_column(name, kind) for name, kind in table.dtypes])


def load_mapped_exports(spark: SparkSession, exports: Mapping[str, str], output: str, headers: Mapping[str, str],
                        multi_line: bool = True) -> DataFrame:
    """Load CSV exports with foreign headers through one map from header to
    column, and report what each column received (see ``column_contents``).

    ``exports`` maps table names to paths.  Headers compare exactly, and those that
    the map doesn't name are left out, even if they look like a column's name.
    A column that no header feeds is null and reported as missing.  An empty
    field is null and a quoted empty one is empty text.  Writes
    ``output/<table>.parquet`` with the declared types, and rows with fields that
    failed their cast to ``output/rejects/<table>``, with those fields' names; earlier ones are replaced.
    """
    output, reports = output.rstrip("/"), []
    for table, path in exports.items():
        text, missing = _named_columns(_raw_csv(spark, path, multi_line, NO_VALUE), table, headers)
        target = f"{output}/{table}.parquet"
        _write_typed(text, table, target, f"{output}/rejects/{table}")
        reports.append(column_contents(spark.read.schema(SCHEMAS[table]).parquet(target), table, missing))
    return reduce(DataFrame.unionByName, reports)
