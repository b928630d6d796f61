"""Named jobs over a folder of order tables.

Every job takes a ``SparkSession`` and the folder holding the tables
(``buyers.parquet``, ``purchases.parquet``, ...) and returns a DataFrame.
Jobs whose result can be stated in plain SQL ship that SQL beside them in
``plans/sql/<job>.sql``; it reads the tables as views under their own names
and serves as an independent check of the Spark plan.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a job's result (``plans/sql/<name>.sql``)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
