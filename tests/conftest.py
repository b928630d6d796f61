import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cohortlens.schemas import SCHEMAS


def data_dir(scale: str) -> str:
    """Folder of one scale of the order tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("cohortlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortlens-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="cohortlens-test-")


@pytest.fixture()
def table(spark):
    def make(name, columns, rows):
        """A table from some of its columns; the others are null."""
        columns = columns.split()
        full = [tuple(dict(zip(columns, row)).get(c) for c in SCHEMAS[name].fieldNames()) for row in rows]
        return spark.createDataFrame(full, SCHEMAS[name])

    return make
