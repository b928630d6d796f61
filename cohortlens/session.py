"""Session-level helpers: the shared checkpoint folder and materialised tables.

Intermediate results that several later stages read (for example customer
metrics that feed three quantile rankings) are written once as Parquet under
the cluster's shared checkpoint folder.  That cuts the lineage, so a lost
executor re-reads files instead of recomputing the whole upstream plan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts.

    Uses ``spark.checkpoint.dir`` from the session.  Only when it is unset and
    Spark runs in local mode (tests, notebooks on one machine) is a private
    folder made and set as the context's checkpoint folder; a cluster without the setting is
    an error, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        # The setting is a core one and cannot change in a running session;
        # the context's checkpoint folder can, and is read back above.
        root = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cohortlens-{label}-{uuid.uuid4().hex}"


#: Folders that ``materialize`` made in this run.
_made: list[str] = []


def release_intermediates(spark: SparkSession) -> int:
    """Delete what ``materialize`` has written in this run, and return the number
    of folders.  Call it once the results that build on them have been read or
    written; DataFrames that still depend on them fail afterwards."""
    released = 0
    while _made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_made.pop())
        released += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return released


def materialize(df: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.  Tables
    of long texts take less room with the ``codec`` zstd than with the session's own.

    The result has no lineage to the inputs of ``df``; its row count comes
    from Parquet footers without scanning data.  ``release_intermediates`` deletes
    the files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path, compression=codec)
    _made.append(path)
    return spark.read.parquet(path)
