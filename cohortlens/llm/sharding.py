"""Shards of bounded size by extendible hashing.

Each row has a string of hash bits.  A shard is named by the bits its rows'
strings start with; a directory maps every string to one shard.  It begins with
one shard for all rows, and only a shard over the size limit is split on one
more bit, so the others stay where they are when data are added.  ``write_shards``
stores each shard as a file of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize

#: Whole texts are written twice, so they are compressed well.
CODEC = "zstd"
_BITS = 128
#: Bits that one pass over the rows looks ahead, beyond those that an even spread needs.
_AHEAD = 6


def shard_rows(rows: DataFrame, key_col: str, size_col: str, limit: int) -> DataFrame:
    """``rows`` with ``shard``, the bits that name their shard, so that each
    shard's sizes add up to at most ``limit``.

    A row over the limit has a shard of its own.  The key's hash decides; only
    where a repeated (or null) key alone is over the limit, further bits that
    differ between its rows split it.  Null sizes count as zero, an empty table
    gives an empty result, and a column named ``shard`` is replaced.
    """
    bits = lambda h: F.lpad(F.bin(h), 64, "0")
    left = materialize(rows.drop("shard").withColumns({
        "_size": F.coalesce(F.col(size_col), F.lit(0)).cast("bigint"),
        "_bits": F.concat(bits(F.xxhash64(key_col)), bits(F.xxhash64(F.monotonically_increasing_id())))}), "shard-rows", CODEC)
    total = left.agg(F.sum("_size")).first()[0] or 0
    low, depth = 0, min(_BITS, math.ceil(math.log2(max(total / limit, 1))) + _AHEAD)
    done = None
    while True:
        cell = F.substring("_bits", 1, depth)
        cells = left.groupBy(cell.alias("_cell")).agg(F.sum("_size").alias("size"), F.count("*").alias("n"))
        prefixes = cells.withColumn("shard", F.explode(F.transform(
            F.sequence(F.lit(low), F.lit(depth)), lambda d: F.substring("_cell", F.lit(1), d))))
        fitting = (prefixes.groupBy("shard").agg(F.sum("size").alias("size"), F.sum("n").alias("n"))
                   .filter((F.col("size") <= limit) | (F.col("n") == 1) | (F.length("shard") == _BITS)).select("shard"))
        directory = materialize(prefixes.select("_cell", "shard").join(fitting, "shard").groupBy("_cell")
                                .agg(F.min_by("shard", F.length("shard")).alias("shard")), "shard-directory")
        placed = left.withColumn("_cell", cell).join(directory, "_cell").drop("_cell")
        done = placed if done is None else done.unionByName(placed)
        left = left.withColumn("_cell", cell).join(directory, "_cell", "left_anti").drop("_cell")
        if left.isEmpty():
            return done.drop("_size", "_bits")
        left = materialize(left, "shard-rows", CODEC)
        low, depth = depth + 1, min(_BITS, depth + 8)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write rows with their ``shard`` to ``path``, one folder with one file for each
    shard, and read them back.  Earlier shards in ``path`` are replaced.

    A shard is written by one task, which its size limit keeps small.  An empty
    table leaves no folders and gives an empty result.
    """
    sharded.repartition("shard").write.mode("overwrite").partitionBy("shard").parquet(path, compression=CODEC)
    # The one shard of a small table has no bits, which a folder's name can only give as null.
    return (sharded.sparkSession.read.schema(sharded.schema).parquet(path)
            .withColumn("shard", F.coalesce("shard", F.lit(""))).select(*sharded.columns))
