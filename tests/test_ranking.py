"""The range-split numbering equals Spark's single-partition window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators.ranking import add_row_number, add_tiles, span_tile_starts, tile_columns, tile_of_rank


def _rows(n, seed=3, hot_share=0.0):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        group = "hot" if rnd.random() < hot_share else f"g{rnd.randrange(20)}"
        value = None if rnd.random() < 0.05 else rnd.randrange(4)
        out.append((f"k{i:05d}", group, value, rnd.choice([None, 1.5, 2.5, 3.5])))
    return out


SCHEMA = "key string, grp string, v int, w double"


@pytest.mark.parametrize("ranges", [None, 3, 40])
def test_global_row_number_matches_window(spark, ranges):
    df = spark.createDataFrame(_rows(400), SCHEMA).repartition(5)
    got = add_row_number(df, ["v", "w", "key"], "rn", ranges=ranges)
    w = Window.orderBy(F.col("v").asc_nulls_first(), F.col("w").asc_nulls_first(), "key")
    want = df.withColumn("rn", F.row_number().over(w))
    assert sorted(got.select("key", "rn").collect()) == sorted(want.select("key", "rn").collect())


@pytest.mark.parametrize("ranges", [None, 3, 40])
def test_group_row_number_with_hot_group(spark, ranges):
    df = spark.createDataFrame(_rows(500, seed=9, hot_share=0.4), SCHEMA).repartition(4)
    got = add_row_number(df, ["v", "key"], "rn", group_cols=["grp"], ranges=ranges)
    w = Window.partitionBy("grp").orderBy(F.col("v").asc_nulls_first(), "key")
    want = df.withColumn("rn", F.row_number().over(w))
    assert sorted(got.select("key", "rn").collect()) == sorted(want.select("key", "rn").collect())


@pytest.mark.parametrize("n", [0, 1, 2, 4, 5, 6, 7, 11, 60, 233])
def test_tiles_match_ntile(spark, n):
    df = spark.createDataFrame(_rows(n, seed=n), SCHEMA) if n else spark.createDataFrame([], SCHEMA)
    got = add_tiles(df, [("t", ["v", "key"], False), ("u", ["w", "key"], True)], ranges=9)
    want = (df.withColumn("t", F.ntile(5).over(Window.orderBy(F.col("v").asc_nulls_first(), "key")))
              .withColumn("u", 6 - F.ntile(5).over(Window.orderBy(F.col("w").asc_nulls_first(), "key"))))
    assert sorted(got.select("key", "t", "u").collect()) == sorted(want.select("key", "t", "u").collect())


def test_group_tiles_match_partitioned_ntile(spark):
    df = spark.createDataFrame(_rows(300, seed=5, hot_share=0.5), SCHEMA)
    got = add_tiles(df, [("t", ["v", "key"], False)], group_cols=["grp"], ranges=11)
    w = Window.partitionBy("grp").orderBy(F.col("v").asc_nulls_first(), "key")
    want = df.withColumn("t", F.ntile(5).over(w))
    assert sorted(got.select("key", "t").collect()) == sorted(want.select("key", "t").collect())


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_tiles_of_groups_that_share_rows(spark, block_rows):
    rows = [(*row, i % 7, min(i % 7 + i % 4, 8)) for i, row in enumerate(_rows(300))]
    df = spark.createDataFrame(rows, f"{SCHEMA}, first int, last int")
    specs = [("t", ["v", "key"], False), ("u", ["w", "v", "key"], True)]
    starts = span_tile_starts(df, "first", "last", "g", [order for _, order, _ in specs], ranges=5, block_rows=block_rows)
    each = df.withColumn("g", F.explode(F.sequence("first", "last")))
    got = each.join(starts, "g").select("g", "key", *tile_columns(specs, F.col("starts")))
    tile = lambda *cols: F.ntile(5).over(Window.partitionBy("g").orderBy(*[F.col(c).asc_nulls_first() for c in cols]))
    want = each.select("g", "key", tile("v", "key").alias("t"), (6 - tile("w", "v", "key")).alias("u"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_seven_rows_give_the_ntile_pattern(spark):
    df = spark.range(1, 8).select(F.col("id").alias("r"))
    got = [r[0] for r in df.select(tile_of_rank(F.col("r"), 7, 5)).orderBy(F.col("r")).collect()]
    assert sorted(got) == [1, 1, 2, 2, 3, 4, 5]


@pytest.mark.parametrize("n", [3, 300])
def test_no_single_task_window_at_any_size(spark, n):
    df = spark.createDataFrame(_rows(n), SCHEMA)
    for out in (add_row_number(df, ["v", "key"], "rn"), add_tiles(df, [("t", ["v", "key"], False)])):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SinglePartition" not in plan and "Window" not in plan
