"""Segment sample and export, and plan properties of the main jobs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import segments
from cohortlens.plans import retention, segmentation
from tests.conftest import data_dir


def test_sample_is_repeatable_and_within_bounds(spark):
    root = data_dir("sf0.1")
    scored = segmentation.rfm_segmentation(spark, root)
    sample = segmentation.customer_sample_by_segment(spark, root)
    again = segments.sample_customers(scored.repartition(3), 0.01, segmentation.SAMPLE_SEED)
    assert sorted(sample.collect()) == sorted(again.collect())
    sizes = dict(scored.groupBy("rfm_segment").count().collect())
    got = dict(sample.groupBy("rfm_segment").count().collect())
    for label, n in sizes.items():
        k = got.get(label, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    joined = sample.join(scored.select("customer_id", F.col("monetary").alias("m"),
                                       F.col("rfm_segment").alias("s")), "customer_id")
    assert joined.filter(~F.col("monetary").eqNullSafe(F.col("m")) | (F.col("rfm_segment") != F.col("s"))).count() == 0


def test_segment_lists_survive_folder_names(spark, tmp_dir):
    root = data_dir("odd")
    out = os.path.join(tmp_dir, "lists")
    first = sorted(segmentation.export_segment_lists(spark, root, out).collect())
    again = sorted(segmentation.export_segment_lists(spark, root, out).collect())
    want = segmentation.rfm_segmentation(spark, root).select(*segmentation.SEGMENT_LIST_COLUMNS)
    assert again == sorted(want.collect()) == first
    folders = {d for d in os.listdir(out) if d.startswith("rfm_segment=")}
    assert len(folders) == want.select("rfm_segment").distinct().count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivered_filter_reaches_the_scan(spark):
    from cohortlens.operators.cohorts import cohort_activity
    from cohortlens.sources.tables import read_table

    plan = _plan(cohort_activity(read_table(spark, data_dir("sf0.01"), "purchases")))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<customer_id:string,order_status:string,order_purchase_timestamp:timestamp_ntz>" in plan


@pytest.mark.parametrize("job", [segmentation.segment_summary, retention.cohort_retention,
                                 segmentation.monthly_rfm_snapshots])
def test_no_row_at_a_time_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
