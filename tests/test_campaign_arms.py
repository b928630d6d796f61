"""Weighted, repeatable labels and the campaign arms built on them."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.hashing import weighted_label
from cohortlens.plans import segmentation
from tests.conftest import data_dir

WEIGHTS = [("a", 2.0), ("b", 0.0), ("c", 5.0), ("d", 3.0)]


def _label_by_hand(key: str, seed: str) -> str:
    h = int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:13], 16)
    u = (h + 0.5) / 2 ** 52
    total, running = sum(w for _, w in WEIGHTS), 0.0
    for label, w in WEIGHTS[:-1]:
        running += w
        if u < running / total:
            return label
    return WEIGHTS[-1][0]


def test_labels_match_a_plain_python_draw(spark):
    keys = [f"C{i:06d}" for i in range(3000)] + ["", "odd key with spaces ", "ü"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = dict(df.select("k", weighted_label("k", WEIGHTS, "s1").alias("lab")).collect())
    assert got == {k: _label_by_hand(k, "s1") for k in keys}
    assert "b" not in got.values()


def test_label_shares_follow_the_weights(spark):
    n = 40000
    df = spark.range(n).select(F.col("id").cast("string").alias("k"))
    counts = dict(df.groupBy(weighted_label("k", WEIGHTS, 7).alias("lab")).count().collect())
    for label, w in WEIGHTS:
        share = w / 10.0
        # four standard deviations of a binomial share
        tol = 4 * (share * (1 - share) / n) ** 0.5 + 1e-12
        assert abs(counts.get(label, 0) / n - share) <= tol


def test_bad_weights_are_refused():
    with pytest.raises(ValueError):
        weighted_label("k", [("a", 0.0)], 1)
    with pytest.raises(ValueError):
        weighted_label("k", [("a", 1.0), ("b", -1.0)], 1)


def test_campaign_arms_cover_every_target_once(spark):
    root = data_dir("sf0.01")
    targets = segmentation.campaign_targets(spark, root)
    arms = segmentation.campaign_test_arms(spark, root)
    assert arms.count() == targets.count() == arms.select("customer_id").distinct().count()
    joined = arms.join(targets.select("customer_id", "target_rank"), ["customer_id", "target_rank"], "inner")
    assert joined.count() == targets.count()
    shares = dict(arms.groupBy("campaign_arm").count().collect())
    assert set(shares) <= {"control", "test"}
    assert shares["test"] > shares.get("control", 0)
