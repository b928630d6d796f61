"""Intermediate files can be released."""

import os

from cohortlens.session import checkpoint_root, materialize, release_intermediates


def test_release_deletes_what_was_written(spark):
    release_intermediates(spark)
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert materialize(spark.range(5), "numbers").count() == 5
    assert len(set(os.listdir(root)) - before) == 1
    assert release_intermediates(spark) == 1
    assert set(os.listdir(root)) == before
