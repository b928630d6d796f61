"""Every job that has a plain-SQL statement of its result matches it, on the
regular tables and on the copy with nulls, repeats and odd values."""

import pytest

from cohortlens.plans import (approx, baskets, churn, io, profiles, quality, reference_sql, reference_sql_names, retention,
                              segmentation, streams)
from tests.compare import assert_same
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]
JOBS = {name: job for module in (approx, baskets, churn, io, profiles, quality, retention, segmentation, streams)
        for name, job in vars(module).items() if callable(job)}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, scale):
    job = JOBS[name]
    root = data_dir(scale)
    assert_same(job(spark, root), reference_sql(name), root)
