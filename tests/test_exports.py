"""Exports with foreign headers, and reports as sorted files.  The export's rows are made up for the test."""

import glob

import pytest

from cohortlens.sources.csv_exports import load_mapped_exports
from cohortlens.sources.writers import write_sorted_csv

HEADERS = {"CUSTOMER_UNIQUE_ID": "customer_id", "ID": "order_id", "STARS": "review_score", "TEXT": "review_comment", "REVIEW": "review_id"}


def test_mapped_headers(spark, tmp_dir):
    with open(f"{tmp_dir}/reviews.csv", "w") as f:
        f.write('customer_id,STARS,TEXT,REVIEW\n"o1",5,"a ""b""\nc",r1\no2,many,"",r2\no3,,,r2\n')
    with open(f"{tmp_dir}/purchases.csv", "w") as f:
        f.write("CUSTOMER_ID,ID,CUSTOMER_UNIQUE_ID\no1,o1,c1\n")
    report = load_mapped_exports(spark, {t: f"{tmp_dir}/{t}.csv" for t in ("reviews", "purchases")}, f"{tmp_dir}/out", HEADERS)
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in report.collect()}
    assert got["reviews", "review_comment"] == ("loaded", 3, 2, 2, 7) and got["reviews", "review_id"] == ("loaded", 3, 3, 2, 6)
    assert got["reviews", "order_id"] == ("missing", 3, 0, 0, 0) and got["reviews", "review_score"] == ("loaded", 3, 1, 1, None)
    assert spark.read.parquet(f"{tmp_dir}/out/purchases.parquet").first().customer_id == "c1"
    assert [(r.review_id, r.failed_columns) for r in spark.read.parquet(f"{tmp_dir}/out/rejects/reviews").collect()] == [("r2", ["review_score"])]
    with pytest.raises(ValueError):
        load_mapped_exports(spark, {"purchases": f"{tmp_dir}/purchases.csv"}, f"{tmp_dir}/out", HEADERS | {"CUSTOMER_ID": "customer_id"})


def test_sorted_report_replaces_the_old_one(spark, tmp_dir):
    for rows in ([(3, "c"), (1, None), (2, 'b "x"\ny')], [(5, "e"), (4, "")]):
        report = write_sorted_csv(spark.createDataFrame(rows, "n int, name string").repartition(3), f"{tmp_dir}/report", ["n"])
        assert [tuple(r) for r in report.collect()] == [(i + 1, *row) for i, row in enumerate(sorted(rows))]
        assert len(glob.glob(f"{tmp_dir}/report/*.csv")) == 1
