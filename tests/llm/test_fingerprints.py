"""Sketches are exact below their size, merge, and follow the true overlap above it."""

from pyspark.sql import functions as F

from cohortlens.llm.fingerprints import (add_word_hashes, containment, distinct_shingles, edited_fingerprints, merge_sketches,
                                         resemblance, sketch, with_next_row)
from tests.llm.conftest import ODD


def test_next_row_over_many_slices(make_docs):
    docs = make_docs([(i * i, f"text {i}") for i in range(50)] + [(None, "first")]).repartition(7)
    got = {r.text: r.next_text for r in with_next_row(docs, "doc_id", "text", ["text"], slice_bytes=40).collect()}
    order = ["first", *[f"text {i}" for i in range(50)]]
    assert got == dict(zip(order, order[1:] + order[:1]))


def test_edited_copy_and_odd_rows(make_docs):
    rows = edited_fingerprints(make_docs([(1, "abcde"), (2, "x"), (3, None), (4, "漢字🙂z")])).collect()
    assert {r.id: r.edited for r in rows} == {1: "abcx", 2: "x", 3: "", 4: "漢字ab"}
    assert edited_fingerprints(make_docs(ODD)).count() == len(ODD)
    assert edited_fingerprints(make_docs([])).count() == 0


def test_estimates(spark):
    a, b = [f"a{i}" for i in range(3000)], [f"a{i}" for i in range(1000, 4000)]
    rows = spark.createDataFrame([(" ".join(a), " ".join(b), "p q r s t u", "")], "a string, b string, c string, d string")
    for c in "abcd":
        rows = add_word_hashes(rows, c, f"w{c}").withColumn(f"s{c}", sketch(F.col(f"w{c}"), 512))
    s = {c: F.col(f"s{c}") for c in "abcd"}
    near, part, count, small, none, whole = rows.select(
        resemblance(s["a"], s["b"], 512), containment(s["a"], s["b"], 512), distinct_shingles(s["a"], 512),
        distinct_shingles(s["c"], 512), resemblance(s["d"], s["d"], 512),
        resemblance(merge_sketches(s["a"], s["c"], 512), merge_sketches(s["c"], s["a"], 512), 512)).first()
    assert abs(near - 0.5) < 0.1 and abs(part - 2 / 3) < 0.12 and abs(count / 2996 - 1) < 0.15
    assert small == 2 and none == 1 and whole == 1
