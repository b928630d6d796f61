"""Spans against a plain version of each kind's pattern and checksum, and the context's part in scores.

All personal data here is made up for the tests.
"""

import random
import re
import time

from pyspark.sql import functions as F

from cohortlens.llm.personal_data import find_personal_data, running_sum
from tests.llm.conftest import ODD


def digits(span):
    return re.sub("[^0-9]", "", span)


def luhn(number):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))]
    return sum(doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
}


def test_spans_equal_plain_patterns(make_docs):
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", "_", " ", "+", "1", "25", "255", "256", "0", "007", "(", ")", "🙂", "é", "\n",
              "4111 1111 1111 1111", "+1 (555) 555-0199", "10.0.0.1", "4111-1111-1111-1112", "me@host.example"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 40)))) for i in range(1500)]
    got = {r.doc_id: {(s.kind, s.start, s.end, s.text) for s in r.personal_data if s.kind in PLAIN}
           for r in find_personal_data(make_docs(rows)).collect()}
    for i, text in rows:
        assert got[i] == {(kind, m.start(), m.end(), m[0]) for kind, (pattern, ok) in PLAIN.items()
                          for m in re.finditer(pattern, text) if ok(m[0])}


def test_checksums_and_context(make_docs):
    texts = {"GB82 WEST 1234 5698 7654 32 is it": ["iban"], "GB82 WEST 1234 5698 7654 33 is it": [], "DE89370400440532013000": ["iban"],
             "my SSN is 219-09-9999.": ["social_security"], "part no. 219-09-9999.": [], "Call (020) 7946 0958": ["local_phone"],
             "size (020) 7946 0958": [], "4111111111111111 and a@b.example": ["card", "email"]}
    rows = find_personal_data(make_docs(list(enumerate(texts)))).collect()
    assert {i: [s.kind for s in r.personal_data] for i, r in enumerate(sorted(rows, key=lambda r: r.doc_id))} == dict(enumerate(texts.values()))
    near, far = (find_personal_data(make_docs([(1, t)])).first().personal_data[0].score for t in ("card 4111111111111111", "4111111111111111"))
    assert near > far


def test_odd_and_very_long_texts(make_docs):
    rows = find_personal_data(make_docs(ODD).withColumn("personal_data", F.lit("old")).withColumn("row", F.lit(1)))
    assert rows.filter("size(personal_data) = 0 and row = 1").count() == len(ODD)
    assert find_personal_data(make_docs([])).count() == 0
    long = ["x" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "a." * 150_000 + "@", "+1" * 150_000, "1 " * 150_000, "a@b" + ".c" * 150_000,
            "AB12" * 75_000, "(" * 300_000]
    started = time.monotonic()
    found = find_personal_data(make_docs(list(enumerate(long)) + [(99, "a@b.example " * 20_000)])).collect()
    assert {r.doc_id: len(r.personal_data) for r in found if r.personal_data} == {2: 37_500, 7: 1, 99: 20_000}
    assert time.monotonic() - started < 60


def test_running_sum(spark):
    rows = spark.range(0, 40).select("id", F.expr(running_sum("transform(sequence(0, id), i -> int(i))")).alias("sums"))
    assert all(r.sums == [i * (i + 1) // 2 for i in range(r.id + 1)] for r in rows.collect())
