"""Substring checksums against checksums of the substrings; weights and draws against plain Python."""

import math
import re
from hashlib import sha256
from zlib import crc32

from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm.importance import ngram_crcs, resample_towards
from tests.llm.conftest import ODD


def ngrams(text, most):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@given(st.lists(st.text("abZ9 .é漢🙂", max_size=300), max_size=4), st.integers(1, 4))
def test_substring_checksums(texts, most):
    crcs, owners, words = ngram_crcs([t.encode() for t in texts], most)
    for i, text in enumerate(texts):
        expected = ngrams(text, most)
        assert words[i] == len(expected[0])
        assert crcs[owners == i].tolist() == [crc32(g.encode()) for g in expected[1]]


def test_weights_and_draw(spark, make_docs):
    rows = [(i, f"word{i % 7} common word{i % 3} Text " * (i % 5)) for i in range(200)] + ODD
    wanted = ["word3 text word3", None, "one text"]
    features = [[crc32(g.encode()) % 50 for g in ngrams(t, 2)[1]] for _, t in rows]
    target = [crc32(g.encode()) % 50 for t in wanted for g in ngrams(t, 2)[1]]
    seen = [b for f in features for b in f]
    gains = [math.floor(1000 * math.log((target.count(b) + 1) * (len(seen) + 50) / ((seen.count(b) + 1) * (len(target) + 50))))
             for b in range(50)]
    expected = []
    for (doc, text), found in zip(rows, features):
        h = int(sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        expected.append((doc, len(ngrams(text, 1)[0]), len(found), weight,
                         weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((r for r in expected if r[1] >= 4), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    drawn = order[:len(order) * 30 // 100]
    got = resample_towards(make_docs(rows), spark.createDataFrame([(t,) for t in wanted], "text string"), percent=30, buckets=50,
                           least_words=4, seed="7").collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1:])
    assert sorted([tuple(r)[:5] for r in got], key=key) == sorted(expected, key=key)
    assert [tuple(r)[:5] for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == drawn


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "text string")
    assert resample_towards(make_docs([]), none, percent=10).count() == 0
    assert resample_towards(make_docs(ODD), none, percent=100).filter("rank is not null").count() == len(ODD)
