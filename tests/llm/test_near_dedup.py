"""Near-duplicate groups equal those of comparing all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.near_dedup import fingerprint, fingerprint_links, keep_one_per_group, plan_parts


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_is_a_majority_vote():
    words = random.Random(1).choices("alpha Beta gamma dElta é ß".split(), k=900)
    for text in ["", " \v\f", "One", "one two", "a b c d", " ".join(words)]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_all_close_pairs_are_found(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(6)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    fps = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    for most in (0, 1, 3, 4):
        got = set(map(tuple, fingerprint_links(fps, most).collect()))
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        assert got == want


def test_thresholds_cover_the_distance():
    both = np.full((64, 64), 250.0) + 250 * np.eye(64)
    for n in (1, 1000, 10 ** 6, 10 ** 9):
        parts = plan_parts(both, n, 3)
        assert sum(t + 1 for _, t in parts) == 4
        bits = [b for group, _ in parts for b in group]
        assert len(bits) == len(set(bits))


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (2, 1)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 102: 100}


def test_one_of_each_group_stays(make_docs):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))]
    kept = keep_one_per_group(make_docs(list(enumerate(texts, 1)))).select("doc_id").orderBy(F.col("doc_id")).collect()
    assert [r.doc_id for r in kept] == [1, 4]


def test_different_texts_without_an_id_stay(make_docs):
    texts = ["the first text of its own", "quite another one about ships", "a third on growing beans", "a third on growing beans"]
    kept = keep_one_per_group(make_docs([(None, t) for t in texts])).collect()
    assert sorted(r.text for r in kept) == sorted(set(texts))
