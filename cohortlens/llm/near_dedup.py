"""Near-duplicate documents by 64-bit similarity fingerprints.

Each bit of a document's fingerprint is the majority vote of that bit over the
hashes of its word shingles, so similar texts differ in few bits.  All pairs
within ``max_bits`` are found without comparing all pairs, by the generalised
pigeonhole principle:

* the 64 bits are cut into parts, with correlated bits put into the same part
  so that the parts tell different things apart;
* part ``i`` gets a threshold ``t_i`` (or none), with ``sum(t_i + 1)`` equal to
  ``max_bits + 1``.  Two fingerprints that differ by more than ``t_i`` bits in
  every part differ by more than ``max_bits`` in all, so each true pair is
  found by some part;
* dynamic programming picks the thresholds (and the number of parts) that need
  the fewest probe rows and candidate pairs, estimated from bit statistics of
  all fingerprints;
* each fingerprint probes every part's index with all values within that
  part's threshold, and candidates are verified on all 64 bits in the join.

Equal fingerprints are merged before the search, so a group of copies of any
size costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.session import materialize

BITS = 64
#: Row b holds bit 7-k of byte b in its k-th byte: adding rows counts 8 bits at once.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text.

    ASCII letters are lower-cased and words are split at ASCII white space.  A
    text of fewer words than a shingle is one shingle; without any word the
    fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[shingle_words - 1:])]
                      or [digest(joined, 42)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(rows), 255):  # a byte counts to 255
        votes += _SPREAD[rows[i:i + 255]].sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int(np.packbits(2 * votes > len(rows)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, content, fp)`` per row; ``content`` is a hash of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(fps, pa.int64())], ["id", "content", "fp"])

    text = F.col(text_col)
    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("content"),
                        text.cast("binary").alias("text"))
            .mapInArrow(run, "id bigint, content bigint, fp bigint"))


def _bit_matrix(fps: DataFrame) -> np.ndarray:
    """How many of all fingerprints have bits ``i`` and ``j`` set, 64 by 64."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)[:, ::-1]
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()),
                                          pa.array(total.ravel().astype(np.int64))], ["cell", "n"])

    out = np.zeros(BITS * BITS)
    for cell, n in fps.select("fp").mapInArrow(run, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return out.reshape(BITS, BITS)


def _group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated bits together."""
    p = np.diag(both) / n
    sd = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs((both / n - np.outer(p, p)) / np.outer(sd, sd))
    left, groups = set(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [max(sorted(left), key=lambda b: corr[b, sorted(left)].sum())]
        left -= set(group)
        while len(group) < (len(left) + len(group)) / k:
            group.append(max(sorted(left), key=lambda b: corr[b, group].sum()))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _near_odds(differ: np.ndarray, most: int) -> list[float]:
    """The chance that two fingerprints differ in at most 0, 1, ... ``most``
    bits, from each bit's own chance to differ."""
    odds = np.zeros(most + 1)
    odds[0] = 1
    for d in differ:
        odds = odds * (1 - d) + np.concatenate([[0], odds[:-1]]) * d
    return list(np.cumsum(odds))


def plan_parts(both: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts to index, each with its bits and its threshold."""
    p = np.diag(both) / max(n, 1)
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        groups = _group_bits(both, max(n, 1), parts)
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in groups:
            odds, size = _near_odds(2 * p[bits] * (1 - p[bits]), max_bits), len(bits)
            further = dict(plans)  # this part is not used
            for t in range(max_bits + 1):
                cost = n * (1 + sum(comb(size, k) for k in range(t + 1))) + n * n / 2 * odds[t]
                for done, (so_far, chosen) in plans.items():
                    total = done + t + 1
                    if total <= max_bits + 1 and so_far + cost < further.get(total, (float("inf"),))[0]:
                        further[total] = (so_far + cost, [*chosen, (bits, t)])
            plans = further
        best = min(best, plans.get(max_bits + 1, (float("inf"), [])), key=lambda x: x[0])
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``(fp_a, fp_b)``, ``fp_a < fp_b``, of the distinct ``fps(fp)``
    that differ in 1 to ``max_bits`` bits; a pair may come more than once."""
    both = _bit_matrix(fps)
    parts = plan_parts(both, fps.count(), max_bits)
    def keys(name: str, flips: list[tuple[int, int, int]]) -> DataFrame:
        """One row per fingerprint and part's value, or value with bits flipped."""
        rows = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(mask).alias("mask"), F.lit(flip).alias("flip"))
                         for i, mask, flip in flips])
        return (fps.select(F.col("fp").alias(name), F.inline(rows))
                .select(name, "part", F.col(name).bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("key")))

    stored = keys("fp_b", [(i, _signed(bits), 0) for i, (bits, _) in enumerate(parts)])
    probes = keys("fp_a", [(i, _signed(bits), _signed(flip)) for i, (bits, t) in enumerate(parts)
                           for k in range(t + 1) for flip in combinations(bits, k)])
    close = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits
    return (probes.join(stored, (probes.part == stored.part) & (probes.key == stored.key)
                        & (F.col("fp_a") < F.col("fp_b")) & close)
            .select("fp_a", "fp_b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id, content, fp, group, component)`` per row of ``docs``.

    Rows whose fingerprints differ by at most ``max_bits`` bits are linked;
    ``group`` is the smallest fingerprint that links lead to and ``component``
    the smallest id, the row's own included.  Only ``group`` tells groups apart:
    ids may be missing or stand for several texts.  Null and empty texts have fingerprint zero and are linked like
    any other.  Repeated rows stay; a row without an id takes the smallest id
    of its group, which is null if no row there has one.  An empty table gives
    an empty result, and other columns of ``docs`` play no part.
    """
    rows = materialize(add_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    fps = materialize(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    pairs = fingerprint_links(fps, max_bits)
    groups = connected_components(pairs.select(F.col("fp_a").alias("a"), F.col("fp_b").alias("b")))
    firsts = fps.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "group", F.coalesce("component", "fp")).drop("component")
    smallest = firsts.groupBy("group").agg(F.min("first").alias("component"))
    named = firsts.join(smallest, "group").select("fp", "group", "component")
    return rows.join(named, "fp").select("id", "content", "fp", "group", "component")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest id (then the smallest content hash).  Columns stay as they are."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    kept = (groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "content"))
                                            .alias("kept"))
            .select(F.col("kept.id").alias("_kept_id"), F.col("kept.content").alias("_kept_content")))
    content = F.xxhash64(F.col(text_col))
    return (docs.withColumn("_content", content)
            .join(kept, F.col(id_col).cast("bigint").eqNullSafe(F.col("_kept_id"))
                  & (F.col("_content") == F.col("_kept_content")))
            .dropDuplicates(["_kept_id", "_kept_content"])
            .drop("_content", "_kept_id", "_kept_content"))
