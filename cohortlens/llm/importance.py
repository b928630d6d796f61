"""Importance resampling towards a target distribution.

Documents whose word n-grams are common in target texts (a benchmark, say) and
rare in the corpus get a high weight, and a random draw prefers them without
taking only the highest.

N-grams are counted in hashed buckets.  Each document is scanned once: its words,
joined by single spaces, give a running CRC-32 before and after every word.  The
CRC of any n-gram follows from two of these, since the bytes before it are
cancelled by shifting the first CRC over the n-gram's length, which is a
multiplication over GF(2).  So n-grams of all lengths cost the same and none is
ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ranking import add_row_number
from cohortlens.session import materialize

#: Documents are hashed together up to so many bytes.
BLOCK_BYTES = 2 << 20
#: Bytes of words: digits, a to z and all beyond ASCII; capitals become small and the rest separates.
_FOLD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


@lru_cache(maxsize=1)
def _zero_byte() -> np.ndarray:
    """What a CRC's lowest byte adds when a zero byte follows."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


@lru_cache(maxsize=64)
def _shift_tables(power: int) -> np.ndarray:
    """For each of a CRC's four bytes, what it becomes ``2 ** power`` zero bytes later."""
    if power:
        half = _shift_tables(power - 1)
        return np.stack([_apply(half, part) for part in half])
    byte = np.arange(256, dtype=np.uint32)
    parts = np.stack([byte << shift for shift in (0, 8, 16, 24)])
    return _zero_byte()[parts & 255] ^ parts >> 8


def shift_crc(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """``crc`` (unsigned 32-bit) moved on by ``n_bytes`` zero bytes, elementwise."""
    crc = crc.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        on = np.flatnonzero(n_bytes >> power & 1)
        crc[on] = _apply(_shift_tables(power), crc[on])
    return crc


def ngram_crcs(texts: list[bytes], max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of 1 to ``max_words`` words, repeats included, the
    text that each belongs to, in order, and each text's number of words."""
    before: list[int] = []
    after: list[int] = []
    sizes: list[int] = []
    words_of = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words, crc = text.translate(_FOLD).split(), 0
        words_of[i] = len(words)
        sizes += map(len, words)
        for word in words:
            before.append(crc)
            crc = crc32(word, crc)
            after.append(crc)
            crc = crc32(b" ", crc)
    first, last, length = np.array(before, np.uint32), np.array(after, np.uint32), np.array(sizes, np.int64)
    end = np.cumsum(length + 1)  # the same place in every text is all that counts
    start, owner = end - length, np.repeat(np.arange(len(texts)), words_of)
    crcs, owners = [], []
    for n in range(min(max_words, len(owner))):
        inside = owner[n:] == owner[:len(owner) - n]
        span = (end[n:] - start[:len(owner) - n])[inside]
        crcs.append(last[n:][inside] ^ shift_crc(first[:len(owner) - n][inside], span))
        owners.append(owner[n:][inside])
    if not crcs:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), words_of
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(crcs)[order], owners[order], words_of


def hash_features(docs: DataFrame, id_col: str, text_col: str, max_words: int, buckets: int) -> DataFrame:
    """``(id, n_words, features)`` per row; ``features`` holds the 32-bit bucket of each n-gram."""
    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
        block, size, at = [], 0, 0
        for text in batch.column(1):
            block.append(text.as_py() or b"")
            size += len(block[-1])
            if size >= BLOCK_BYTES:
                yield at, block
                at, block, size = at + len(block), [], 0
        if block:
            yield at, block

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in blocks(batch):
                crcs, owners, words = ngram_crcs(texts, max_words)
                ends = np.searchsorted(owners, np.arange(len(texts)), side="right")
                parts = np.split((crcs % buckets).astype("<u4"), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(words), pa.array([p.tobytes() for p in parts], pa.binary())],
                    ["id", "n_words", "features"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
            .mapInArrow(run, "id bigint, n_words bigint, features binary"))


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_py(), "<u4"), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = hashed.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much each bucket is more common in the target than in the corpus:
    thousandths of the logarithm, each count raised by one."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample_towards(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text",
                     target_col: str = "text", max_words: int = 2, buckets: int = 10_000, least_words: int = 0,
                     seed: str = "0") -> DataFrame:
    """Every document's weight and place in the draw: ``(id, n_words, n_features,
    weight, score, rank)``.

    ``weight`` is the mean gain of a document's n-grams of up to ``max_words``
    words.  ``score`` adds Gumbel noise that depends only on ``seed`` and the id,
    so the highest scores are a draw without replacement by weight.  ``percent``
    of the documents with at least ``least_words`` words are drawn, and ranked
    from 1 by falling score, then by id; others have a null rank.

    A text without words, null ones included, has weight 0.  Rows without an id
    share one noise value and come first among equal scores.  Repeated rows count as
    often as they come.  An empty table gives an empty result, an empty target
    prefers what is rare; other columns play no part.
    """
    hashed = materialize(hash_features(docs, id_col, text_col, max_words, buckets), "word-features")
    wanted = hash_features(target.select(F.lit(0).alias("id"), F.col(target_col).alias("text")), "id", "text", max_words, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))

    @F.pandas_udf("bigint")
    def mean_gain(features: pd.Series) -> pd.Series:
        found = [np.frombuffer(f, "<u4") for f in features]
        return pd.Series([int(gains[f].sum()) // len(f) if len(f) else 0 for f in found], dtype="int64")

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(key, 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = (hashed.select("id", "n_words", F.floor(F.octet_length("features") / 4).alias("n_features"), mean_gain("features").alias("weight"))
              .withColumn("score", F.col("weight") + noise).withColumn("_behind", -F.col("score")))
    enough = F.col("n_words") >= least_words
    drawn = hashed.filter(enough).count() * percent // 100
    ranked = add_row_number(scored.filter(enough), ["_behind", "id"], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~enough).withColumn("rank", F.lit(None).cast("bigint"))).drop("_behind")
