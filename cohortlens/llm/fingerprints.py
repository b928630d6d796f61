"""Document fingerprints: the smallest shingle hashes of a text.

A sketch holds the ``k`` smallest distinct 64-bit hashes of a text's word
shingles, in ascending order.  Sketches of parts merge into the sketch of the
whole (``merge_sketches``), and two sketches estimate how alike their texts
are, how much of one is contained in the other, and how many distinct shingles
a text has, without reading the texts again.  All of it is built from Spark
column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
#: Text that one slice of the id order should hold, in bytes.
SLICE_BYTES = 8 << 20


def add_word_hashes(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """``df`` with the hash of each lower-cased word of the text, in order."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"\s+"), lambda w: w != "")
    return df.withColumn(out_col, F.transform(words, lambda w: F.xxhash64(w)))


def sketch(word_hashes: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text from its word hashes; a text of fewer words than a
    shingle is one shingle, and a text without words has an empty sketch."""
    n = F.size(word_hashes)
    shingles = F.when(n >= shingle_words, F.transform(
        F.slice(word_hashes, 1, F.greatest(n - (shingle_words - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(word_hashes, i + j) for j in range(1, shingle_words)]))) \
        .when(n > 0, F.array(F.xxhash64(word_hashes))).otherwise(F.array().cast("array<bigint>"))
    return F.slice(F.sort_array(F.array_distinct(shingles)), 1, k)


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of either text that both have, 0 to 1.

    Two texts without words are alike (1), and nothing else is like them (0).
    """
    def share(both: Column) -> Column:
        shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
        return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))

    return F.get(F.transform(F.array(merge_sketches(a, b, k)), share), 0)  # merges once


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has, 0 to 1 (1 if ``a`` has none)."""
    shared = resemblance(a, b, k) * distinct_shingles(merge_sketches(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def sketch_text(a: Column) -> Column:
    """A sketch as text: 16 lower-case hex digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _slice_of(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``; looks through
    about twice the square root of their number."""
    if not cuts:
        return F.lit(0)
    width = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    longs = [F.array(*[F.lit(c).cast("bigint") for c in block]) for block in blocks]
    block = F.size(F.filter(F.array(*[F.lit(b[0]).cast("bigint") for b in blocks]), lambda c: c <= value))
    inside = F.size(F.filter(F.get(F.array(*longs), block - 1), lambda c: c <= value))
    return F.when(block == 0, 0).otherwise((block - 1) * width + inside)


def with_next_row(rows: DataFrame, id_col: str, text_col: str, carry: list[str], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``rows`` with ``next_<column>`` for each column of ``carry``: its value in
    the next row by (id, text), and after the last row in the first.

    No task sees the whole order: ids are cut into slices at quantiles, and
    each slice also gets a copy of the row that opens the next one.  Rows
    without an id come first.  A single row is its own next row; an empty table
    gives an empty result.
    """
    of_id = F.col(id_col)
    size, low = rows.agg(F.sum(F.octet_length(text_col)), F.min(of_id)).first()
    slices = 1 + (size or 0) // slice_bytes
    cuts: list[int] = []
    if slices > 1 and low is not None:
        shares = [i / slices for i in range(1, slices)]
        cuts = sorted({c for c in rows.agg(F.percentile_approx(of_id, shares, 20 * slices)).first()[0] if c > low})
    rows = rows.withColumn("_slice", F.when(of_id.isNull(), 0).otherwise(_slice_of(of_id, cuts)))
    opens = of_id.isNull() | of_id.isin([*cuts, *([low] if low is not None else [])])
    openers = (rows.filter(opens).groupBy("_slice").agg(F.min_by(F.struct(*rows.columns), F.struct(
                   of_id.isNotNull(), of_id, text_col)).alias("row")).select("row.*")
               .withColumn("_slice", F.pmod(F.col("_slice") - 1, F.lit(len(cuts) + 1))))
    order = Window.partitionBy("_slice").orderBy("_copied", of_id.asc_nulls_first(), text_col)
    return (rows.withColumn("_copied", F.lit(False)).unionByName(openers.withColumn("_copied", F.lit(True)))
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carry])
            .filter(~F.col("_copied")).drop("_copied", "_slice"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each text's sketch beside the sketches of an edited copy and of the next
    text: ``(id, n_chars, edited, sketch, edited_sketch, next_sketch)``.

    The edited copy is the text with its last ``floor(n / 2)`` characters
    replaced by the first as many of the next text (all, if it has fewer).
    Null texts count as empty; rows and ids are treated as in
    ``with_next_row``.  Other columns of ``docs`` play no part.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = add_word_hashes(rows, "text", "words").select("id", "text", sketch(F.col("words"), k, shingle_words).alias("sketch"))
    rows = with_next_row(rows, "id", "text", ["text", "sketch"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = add_word_hashes(rows.select("id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch"),
                           "edited", "edited_words")
    return rows.select("id", "n_chars", "edited", "sketch", sketch(F.col("edited_words"), k, shingle_words).alias("edited_sketch"),
                       "next_sketch")
