"""A text quality classifier learned from good examples and unlabelled text.

Trusted good documents are easy to name; a fair set of bad ones is not.  The
classifier therefore learns from positives and unlabelled text: what unlabelled
text costs as negatives is lowered by what the positives among it (their share
is the class prior) would cost.  That difference estimates the risk on true
negatives, which can't be below zero, so where it is, training steps back
(non-negative unbiased risk).  The class prior comes from the same two sets: no
group of texts can hold a larger share of the good ones than it has texts.

The unlabelled part of the risk is summed over every document in each step.
Only its curvature, which sets the length of a step, comes from a sample.

Features describe form, not topic: how words are built (``Word,`` ``WORD!!``
``word$$$``), and how lines, repeats and lengths are spread.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Good examples to learn from at most.
SAMPLE_DOCS = 10_000
#: Documents that show the curvature of the risk.
CURVATURE_DOCS = 5_000
STEPS = 9
DECAY = 1e-5
SHAPES = 256
MEMO_WORDS = 200_000
_EXTRA = 10
_RUN = re.compile(r"(.)\1+", re.DOTALL)


class WordShapes(dict):
    """The hashed shape of each word: letters by case, digits, signs, without runs."""

    def __missing__(self, word: str) -> int:
        shape = _RUN.sub(r"\1", "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word))
        found = zlib.crc32(shape.encode("utf-8", "replace")) % SHAPES
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = found
        return found


def form_features(text: str, shapes: WordShapes) -> np.ndarray:
    """The features of a whole text; an empty text has only the last, constant one."""
    out = np.zeros(SHAPES + _EXTRA, np.float32)
    out[-1] = 1
    words = text.split()
    if words:
        n, lines = len(words), text.split("\n")
        seen = [shapes[w] for w in words]
        out[:SHAPES] = np.sqrt(np.bincount(seen, minlength=SHAPES) / n)
        out[SHAPES:-1] = (np.log1p(n) / 10, len(set(words)) / n, len(set(lines)) / len(lines), len(lines) / n,
                          len(text) / n / 10, sum(map(text.count, "|#%$*&")) / n, text.count("!") / n,
                          sum(map(eq, words, words[1:])) / n, 1 / n)
    return out


def add_form(docs: DataFrame, text_col: str = "text", out_col: str = "form") -> DataFrame:
    """``docs`` with the features of each whole text; a null text counts as empty.
    Learning reads them many times, so store the result first."""
    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = WordShapes()
        for batch in batches:
            yield pd.Series([form_features(t or "", shapes).tobytes() for t in batch], dtype=object)

    return docs.withColumn(out_col, run(F.col(text_col)))


def _matrix(forms: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, forms)), np.float32).reshape(-1, SHAPES + _EXTRA).astype(float)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def mean_over(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], form_col: str = "form") -> np.ndarray:
    """The mean over all rows of the numbers that ``of`` sums for a matrix of their features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                sums = np.append(of(_matrix(batch.column(0).to_pylist())), batch.num_rows)
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["cell", "value"])

    sums = rows.select(form_col).mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([r.value for r in sorted(sums.collect(), key=lambda r: r.cell)])  # as many rows as numbers
    return values[:-1] / values[-1]


def separate(good: np.ndarray, others: np.ndarray, steps: int = 15, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression of ``good`` against ``others``, both weighing the same."""
    x, y = np.vstack([good, others]), np.repeat([1.0, 0.0], [len(good), len(others)])
    share, w = np.where(y > 0, 1 / len(good), 1 / len(others)), np.zeros(good.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        w = w - np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + decay * np.eye(len(w)), x.T @ (share * (p - y)) + decay * w)
    return w


def estimate_prior(rows: DataFrame, good: np.ndarray, sample: np.ndarray) -> float:
    """The share of good texts in ``rows``: the least ratio of all texts to good ones
    above any limit of a score that tells them apart, among limits that half of
    the good ones pass."""
    weights = separate(good, sample)
    scores = np.sort(good @ weights)
    limits = scores[[int(len(scores) * i / 100) for i in range(51)]]
    above = mean_over(rows, lambda x: (x @ weights >= limits[:, None]).sum(axis=1).astype(float))
    passed = (scores >= limits[:, None]).mean(axis=1)
    passed -= np.sqrt(passed * (1 - passed) / len(scores))  # or the least would be too low by chance
    return float(np.clip((above / passed).min(), 0.0, 1.0))


def learn_quality(rows: DataFrame, labels: DataFrame, id_col: str = "doc_id", form_col: str = "form", label_col: str = "quality",
                  documents: int = SAMPLE_DOCS) -> np.ndarray | None:
    """Weights learned from the features of all ``rows`` and from at most
    ``documents`` that ``labels`` call good; labels of bad ones play no part.

    Null labels and labels without a document are left out; without any good
    document there is nothing to learn and the result is None.
    """
    chosen = (labels.filter((F.col(label_col) > 0) & F.col(id_col).isNotNull()).select(id_col).distinct()
              .orderBy(F.xxhash64(id_col), id_col).limit(documents))
    good = _matrix(r[0] for r in rows.join(F.broadcast(chosen), id_col, "left_semi").select(form_col).collect())
    if not len(good):
        return None
    sample = _matrix(r[0] for r in rows.select(form_col).orderBy(F.xxhash64(form_col)).limit(CURVATURE_DOCS).collect())
    prior = estimate_prior(rows, good, sample)
    learned = weights = np.zeros(good.shape[1])
    step = np.zeros_like(weights)
    for _ in range(STEPS):
        def risk(x: np.ndarray, w: np.ndarray = weights) -> np.ndarray:
            z = x @ w
            return np.append(_sigmoid(z) @ x, np.logaddexp(0, z).sum())

        *slope, cost = mean_over(rows, risk, form_col)
        if cost < prior * np.logaddexp(0, good @ weights).mean():  # less than nothing for the bad ones: back by half
            step = step / 2
        else:
            learned, p = weights, _sigmoid(sample @ weights)
            curvature = (sample * (p * (1 - p))[:, None]).T @ sample / len(sample) + 1e-4 * np.eye(len(weights))
            step = -np.linalg.solve(curvature, np.array(slope) - prior * good.mean(axis=0) + DECAY * weights)
        weights = learned + step
    return learned


def score_quality(rows: DataFrame, weights: np.ndarray | None, form_col: str = "form") -> DataFrame:
    """``rows`` with ``quality_score``, 0 to 1 (higher: likelier good), from their features.

    An empty text is scored by its lack of words.  Without weights every text
    scores 0.5.  All rows and other columns stay; a column of this name is replaced.
    """
    @F.pandas_udf("double")
    def score(forms: pd.Series) -> pd.Series:
        return pd.Series(_sigmoid(_matrix(forms) @ (np.zeros(SHAPES + _EXTRA) if weights is None else weights)))

    return rows.withColumn("quality_score", score(F.col(form_col)))
