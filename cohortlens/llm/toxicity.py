"""Toxicity scores that see through disguised spelling.

Writers hide insults as ``1d10t``, ``i d i o t`` or ``idiiiiot``.  Such a
spelling is read as a noisy channel: each written character could stand for
several intended ones (a digit for a letter, a long run for one or two letters,
a gap for nothing or for the end of a word).  These choices form a lattice, and
Viterbi decoding finds the path that is likeliest under a character language
model of the whole corpus.  Plainly written words have one path and stay.  Where
a spelling leaves open what belongs to the word (signs at its edges, a letter
written twice), each reading is decoded and counts.  Neighbouring fragments that
together make an insult are decoded as one.

The restored words are then scored by what labelled documents say about them:
how often a document with that word, or with a word that starts like it, is
toxic.  A document's most telling word decides; what that word's share means for
a document is learned from other labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents to learn from, at most.
SAMPLE_DOCS = 20_000
#: Documents that the corpus-wide share of toxic ones counts for beside a word's own.
PRIOR_DOCS = 15
#: Word beginnings of these lengths count as features too.
STEMS = range(5, 9)
MEMO_WORDS = 200_000

#: Which letters a digit or sign can stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou"}
_GAPS = " .-_~/,"
_PLAIN = re.compile(r"[^\W\d_]+")
_REPEATED = re.compile(r"([^\W\d_])\1+")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_RUNS = re.compile(r"(.)\1*", re.DOTALL)
#: Single characters with gaps between them, in punctuation or not.
_SPACED = re.compile(r"(?<!\S)[^\s\w]*\S(?:\s+\S){2,}[^\s\w]*(?!\S)")
_SIGNS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())
_EDGES = "".join(c for c in _SIGNS if c not in "$@")
_SILENT = "".join(c for c in _SIGNS if c not in LOOKS_LIKE)
#: One letter for all that look alike, to find fragments worth decoding.
_ALIKE_SIGNS = {c: letters[0] for c, letters in LOOKS_LIKE.items() if c != "*"} | {"l": "i"}
_ALIKE = str.maketrans(_ALIKE_SIGNS)
#: Share of toxic documents from which a word is looked for in fragments.
INSULT_SHARE = 0.5

_A, _ANY = 1, 27  # codes of the letters a to z, and of all other letters; 0 is anything else
_CODES = 28


def _code(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else _ANY if c.isalpha() else 0


@lru_cache(maxsize=1)
def _code_table() -> np.ndarray:
    return np.fromiter((_code(chr(c).lower()[0]) for c in range(0x110000)), np.int32, 0x110000)


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-likelihood of each letter after two others, over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CODES ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                c = _code_table()[np.frombuffer((text.as_py() or "").encode("utf-32-le", "replace"), np.uint32)]
                total += np.bincount((c[:-2] * _CODES + c[1:-1]) * _CODES + c[2:], minlength=_CODES ** 3)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["cell", "n"])

    counts = np.full(_CODES ** 3, 0.1)
    rows = docs.select(text_col).mapInArrow(run, "cell int, n bigint").filter("n > 0").groupBy("cell").agg(F.sum("n"))
    for cell, n in rows.collect():  # at most one row per triple of codes
        counts[cell] += n
    counts = counts.reshape(_CODES, _CODES, _CODES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def lattice(word: str) -> list[tuple[str, ...]]:
    """What each run of characters of a lower-case ``word`` could stand for."""
    steps = []
    for run in _RUNS.finditer(word):
        c, n = run[1], len(run[0])
        if c in LOOKS_LIKE:
            steps += [tuple(LOOKS_LIKE[c])] * min(n, 2)
        elif c.isalpha():
            steps.append((c, c + c) if n > 2 else (run[0],))
        else:
            steps.append(("", " ") if c in _GAPS else (" ",))
    return steps


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest intended spelling of a lower-case ``word``."""
    paths = {(0, 0): (0.0, "")}
    for choices in [*lattice(word), (" ",)]:
        ahead: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for choice in choices:
                x, y, s = a, b, score
                for c in choice:
                    code = _code(c)
                    s += model[x, y, code]
                    x, y = y, code
                if (x, y) not in ahead or s > ahead[x, y][0]:
                    ahead[x, y] = (s, text + choice)
        paths = ahead
    return max(paths.values())[1].strip()


def readings(word: str) -> set[str]:
    """A written word with and without the signs at its edges that can stand for letters."""
    whole = word.strip(_SILENT)
    return {end for start in {whole, whole.lstrip(_SIGNS)} for end in (start, start.rstrip(_EDGES), start.rstrip(_SIGNS))}


def restored_words(word: str, model: np.ndarray) -> list[str]:
    """What a written word, or a run of spaced letters, says."""
    bare = word.strip(_SILENT)
    if bare.isalpha() and not _STRETCHED.search(bare):
        return [bare]
    words: dict[str, None] = {}
    if any(map(str.isalpha, bare)):
        for reading in sorted(readings(word)):
            if reading.isalpha() and not _STRETCHED.search(reading):
                words[reading] = None
            else:
                words.update(dict.fromkeys([*restore(reading, model).split(), *_PLAIN.findall(reading)]))
    return list(words)


class Remembered(dict):
    """What ``value`` makes of a word, kept per word."""

    def __init__(self, value) -> None:
        super().__init__()
        self.value = value

    def __missing__(self, word: str):
        found = self.value(word)
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = found
        return found


class WordReader:
    """Reads texts word by word: ``value`` makes something of each restored word list.

    Words of ``insults`` are also found where they are cut into fragments.
    """

    def __init__(self, model: np.ndarray, value, insults: Iterable[str] = ()) -> None:
        self.values = Remembered(lambda word: value(restored_words(word, model)))
        self.insults = {w.translate(_ALIKE) for w in insults}
        self.starts = {w[:n] for w in self.insults for n in range(1, len(w))}
        self.openings = {*_SILENT, *(c for c in {*_ALIKE_SIGNS, *self.starts} if c.translate(_ALIKE) in self.starts)}
        self.heads = Remembered(self.head)

    @staticmethod
    def alike(word: str) -> str:
        return word.translate(_ALIKE).lstrip(_SILENT)

    def head(self, word: str) -> str | None:
        """A word as insults are compared, if it could begin one."""
        if word[0] in self.openings and (alike := self.alike(word)) in self.starts:
            return alike
        return None

    def fragments(self, written: list[str]) -> Iterator[str]:
        """Neighbouring words that together are an insult, with an ending of two
        letters at most, which only the last of them completes."""
        heads, starts = self.heads, self.starts
        for i in [i for i, w in enumerate(written) if heads[w]]:
            joined, end = heads[written[i]], i + 1
            while joined in starts and end < len(written):
                size, joined, end = len(joined), joined + self.alike(written[end]), end + 1
                length = len(joined.rstrip(_SIGNS))
                if any(joined[:n] in self.insults for n in range(max(size + 1, length - 2), length + 1)):
                    yield " ".join(written[i:end])
                    break

    def read(self, text: str) -> list:
        text = text.lower()
        written = text.split()
        words = set(written)
        words.update(" ".join(run[0].split()) for run in _SPACED.finditer(text))
        if self.insults:
            words.update(self.fragments(written))
        return [self.values[w] for w in words]


def word_features(words: list[str]) -> tuple[str, ...]:
    """The words and their beginnings (marked with a dash), as written and with
    every repeated letter once."""
    words = {*words, *map(once, words)}
    return tuple({w for w in words if len(w) > 1} | {w[:n] + "-" for w in words for n in STEMS if len(w) >= n})


def once(word: str) -> str:
    """``word`` with every repeated letter once; the same object if none is."""
    return _REPEATED.sub(r"\1", word) if _REPEATED.search(word) else word


class TellingWords:
    """The largest share of the features that a word has, whichever of its repeated
    letters are read as one and which as two."""

    def __init__(self, shares: dict[str, float]) -> None:
        self.shares = shares
        self.starts = {f[:n] for f in (f.rstrip("-") for f in shares) for n in range(len(f) + 1)}
        self.openings = {once(f)[:STEMS[0]] for f in self.starts}

    def share(self, word: str) -> float:
        # Nearly all words are told apart by their first letters, each run of one letter taken as one.
        letters = once(word)
        if letters[:STEMS[0]] not in self.openings:
            return 0.0
        get = self.shares.get
        if letters is word:
            return max(get(word, 0.0), *[get(word[:n] + "-", 0.0) for n in STEMS])
        best, read = 0.0, {""}
        for run in _RUNS.finditer(word):  # all readings at once, as far as a feature begins like them
            c, longer = run[1], set()
            for start in read:
                for ahead in (start + c, start + c + c)[:len(run[0])]:
                    if ahead not in self.starts:
                        break
                    longer.add(ahead)
                    best = max(best, get(ahead + "-", 0.0))
            if not longer:
                return best
            read = longer
        return max(best, *[get(w, 0.0) for w in read])

    def __call__(self, words: list[str]) -> float:
        return max(map(self.share, words), default=0.0)


def learn_words(labelled: DataFrame, model: np.ndarray, text_col: str = "text", label_col: str = "toxic",
                prior_docs: float = PRIOR_DOCS) -> tuple[float, dict[str, float]]:
    """The share of toxic documents in ``labelled``, and for each telling word
    or beginning the share among documents that have it, drawn towards the first
    by ``prior_docs`` documents.  Only features with a share of at least twice
    that of all documents are kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = WordReader(model, word_features), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[label].update({f for found in reader.read(text.as_py() or "") for f in found} | {""})
        names = list(counts[0].keys() | counts[1].keys())
        for i in range(0, len(names), 100_000):
            part = names[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([counts[1][f] for f in part], pa.int64()),
                                              pa.array([counts[0][f] for f in part], pa.int64())], ["feature", "toxic", "clean"])

    rows = (labelled.select(text_col, F.when(F.col(label_col) > 0, 1).otherwise(0).alias("label"))
            .mapInArrow(run, "feature string, toxic bigint, clean bigint")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic > 1"))
    found = {r.feature: (r.toxic, r.clean) for r in rows.filter("feature = '' or toxic > clean / 4").collect()}
    toxic, clean = found.pop("", (0, 0))
    base = (toxic + 0.5) / (toxic + clean + 1) if toxic + clean else 0.0
    shares = {f: (t + prior_docs * base) / (t + c + prior_docs) for f, (t, c) in found.items()}
    return base, {f: p for f, p in sorted(shares.items()) if p >= 2 * base}


def most_telling(docs: DataFrame, model: np.ndarray, base: float, words: dict[str, float], text_col: str = "text",
                 line: tuple[float, float] = (0.0, 1.0), out_col: str = "toxicity") -> DataFrame:
    """``docs`` with the share of its most telling word, ``base / 2`` without
    any, moved along ``line`` (intercept and slope, in log-odds)."""
    insults = {f.rstrip("-") for f, share in words.items() if share >= INSULT_SHARE}

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = WordReader(model, TellingWords(words), insults)
        for batch in batches:
            shares = np.array([max([base / 2, *reader.read(text or "")]) for text in batch], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-line[0] - line[1] * log_odds(shares))))

    return docs.withColumn(out_col, score(F.col(text_col)))


def log_odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of ``y`` on ``x``, held slightly towards ``(0, 1)``."""
    design, start = np.stack([np.ones(len(x)), x], axis=1), np.array([0.0, 1.0])
    w = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        pull = 0.5 * np.eye(2)
        w = w - np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + pull, design.T @ (p - y) + pull @ (w - start))
    return float(w[0]), float(max(w[1], 0.0))


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1, learned from a bounded ``labelled`` sample.

    The language model covers all of ``docs``.  A text without telling words,
    null and empty ones included, gets the same low score; without labels all
    texts score 0.  All rows and other columns stay; a column of this name is
    replaced.
    """
    model = letter_model(docs, text_col)
    part = F.pmod(F.xxhash64(text_col), F.lit(3))  # copies of a text stay together
    base, words = learn_words(labelled.filter(part > 0), model, text_col, label_col)
    seen = most_telling(labelled.filter(part == 0), model, base, words, text_col).select("toxicity", F.col(label_col) > 0).collect()
    line = fit_line(log_odds(np.array([r[0] for r in seen])), np.array([float(r[1]) for r in seen])) if seen else (0.0, 1.0)
    return most_telling(docs, model, base, words, text_col, line)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                    documents: int = SAMPLE_DOCS) -> DataFrame:
    """``docs`` with a label, at most ``documents`` of them, chosen by a hash of
    the id.  Of several labels for an id the largest counts; null ones do not."""
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(id_col).agg(F.max(label_col).alias(label_col))
              .orderBy(F.xxhash64(id_col), id_col).limit(documents))
    return docs.drop(label_col).join(F.broadcast(chosen), id_col)
