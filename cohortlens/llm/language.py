"""Language identification by cross-parsing.

A text is parsed with each language's reference text: from left to right it is
cut into the longest phrases that occur somewhere in the reference.  The fewer
phrases a language needs, the more the text is like it.  A phrase stands for a
position in the reference, so phrases are normalised to bits: their number
times the logarithm of the reference's length, over the length of the text.

The longest matches come from a suffix automaton of each reference.  Workers
build the automata from the reference texts (a bounded sample of labelled
text), turn them into tables and parse many pieces of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.workers import keep_model

#: Reference text of each language: about so many documents, with so many characters of each.
REFERENCE_DOCS = 120
REFERENCE_CHARS = 500
UNKNOWN = "und"
#: Labelled texts are cut into pieces of two to the power of these letters, to see how many bits a language needs.
LIMIT_POWERS = range(3, 13)
#: Fewer pieces of a length than this set no limit.
LEAST_PIECES = 10
#: A text is parsed in pieces of so many letters; a phrase doesn't go on into the next piece.
PIECE = 512
#: Texts are parsed together up to so many characters.
BLOCK_CHARS = 2_000_000
#: The most common letters have a code each.  Any other is spelled with several of a few further codes.
_LETTERS, _DIGITS, _SPELLED = 54, 8, 5


def sample_texts(docs: DataFrame, text_col: str, lang_col: str, documents: int, seed: str) -> DataFrame:
    """``(lang, text)``: about ``documents`` distinct texts with letters of each
    language, or all if it has fewer; the same for the same rows.

    A text is taken by its hash alone, for which each language has a limit of its
    own, so no task has to compare a language's texts with each other, and
    copies neither crowd out other texts nor count twice.
    """
    texts = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text rlike '\\\\p{L}'")
    place = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 40))
    shares = texts.groupBy("lang").agg((documents / F.approx_count_distinct(F.xxhash64("text"), 0.02)).alias("share"))
    return (texts.join(F.broadcast(shares), "lang").filter(place < F.col("share") * float(1 << 40))
            .groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.min("text").alias("text")).select("lang", "text"))


def excerpt(size: Column, seed: str) -> Column:
    """``size`` characters from a place in ``text`` that depends on its hash."""
    start = F.pmod(F.xxhash64("text", F.lit(seed), size), F.greatest(F.length("text") - size, F.lit(0)) + 1) + 1
    return F.col("text").substr(start.cast("int"), size)


def reference_texts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", documents: int = REFERENCE_DOCS,
                    chars: int = REFERENCE_CHARS) -> dict[str, str]:
    """Reference text per language from labelled rows, the same for the same rows.

    About ``documents * chars`` characters a language, from anywhere in the
    sampled texts, so it may be collected.
    """
    rows = (sample_texts(docs, text_col, lang_col, documents, "reference").select("lang", excerpt(F.lit(chars), "reference").alias("text"))
            .groupBy("lang").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")).collect())
    return {r.lang: r.text for r in sorted(rows, key=lambda r: r.lang)}


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class CrossParser:
    """Parses texts with the reference text of each language."""

    def __init__(self, references: tuple[tuple[str, str], ...]) -> None:
        self.languages = [name for name, _ in references]
        texts = [np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32) for _, text in references]
        letters, counts = np.unique(np.concatenate([t[_letters()[t]] for t in texts]), return_counts=True)
        letters = letters[np.argsort(-counts, kind="stable")]
        common, rare = letters[:_LETTERS], letters[_LETTERS:]
        self.unknown = len(common) + 1  # after the separator 0 and the common letters: letters of no reference
        self.end = self.unknown + 1 + (_DIGITS if len(rare) else 0)
        self.codes = np.where(_letters(), np.int32(self.unknown), np.int32(0))
        self.codes[common] = np.arange(1, len(common) + 1)
        self.codes[rare] = self.unknown + 1 + np.arange(len(rare))
        self.tables, self.phrase_bits = [], []
        for text in texts:
            codes = self._spell(self._squeeze(self.codes[text]))
            self.tables.append(_parse_table(codes.tolist(), self.end))
            self.phrase_bits.append(np.log2(len(codes) + 1))

    @staticmethod
    def _squeeze(codes: np.ndarray) -> np.ndarray:
        """Runs of anything but letters as one separator."""
        return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])] if len(codes) else codes

    def _spell(self, codes: np.ndarray) -> np.ndarray:
        """Rare letters as several codes each, so that a table needs few columns."""
        if not len(codes) or codes.max() <= self.unknown:
            return codes.astype(np.uint8)
        rare = codes > self.unknown
        width = np.where(rare, _SPELLED, 1)
        digit = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        spelled, number = np.repeat(codes, width), np.repeat(codes - self.unknown - 1, width)
        return np.where(np.repeat(rare, width), self.unknown + 1 + number // _DIGITS ** digit % _DIGITS, spelled).astype(np.uint8)

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character for each text and language, and each text's letters."""
        plain = self._plain(texts)
        lanes, owner = self._lanes([self._spell(c) for c in plain])
        out = np.stack([np.bincount(owner, phrases, len(texts)) * bits
                        for phrases, bits in zip(self._phrases(lanes), self.phrase_bits)], axis=1)
        return out / np.maximum([len(c) for c in plain], 1)[:, None], np.array([np.count_nonzero(c) for c in plain])

    def piece_bits(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
        """For each of ``LIMIT_POWERS`` the bits per character of all pieces of so many
        letters that the texts can be cut into, in the language that needs the fewest."""
        lanes, owner = self._lanes([self._spell(c) for c in self._plain(texts)])
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        bits = np.array(self.phrase_bits)[:, None]
        for power in LIMIT_POWERS if len(lanes) else ():
            if 1 << power <= PIECE:
                pieces, run = lanes.reshape(-1, 1 << power), 1
                starts = np.arange(len(pieces))
                phrases = np.stack(list(self._phrases(pieces)))
                spelled = ((pieces > self.unknown) & (pieces != self.end)).sum(axis=1)
                chars = pieces.shape[1] - spelled * (1 - 1 / _SPELLED)  # a spelled letter has several codes
            else:  # lanes of one text in a row
                run = (1 << power) // PIECE
                starts = np.flatnonzero(place % run == 0)
            whole = np.add.reduceat((pieces[:, -1] != self.end).astype(int), starts) == run
            yield power, ((np.add.reduceat(phrases, starts, axis=1) * bits).min(axis=0) / np.add.reduceat(chars, starts))[whole]

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [self._squeeze(self.codes[np.frombuffer(t.lower().encode("utf-32-le", "replace"), np.uint32)]) for t in texts]

    def _lanes(self, coded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The texts in rows of ``PIECE`` codes, filled up with ``end``, and the text of each row."""
        pieces = np.array([-(-len(c) // PIECE) for c in coded])
        lanes = np.full((int(pieces.sum()), PIECE), self.end, np.uint8)
        flat, at = lanes.reshape(-1), 0
        for c, n in zip(coded, pieces):
            flat[at:at + len(c)] = c
            at += n * PIECE
        return lanes, np.repeat(np.arange(len(coded)), pieces)

    def _phrases(self, lanes: np.ndarray) -> Iterator[np.ndarray]:
        """How many phrases each row has, by language."""
        steps = np.ascontiguousarray(lanes.T)
        for table in self.tables:
            state, phrases = np.zeros(len(lanes), np.int32), np.zeros(len(lanes), np.int32)
            for codes in steps:
                state = table.take(state + codes)
                phrases += state & 1
                state >>= 1
            yield phrases


def _parse_table(text: list[int], end: int) -> np.ndarray:
    """The suffix automaton of ``text`` as a table for greedy parsing.

    Entry ``state + code`` holds twice the next state, plus 1 where a new phrase
    starts; states are multiples of the number of codes, of which ``end`` is the last.
    """
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    codes = end + 1
    start = np.ones(codes, np.int32)
    for c, to in moves[0].items():
        start[c] = 2 * to * codes + 1
    table = np.tile(start, (len(moves), 1))
    for state, ahead in enumerate(moves):
        if state:
            for c, to in ahead.items():
                table[state, c] = 2 * codes * to
    table[:, end] = 2 * codes * np.arange(len(moves))  # nothing follows
    return table.ravel()


def _parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    """One per Python worker, which serves many tasks."""
    return keep_model(CrossParser, references)


def text_blocks(texts: list[str], chars: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The texts in runs of about ``chars`` characters, each text whole."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def identify_language(docs: DataFrame, references: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score``, ``lang_bits`` and ``lang_letters``.

    ``lang_pred`` is the language of ``references`` that needs the fewest bits
    per character (the first by name on ties), or ``und`` for a text that is
    null or has no letter, and for every text if there are no references.
    ``lang_score`` is that language's share of the evidence in ten characters,
    0 to 1 (0 for ``und``), ``lang_bits`` its bits per character and
    ``lang_letters`` the number of letters in the text.  Columns of ``docs`` with these names are replaced; all rows stay.
    """
    given = tuple(references.items())

    @F.pandas_udf("lang string, score double, bits double, letters bigint")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in text_blocks([t or "" for t in batch]):
                bits, letters = _parser(given).bits(texts) if given else (np.zeros((len(texts), 1)), np.zeros(len(texts)))
                best = bits.argmin(axis=1)
                least = bits.min(axis=1)
                score = 1 / np.exp2(-10 * (bits - least[:, None])).sum(axis=1)
                rows += [(given[k][0], float(s), float(b), int(n)) if n else (UNKNOWN, 0.0, 0.0, 0)
                         for k, s, b, n in zip(best, score, least, letters)]
            yield pd.DataFrame(rows, columns=["lang", "score", "bits", "letters"])

    return (docs.withColumn("_found", predict(F.col(text_col)))
            .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score"), "lang_bits": F.col("_found.bits"),
                          "lang_letters": F.col("_found.letters")})
            .drop("_found"))


def bit_limits(docs: DataFrame, references: dict[str, str], text_col: str = "text",
               lang_col: str = "lang") -> dict[str, dict[int, float]]:
    """The most bits per character that texts of each language need, by the
    power of two that their number of letters reaches.

    ``docs`` are labelled rows that the references were not taken from.  Short
    texts vary more, so all texts, each counted once however many copies it has,
    are cut into pieces of many lengths, and every piece is parsed.  A limit lies six
    times as far above the median as the ninth decile does, and at two and
    a half medians at least, so a tenth of wrongly labelled texts does not move it far.
    """
    given = tuple(references.items())

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for texts in text_blocks(rows["text"].tolist()):
                    for power, bits in _parser(given).piece_bits(texts):
                        values, pieces = np.unique(bits, return_counts=True)
                        yield pd.DataFrame({"lang": lang, "power": power, "bits": values, "pieces": pieces})

    texts = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
             .filter(F.col("lang").isin(*references) & F.col("text").rlike("\\p{L}")).distinct())
    rows = (texts.mapInPandas(measure, "lang string, power int, bits double, pieces bigint").groupBy("lang", "power")
            .agg(F.percentile("bits", F.array(F.lit(0.5), F.lit(0.9)), F.col("pieces")).alias("bits"), F.sum("pieces").alias("n"))
            .filter(F.col("n") >= LEAST_PIECES).collect())
    limits: dict[str, dict[int, float]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.power)):
        median, decile = r.bits
        limits.setdefault(r.lang, {})[r.power] = max(median + 6 * (decile - median), 2.5 * median)
    return limits


def fits_language(limits: dict[str, dict[int, float]]) -> Column:
    """Whether a row of ``identify_language`` is written in the language found.

    The limit of the longest pieces that are at most half as long as the text
    counts, since short texts vary; a text that none is known for fits."""
    most = F.lit(None).cast("double")
    for lang, by_power in limits.items():
        for power, bits in by_power.items():
            most = F.when((F.col("lang_pred") == lang) & (F.col("lang_letters") >= 2 << power), bits).otherwise(most)
    return (F.col("lang_pred") != UNKNOWN) & F.coalesce(F.col("lang_bits") <= most, F.lit(True))
