"""Packing of tokenised documents into fixed-length training sequences.

Documents that lie near each other in content are packed next to each other.
Each document's token counts are hashed into a short vector, projected to
three dimensions and turned into a position on a Hilbert curve, which keeps
neighbours in space close in order.  The documents are range-sorted by that
position, and each range is cut into sequences as one stream of tokens, so
every sequence is full except for what is left at a range's end.  That rest is
cut into pieces whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cohortlens.llm.workers import keep_model
from cohortlens.session import materialize

DIMENSIONS = 3
CURVE_BITS = 20
HASHED = 256
#: Tokens (as stored, 2 or 4 bytes each) that one range of the curve should hold, in bytes.
RANGE_BYTES = 16 << 20
#: Words whose tokens a Python worker remembers before it starts anew.
MEMO_WORDS = 500_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


class ByteLetters(dict):
    """What a byte-level vocabulary writes for the bytes of each letter, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        self[code] = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokens(dict):
    """Token ids of words (as bytes), looked up once per distinct word.

    For byte-level tokenizers that drop white space, ignore case and never join
    letters with the punctuation behind them: there a text's ids are its words'.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        #: Words of lower-case letters only need no normalising and no splitting: the merges alone see them.
        self.merges, self.letters = self.tokenizer.model, ByteLetters()
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.kind = np.dtype(self.code)

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            ids = self._merged(word)
        elif plain := _PLAIN.fullmatch(word):
            letters, signs = plain.groups()
            if signs or not word.islower():
                ids = self[letters.lower()] + (self[signs] if signs else b"")
            else:
                ids = self._merged(word.translate(self.letters))
        else:
            ids = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def _merged(self, letters: str) -> bytes:
        return array(self.code, [token.id for token in self.merges.tokenize(letters)]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), self.kind)


def word_tokens(path: str) -> WordTokens:
    """One per Python worker, which serves many tasks."""
    return keep_model(WordTokens, path)


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer ``points`` (rows), each
    coordinate below ``2 ** bits``."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of each level, the coarsest first
        low = q - 1
        for i in range(n):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flips ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flips
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> b & 1)
    return keys


def _curve(vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place in the hashed vector, and the projection."""
    rng = np.random.RandomState(0)
    return rng.randint(0, HASHED, vocabulary), rng.choice([-1.0, 1.0], (HASHED, DIMENSIONS)) / np.sqrt(HASHED)


def tokenize(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """``(id, key, n_bytes, tokens)`` per row: the position on the curve, and the
    ids with ``end_id`` last and their size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_path)
        places, projection = _curve(words.tokenizer.get_vocab_size())
        end = np.array([end_id], words.kind).tobytes()
        for batch in batches:
            tokens, vectors = [], np.zeros((batch.num_rows, HASHED))
            for i, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py() or "")
                vectors[i] = np.bincount(places[ids], minlength=HASHED)
                tokens.append(ids.tobytes() + end)
            vectors = np.sqrt(vectors / np.maximum(vectors.sum(axis=1, keepdims=True), 1))  # of length 1
            cells = ((vectors @ projection + 1) / 2 * ((1 << CURVE_BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hilbert_keys(cells)), pa.array(map(len, tokens), pa.int64()),
                                              pa.array(tokens, pa.binary())], ["id", "key", "n_bytes", "tokens"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "id bigint, key bigint, n_bytes bigint, tokens binary"))


_PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _cut(stream: Iterator[tuple], lengths: list[int]) -> Iterator[list[tuple]]:
    """The pieces of each sequence; ``lengths`` tells how long the next are,
    the last of them also all further ones.  A last, shorter sequence may follow."""
    lengths = lengths[::-1]
    room, open_ = lengths[-1], []
    for doc, first, ids, total in stream:
        at = 0
        while at < len(ids):
            piece = ids[at:at + room]
            open_.append((doc, first + at, piece, total))
            at, room = at + len(piece), room - len(piece)
            if not room:
                yield open_
                if len(lengths) > 1:
                    lengths.pop()
                room, open_ = lengths[-1], []
    if open_:
        yield open_


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         sequence_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """All documents' tokens in sequences of at most ``sequence_tokens``.

    One row per piece of a document: ``(id, start, length, ids, doc_tokens,
    sequence_id, offset)``; ``ids`` are unsigned 32-bit little-endian, ``start``
    counts the document's tokens before the piece and ``offset`` the sequence's.
    Each document ends with ``end_id``, and each token lies in exactly one piece.
    Sequences are full, or their length is a power of two.  A null or empty text
    is its end token only; repeated rows are packed as often as they come; rows
    without an id keep a null id.  An empty table gives an empty result, and
    other columns play no part.
    """
    stored = materialize(tokenize(docs, id_col, text_col, tokenizer_path, end_id), "tokens")
    size = stored.agg(F.sum("n_bytes")).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = word_tokens(tokenizer_path).kind
        sequence = TaskContext.get().partitionId() << 40

        def stream() -> Iterator[tuple]:
            for batch in batches:
                for doc, tokens in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = np.frombuffer(tokens.as_py(), kind).astype("<u4")
                    yield doc, 0, ids, len(ids)

        def sequences() -> Iterator[list[tuple]]:
            for pieces in _cut(stream(), [sequence_tokens]):
                left = sum(len(p[2]) for p in pieces)
                yield from [pieces] if left == sequence_tokens else _cut(
                    iter(pieces), [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1])

        rows: list[tuple] = []
        for pieces in sequences():
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1
            if len(rows) >= 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return (stored.drop("n_bytes").repartitionByRange(ranges, "key", "id").sortWithinPartitions("key", "id").select("id", "tokens")
            .mapInArrow(run, "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                             "sequence_id bigint, offset bigint"))
