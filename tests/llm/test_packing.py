"""Packed pieces give back every document's tokens."""

import os
from itertools import product

import numpy as np

from cohortlens.llm.packing import WordTokens, hilbert_keys, pack
from tests.llm.conftest import ODD

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_words_give_the_texts_tokens():
    words = WordTokens(TOKENIZER)
    for text in ["Hello, World!!", "don't I'LL 'S", "a\tb\xa0c\u2003d", "Σίσυφος ΑΣ", "x<|endoftext|>y", "e\u0301 é ½ 漢字🙂", ""]:
        assert words.encode(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_curve_visits_each_cell_and_steps_to_neighbours():
    cells = np.array(list(product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_round_trip(make_docs):
    docs = [(i, t) for i, (_, t) in enumerate(ODD)] + [(100 + i, "some words again " * i) for i in range(80)]
    rows = pack(make_docs(docs), TOKENIZER, sequence_tokens=64).collect()
    words = WordTokens(TOKENIZER)
    for doc, text in docs:
        pieces = sorted((r for r in rows if r.id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*words.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        size = sum(n for _, n in own)
        assert size <= 64 and size & (size - 1) == 0


def test_repeated_rows_and_empty_table(make_docs):
    rows = pack(make_docs(ODD), TOKENIZER).collect()
    assert sum(r.id == 4 and r.start == 0 for r in rows) == 3 and any(r.id is None for r in rows)
    assert pack(make_docs([]), TOKENIZER).count() == 0
