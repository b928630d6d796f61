"""Trees and proofs against a plain recursive version, over several superblocks."""

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.manifest import digest, fold, merkle_manifest
from tests.llm.conftest import ODD


def root_of(nodes, fan_out):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + fan_out])) for i in range(0, len(nodes), fan_out)]
    return nodes[0]


def leaf_of(doc_id, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))


@pytest.mark.parametrize("fan_out, levels", [(2, 3), (8, 2)])
def test_roots_and_proofs(make_docs, fan_out, levels):
    # Groups of one row, of a full superblock, and of a few rows more.
    sizes = {"a": 1, "b": fan_out ** levels, "é": 29, None: 3}
    rows = [(1000 * g + i, f"Text {i}", lang) for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle_manifest(make_docs(rows).repartition(5), ["doc_id", "text"], received={"text": changed}, fan_out=fan_out,
                          levels=levels).collect()
    leaves = {lang: [leaf_of(i, text) for i, text, of in rows if of == lang] for lang in sizes}
    subroots = {lang: root_of(nodes, fan_out) for lang, nodes in leaves.items()}
    root = root_of([subroots[lang] for lang in (None, "a", "b", "é")], fan_out)
    assert {r.id: (r.leaf, r.subroot, r.root) for r in got} == {i: (leaf_of(i, text), subroots[lang], root) for i, text, lang in rows}
    assert all(fold(r.leaf, r.before, r.after) == root and (r.folded_root == root) == (r.id % 5 != 0) for r in got)


def test_odd_rows(make_docs):
    rows = merkle_manifest(make_docs(ODD), ["doc_id", "source", "text"]).collect()
    assert len(rows) == len(ODD) and {r.folded_root for r in rows} == {rows[0].root}
    alone = merkle_manifest(make_docs([(1, "one")]), ["text"]).first()
    assert alone.leaf == alone.root == alone.folded_root == digest("3:one") and alone.before == []
    assert merkle_manifest(make_docs([]), ["text"]).count() == 0
