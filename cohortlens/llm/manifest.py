"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf, the leaves of a group (a language, say) form a tree, and the
groups' roots form one more tree above them.  Whoever has the root can check any
single row by its proof, without reading the others.

A tree is cut into superblocks of a few levels.  Going up, each superblock is
reduced to one node, until a tree has one node left.  Going down, the nodes and
what they need from outside, the proof of their superblock's own node, are
cogrouped by superblock.  One function then finishes the local reduction, joins
the inner and the outer part of each proof, and folds it with the row's digest.
No task sees more than one superblock at a time, whatever a group's size.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ranking import add_row_number
from cohortlens.session import materialize

#: Children of a node, and levels of a superblock.
FAN_OUT = 8
BLOCK_LEVELS = 3
#: Characters of a digest.
SIZE = 64


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and
    its text, or as a dash if null, so that no two different rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
                  .cast("binary"), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_levels(nodes: list[str], fan_out: int, levels: int | None) -> list[list[str]]:
    """``nodes`` and the nodes above them: ``levels`` more levels, or up to a single node."""
    rows = [nodes]
    while len(rows[-1]) > 1 if levels is None else len(rows) <= levels:
        below = rows[-1]
        rows.append([digest("".join(below[i:i + fan_out])) for i in range(0, len(below), fan_out)])
    return rows


def fold(node: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that ``node`` leads to, from its siblings at each level."""
    for left, right in zip(before, after):
        node = digest(left + node + right)
    return node


def _block_levels(nodes: pd.DataFrame, fan_out: int, levels: int) -> list[list[str]]:
    """A tree's only superblock ends in the tree's root; if it is full, that is no
    different from the others, so a superblock needn't know of them."""
    whole = nodes["place"].iloc[0] == 0 and len(nodes) < fan_out ** levels
    return tree_levels(nodes["digest"].tolist(), fan_out, None if whole else levels)


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> list[DataFrame]:
    """``nodes`` and the superblocks' nodes above them, up to one per tree."""
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "digest": _block_levels(block, fan_out, levels)[-1]})

    tables = [nodes]
    while len(tables) == 1 or tables[-1].agg(F.max("place")).first()[0]:
        block = F.floor(F.col("place") / fan_out ** levels).alias("block")
        tables.append(materialize(tables[-1].select("tree", "place", "digest").groupBy("tree", block)
                                  .applyInPandas(reduce, "tree string, place bigint, digest string"), "tree-nodes"))
    return tables


_PROOF = "before array<string>, after array<string>, subroot string, root string"


def _descend(tables: list[DataFrame], outer: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """``(tree, place, id, digest, before, after, subroot, root, folded_root)`` of the lowest
    nodes; ``outer`` has the proofs of the highest ones."""
    def prove(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("place"), above.iloc[0]
        *rows, _ = _block_levels(nodes, fan_out, levels)
        runs = [["".join(row[i:i + fan_out]) for i in range(0, len(row), fan_out)] for row in rows]
        outer_before, outer_after = list(above["before"]), list(above["after"])
        before, after, folded = [], [], []
        for i, node in enumerate(nodes["checked"]):
            left, right = [], []
            for level in runs:
                i, at = divmod(i, fan_out)
                left.append(level[i][:at * SIZE])
                right.append(level[i][(at + 1) * SIZE:])
            before.append(left + outer_before)
            after.append(right + outer_after)
            folded.append(fold(node, before[-1], after[-1]))
        return nodes[["tree", "place", "id", "digest"]].assign(
            before=before, after=after, subroot=above["subroot"], root=above["root"], folded_root=folded)

    for nodes in reversed(tables[:-1]):
        if "id" not in nodes.columns:
            nodes = nodes.select("*", F.lit(None).cast("bigint").alias("id"), F.col("digest").alias("checked"))
        block = F.floor(F.col("place") / fan_out ** levels).alias("block")
        outer = (nodes.groupBy("tree", block).cogroup(outer.groupBy("tree", "place"))
                 .applyInPandas(prove, f"tree string, place bigint, id bigint, digest string, {_PROOF}, folded_root string"))
    return outer


def merkle_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
                    received: dict[str, Column] | None = None, fan_out: int = FAN_OUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row's digest and proof: ``(id, leaf, subroot, root, before, after, folded_root)``.

    A leaf is the digest of ``columns`` (see ``row_digest``).  Leaves of equal
    ``group_col`` ascend by id, and every ``fan_out`` consecutive nodes make the
    next level's node until one, the ``subroot``, remains.  Subroots in order of
    their group, null first, lead to ``root`` in the same way.  ``before`` and
    ``after`` hold the digests beside the row's own at each level, joined.

    ``received`` gives columns as they arrived elsewhere: ``folded_root`` is
    the root that such a row leads to, and equals ``root`` only if the row is
    unchanged.  Rows without an id come first; rows of one id are ordered by
    digest, so repeated rows are leaves of their own.  An empty table gives an
    empty result, and other columns play no part.
    """
    received = received or {}
    leaf = row_digest([F.col(c) for c in columns])
    checked = row_digest([received.get(c, F.col(c)) for c in columns]) if received else leaf
    # A mark before each name keeps null apart, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(id_col).cast("bigint").alias("id"), leaf.alias("digest"), checked.alias("checked"))
    leaves = add_row_number(rows, ["id", "digest"], "place", group_cols=["tree"]).withColumn("place", F.col("place") - 1)
    trees = _climb(materialize(leaves, "leaves"), fan_out, levels)

    groups = add_row_number(trees[-1].select("tree", "digest"), ["tree"], "place")
    groups = materialize(groups.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "digest",
                                       F.col("tree").alias("group")), "subroots")
    top = _climb(groups, fan_out, levels)
    none = F.array().cast("array<string>")
    root = top[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit(None).cast("string").alias("subroot"),
                          F.col("digest").alias("root"))
    above = _descend(top, root, fan_out, levels).select("place", "before", "after", "root")
    outer = groups.join(above, "place").select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "before",
                                               "after", F.col("digest").alias("subroot"), "root")
    proofs = _descend(trees, materialize(outer, "subroot-proofs"), fan_out, levels)
    return proofs.select("id", F.col("digest").alias("leaf"), "subroot", "root", "before", "after", "folded_root")
