"""Mixing of text sources to target weights.

Weights are set along a tree, for example domain, language and source.  A token
budget flows down from the root: the children of a node share its budget by
weight, but none gets more than its documents can give.  What one can't use goes
to its siblings first; only what a whole family can't use goes to the siblings of
its parent, since a parent's own share is bounded by what its children can give.

Each leaf then fills its budget with whole epochs of its documents and the
beginning of one more.  Every epoch has its own seeded order.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize


def text_tokens(text: Column) -> Column:
    """An estimate without a tokenizer: one token for each four bytes begun."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)


def _node(path: Column, depth: int) -> Column:
    """The name of the node at ``depth`` on the way to a leaf."""
    return F.to_json(F.slice(path, 1, depth))


def share_budget(leaves: DataFrame, weights: Mapping[tuple[str, ...], float], budget: float, depths: int) -> DataFrame:
    """``leaves(path, capacity)`` as ``(node, budget)``, what each leaf is to give.

    ``path`` is an array of ``depths`` names.  ``weights`` holds a weight for the
    path from the root to a node; nodes without one weigh 1, and those that weigh
    0 get nothing.
    """
    named = {json.dumps(names, separators=(",", ":"), ensure_ascii=False): float(w) for names, w in weights.items()}
    known = F.create_map(*[F.lit(x) for pair in named.items() for x in pair]).cast("map<string,double>")
    nodes = None
    for depth in range(1, depths + 1):
        own = (leaves.groupBy(_node(F.col("path"), depth).alias("node"), _node(F.col("path"), depth - 1).alias("parent"))
               .agg(F.sum("capacity").cast("double").alias("capacity"))
               .withColumn("weight", F.coalesce(F.try_element_at(known, F.col("node")), F.lit(1.0))).filter("weight > 0"))
        if nodes is None:
            own = own.withColumn("budget", F.lit(float(budget)))
        else:
            own = own.join(nodes.withColumnRenamed("node", "parent"), "parent")
        # In the order in which nodes run out: what is left for those from here on, by weight.
        family = Window.partitionBy("parent")
        order = family.orderBy(F.col("capacity") / F.col("weight"), "node")
        before = F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        own = own.withColumns({"rate": (F.col("budget") - F.coalesce(before, F.lit(0.0))) / after, "place": F.row_number().over(order)})
        enough = F.when(F.col("capacity") > F.col("rate") * F.col("weight"), F.struct("place", "rate"))
        own = own.withColumn("level", F.min(enough).over(family)["rate"])
        nodes = own.select("node", F.least("capacity", F.coalesce(F.col("level") * F.col("weight"), "capacity")).alias("budget"))
    return nodes


def mix_sources(docs: DataFrame, levels: Sequence[Column], weights: Mapping[tuple[str, ...], float], budget_share: float,
                id_col: str = "doc_id", text_col: str = "text", max_epochs: int = 1, seed: int = 0,
                epoch_col: str = "epoch") -> DataFrame:
    """The rows of ``docs`` that make up the mix, each with its epoch (from 1).

    ``levels`` give each row's node at each level of the tree, from the root;
    nulls are nodes of their own.  The budget is ``budget_share`` of all tokens,
    and a document can be used in up to ``max_epochs`` epochs.  The last epoch of
    a leaf ends with the document that reaches its budget; repeated rows stand
    next to each other in the order and are taken together.  An empty table gives
    an empty result, and a column named ``epoch_col`` is replaced.
    """
    path = F.array(*[c.cast("string") for c in levels])
    keyed = docs.drop(epoch_col).withColumns({"_leaf": _node(path, len(levels)), "_key": F.xxhash64(id_col, text_col)})
    small = materialize(keyed.select("_leaf", "_key", path.alias("path"), text_tokens(F.col(text_col)).alias("tokens")), "mix-tokens")
    leaves = materialize(small.groupBy("_leaf", "path").agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = share_budget(leaves.select("path", (F.col("tokens") * max_epochs).alias("capacity")), weights,
                           total * budget_share, len(levels))
    whole = F.floor(F.when(F.col("tokens") > 0, F.col("budget") / F.col("tokens")).otherwise(0))
    plan = materialize(leaves.join(budgets.withColumnRenamed("node", "_leaf"), "_leaf").withColumn("_whole", whole)
                       .select("_leaf", "_whole", (F.col("budget") - F.col("_whole") * F.col("tokens")).alias("_rest")), "mix-plan")
    # Each row's place in its leaf's last epoch: a slot, and the order within it.
    places = {"_order": F.xxhash64("_key", F.lit(seed), F.col("_whole")), "_slot": F.shiftrightunsigned("_order", 54)}

    def placed(rows: DataFrame, plan: DataFrame) -> DataFrame:
        return rows.join(plan, "_leaf").withColumn("_order", places["_order"]).withColumn("_slot", places["_slot"])

    # Where that epoch ends: first the slot, then the last row in it.
    slots = placed(small, plan).groupBy("_leaf", "_slot", "_rest").agg(F.sum("tokens").alias("tokens"))
    reached = F.sum("tokens").over(Window.partitionBy("_leaf").orderBy("_slot"))
    ends = (slots.withColumn("_left", F.col("_rest") - (reached - F.col("tokens")))
            .filter("_left > 0 and _left <= tokens").select("_leaf", F.col("_slot").alias("_end"), "_left"))
    before = F.sum("tokens").over(Window.partitionBy("_leaf").orderBy("_order")) - F.col("tokens")
    last = (placed(small, plan).join(ends, "_leaf").filter("_slot = _end").withColumn("_before", before)
            .filter("_before < _left").groupBy("_leaf").agg(F.max("_end").alias("_end"), F.max("_order").alias("_last")))
    ended = materialize(plan.join(last, "_leaf", "left").select("_leaf", "_whole", "_end", "_last"), "mix-ends")
    begun = (F.col("_slot") < F.col("_end")) | ((F.col("_slot") == F.col("_end")) & (F.col("_order") <= F.col("_last")))
    epochs = F.col("_whole").cast("int") + F.when(begun, 1).otherwise(0)
    return (placed(keyed, ended)
            .withColumn(epoch_col, F.explode(F.slice(F.sequence(F.lit(1), F.lit(max_epochs + 1)), F.lit(1), epochs)))
            .drop("_leaf", "_key", "_whole", "_end", "_last", "_order", "_slot"))
