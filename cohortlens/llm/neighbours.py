"""Approximate nearest neighbours through low-dimensional projections.

Vectors of length one are projected to a few dimensions with normally
distributed weights.  The projected distance of two vectors is then their true
distance times a chi-square variable, which says how far in the projection a
true neighbour can reasonably be.

* A kd-tree over the projection cuts the vectors into cells.  Its splits are
  fitted on a bounded sample; every vector is indexed.
* A query first searches its own cell, nearest projected vectors first, and
  verifies each on the original vectors.
* It then visits each further cell that could still hold a neighbour, and in
  every cell stops as soon as the chi-square test says that a vector nearer than
  the nearest found so far would, with the wanted probability, have come up
  already.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

DIMENSIONS = 8
CELL_VECTORS = 4096
SAMPLE_VECTORS = 20_000
QUERY_BLOCK = 4096
_STEP = 256


def chi_square_quantile(p: float, degrees: int) -> float:
    """By the Wilson-Hilferty approximation."""
    a = 2 / (9 * degrees)
    return degrees * (1 - a + NormalDist().inv_cdf(p) * math.sqrt(a)) ** 3


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class CellTree:
    """A kd-tree with ``2 ** depth`` cells, split at medians of a sample."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.depth, dims = depth, points.shape[1]
        self.axes, self.cuts = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        low, high = np.full((2 << depth, dims), -np.inf), np.full((2 << depth, dims), np.inf)
        members = {1: points}
        for node in range(1, 1 << depth):
            own = members.pop(node)
            axis = int(np.ptp(own, axis=0).argmax()) if len(own) else 0
            cut = float(np.median(own[:, axis])) if len(own) else 0.0
            self.axes[node], self.cuts[node] = axis, cut
            for child, side in ((2 * node, own[:, axis] < cut), (2 * node + 1, own[:, axis] >= cut)):
                members[child], low[child], high[child] = own[side], low[node], high[node]
            high[2 * node, axis] = low[2 * node + 1, axis] = cut
        self.low, self.high = low[1 << depth:], high[1 << depth:]

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axes[node]] >= self.cuts[node])
        return node - (1 << self.depth)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point to each cell."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


def search_cell(query: np.ndarray, flat_query: np.ndarray, own: int, vectors: np.ndarray, flat: np.ndarray,
                ids: list[np.ndarray], k: int, reach: float, worst: float) -> list[tuple[float, int]]:
    """The ``k`` nearest ``(score, id)`` of a cell that the test lets through;
    ``worst`` is the squared distance of the k-th nearest known before."""
    away = ((flat - flat_query) ** 2).sum(axis=1)
    order = np.argsort(away, kind="stable")
    best: list[tuple[float, int]] = []
    for at in range(0, len(order), _STEP):
        if away[order[at]] > reach * worst:
            break
        rows = order[at:at + _STEP]
        scores = vectors[rows] @ query
        floor = best[-1][0] if len(best) == k else -2.0
        best += [(float(s), int(i)) for r, s in zip(rows[scores >= floor], scores[scores >= floor]) for i in ids[r] if i != own]
        best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
        if len(best) == k:
            worst = min(worst, 2 - 2 * best[-1][0])
    return best


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` with one row per id (the smallest vector, should an id
    come repeatedly).  Left out are rows without an id and vectors that are
    null, zero, not as long as most, or hold a null or non-finite component."""
    v = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = table.select(F.col(id_col).cast("bigint").alias("id"), v.alias("vector")).filter(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    size = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.filter(F.size("vector") == F.lit(size)).groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", every: int = 50, k: int = 5,
                       certainty: float = 0.97, dimensions: int = DIMENSIONS, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """For each row whose id is divisible by ``every``, its ``k`` nearest others
    by cosine: ``(query_id, rank, id, score)``.

    Each true neighbour is found with a probability of about ``certainty`` or
    more; ties go to the smaller id, and there are fewer rows per query only if
    the table has fewer others.  Rows that ``usable_vectors`` leaves out neither
    ask nor answer.  An empty table gives an empty result.
    """
    spark = table.sparkSession
    rows = materialize(usable_vectors(table, id_col, vector_col), "vectors")
    # Equal vectors are indexed once, with the ids that could be among the k nearest of any of them.
    by_vector = Window.partitionBy("vector").orderBy("id")
    distinct = materialize(rows.withColumn("n", F.row_number().over(by_vector)).filter(F.col("n") <= k + 1)
                           .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors")
    total = distinct.count()
    result = "query_id bigint, id bigint, score double"
    if not total:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE_VECTORS).select("vector").toPandas()
    width = len(sample.vector[0])
    projection = np.random.RandomState(0).standard_normal((width, dimensions))
    tree = CellTree(unit_rows(sample.vector) @ projection, max(0, math.ceil(math.log2(total / cell_vectors))))
    reach = chi_square_quantile(certainty, dimensions)
    blocks = 1 + total // every // QUERY_BLOCK

    @F.pandas_udf("int")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in batches:
            yield pd.Series(tree.cells(unit_rows(v) @ projection) if len(v) else [], dtype="int32")

    @F.pandas_udf("array<int>")
    def cells_in_reach(v: pd.Series, worst: pd.Series) -> pd.Series:
        flat = unit_rows(v) @ projection
        return pd.Series([np.flatnonzero(tree.distances(p) <= reach * w).astype("int32") for p, w in zip(flat, worst)])

    def search(queries: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(cell):
            vectors, asked = unit_rows(cell.vector), unit_rows(queries.vector)
            flat, ids = vectors @ projection, cell.ids.tolist()
            for i, q, worst in zip(queries.id, asked, queries.worst):
                found += [(i, other, score) for score, other in
                          search_cell(q, q @ projection, i, vectors, flat, ids, k, reach, worst)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    def visit(queries: DataFrame) -> DataFrame:
        return (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("cell", "block")
                .cogroup(indexed.groupBy("cell", "block")).applyInPandas(search, result))

    indexed = (materialize(distinct.withColumn("cell", cell_of("vector")), "cells")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))))
    queries = rows.filter(F.col("id") % every == 0).withColumn("cell", cell_of("vector"))
    at_home = materialize(visit(queries.withColumn("worst", F.lit(4.0))), "home-neighbours")
    known = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, 2 - 2 * F.min("score")).alias("worst"))
    further = (queries.join(known, queries.id == known.query_id, "left").withColumn("worst", F.coalesce("worst", F.lit(4.0)))
               .select("id", "vector", "worst", F.col("cell").alias("home"), F.explode(cells_in_reach("vector", "worst")).alias("cell"))
               .filter("cell <> home").drop("home"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (at_home.unionByName(visit(further)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
