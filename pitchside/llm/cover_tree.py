"""Exact top-k search by inner product with two cover trees.

Vectors are dealt into blocks.  For each pair of a query block and a candidate
block one task builds a cover tree on either side and walks both at once.  For
a query node (centre q, radius Q) and a candidate node (centre p, radius P) no
score exceeds q.p + |q| P + |p| Q + P Q; the pair of nodes is left out if that
is below the worst kth score that the node's queries have so far.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import ship_package

LEAF = 64
FANOUT = 16


@dataclass
class Node:
    """The rows of a subtree, all within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A cover tree: a node's children sit at points chosen farthest first, so
    their radii shrink; each row goes to the nearest child."""
    root_rows = np.arange(len(points)) if rows is None else rows

    def node(own: np.ndarray) -> Node:
        centre = points[own].mean(axis=0)
        return Node(own, centre, float(np.linalg.norm(points[own] - centre, axis=1).max()), [])

    root = node(root_rows)
    todo = [root]
    while todo:
        parent = todo.pop()
        if len(parent.rows) <= LEAF or parent.radius == 0:
            continue
        own = points[parent.rows]
        nearest = np.full(len(own), np.inf)
        child = np.zeros(len(own), int)
        pick = int(np.argmax(np.linalg.norm(own - parent.centre, axis=1)))
        for k in range(FANOUT):
            distance = np.linalg.norm(own - own[pick], axis=1)
            closer = distance < nearest
            child[closer], nearest[closer] = k, distance[closer]
            pick = int(np.argmax(nearest))
            if nearest[pick] == 0:
                break
        parts = [parent.rows[child == k] for k in np.unique(child)]
        if len(parts) > 1:
            parent.children = [node(part) for part in parts]
            todo += parent.children
    return root


def top_scores(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray,
               point_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best (scores, ids), best first, ties to the smaller id;
    a query's own id is no candidate, and missing places score -inf."""
    best = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Node, p: Node) -> float:
        size = (q.centre @ p.centre + np.linalg.norm(q.centre) * p.radius
                + np.linalg.norm(p.centre) * q.radius + q.radius * p.radius)
        return size + 1e-9 * abs(size) + 1e-6

    pairs = [(0.0, cover_tree(queries), cover_tree(points))]
    while pairs:
        limit, q, p = pairs.pop()
        if limit < best[q.rows, -1].min() and limit != 0.0:
            continue
        if not q.children and not p.children:
            scores = queries[q.rows] @ points[p.rows].T
            scores[query_ids[q.rows][:, None] == point_ids[p.rows]] = -np.inf
            scores = np.hstack([best[q.rows], scores])
            own = np.hstack([ids[q.rows], np.broadcast_to(point_ids[p.rows],
                                                          (len(q.rows), len(p.rows)))])
            order = np.lexsort((own, -scores), axis=1)[:, :k]
            best[q.rows] = np.take_along_axis(scores, order, 1)
            ids[q.rows] = np.take_along_axis(own, order, 1)
        elif q.children and (not p.children or q.radius > p.radius):
            pairs += [(bound(c, p), c, p) for c in q.children]
        else:  # the most promising candidates last, so they come first
            pairs += sorted(((bound(q, c), q, c) for c in p.children), key=lambda x: x[0])
    return best, ids


def whole_vector(embedding: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component as a double; NULL if the vector or
    a component is NULL, NaN or infinite."""
    values = F.transform(embedding, lambda x: F.floor(scale * x.cast("double")).cast("double"))
    finite = F.forall(embedding, lambda x: F.coalesce(
        F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))
    return F.when(finite, values)


def search(vectors: DataFrame, queries: Column, k: int = 5, block_rows: int = 4096) -> DataFrame:
    """The k best other rows for every row of ``vectors`` where ``queries`` holds.

    ``vectors`` has vec_id and vector (array of doubles, NULLs left out);
    repeated vec_ids count once, and shorter vectors end in zeros.  Returns
    query_id, rank, vec_id and score (whole numbers), fewer than k rows a
    query if there are fewer candidates.  Every pair of blocks is one group,
    so no task holds more than two blocks.
    """
    ship_package(vectors.sparkSession)
    own = vectors.select("vec_id", "vector").dropna().dropDuplicates(["vec_id"])
    chosen = own.where(queries)
    blocks = max(1, math.ceil(own.count() / block_rows))
    query_blocks = max(1, math.ceil(chosen.count() / block_rows))

    def dealt(rows: DataFrame, mine: str, count: int, other: str, others: int) -> DataFrame:
        return rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(mine),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
                           "vec_id", "vector").groupBy("query_block", "block")

    def matrix(frame: pd.DataFrame, width: int) -> np.ndarray:
        out = np.zeros((len(frame), width))
        for i, v in enumerate(frame["vector"]):
            out[i, :len(v)] = v
        return out

    def best(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(given):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(asked["vector"].map(len).max(), given["vector"].map(len).max())
        ids = asked["vec_id"].to_numpy(np.int64)
        scores, found = top_scores(matrix(asked, width), ids, matrix(given, width),
                                   given["vec_id"].to_numpy(np.int64), k)
        real = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(ids, k)[real.ravel()], "vec_id": found[real],
                             "score": scores[real].astype(np.int64)})

    found = (dealt(chosen, "query_block", query_blocks, "block", blocks)
             .cogroup(dealt(own, "block", blocks, "query_block", query_blocks))
             .applyInPandas(best, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
