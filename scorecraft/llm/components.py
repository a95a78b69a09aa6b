"""Connected components of a graph given as an edge table, without gathering the graph anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.hot_keys import look_up
from scorecraft.llm.stages import stage


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0..n-1 and edges a-b: the smallest node each node reaches. ``labels`` continues earlier work."""
    labels = np.arange(n) if labels is None else labels
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            break
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:                    # follow labels to their roots
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up
    return labels


def _runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.RecordBatch]]:
    run: list[pa.RecordBatch] = []
    for batch in batches:
        run.append(batch)
        if sum(x.num_rows for x in run) >= rows:
            yield run
            run = []
    if run:
        yield run


EDGES_AT_ONCE = 1 << 20                # edges that one task contracts together


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace runs of edges by as few as connect the same: from every node to the smallest it reaches there."""
    for run in _runs(batches, EDGES_AT_ONCE):
        a, b = (np.concatenate([batch.column(i).to_numpy(zero_copy_only=False) for batch in run]) for i in (0, 1))
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        roots = nodes[smallest_reachable(len(nodes), at[:len(a)], at[len(a):])]
        moved = roots != nodes
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(roots[moved])], ["a", "b"])


def _tidy(edges: DataFrame) -> DataFrame:
    return stage(edges.mapInArrow(_contract, "a bigint, b bigint").distinct(), "components")


def connected(edges: DataFrame) -> DataFrame:
    """Nodes that have an edge to another node, each with the smallest node it reaches.

    ``edges`` has two bigint columns. Returns ``node`` and ``component``, for every node but the
    smallest of its component. Edges with a null end and loops are ignored.

    Each pass links larger neighbours of a node to its smallest one, then a node and its smaller
    neighbours to the smallest of them (the "large-star, small-star" scheme); stars grow until every
    component is one star. Each task also contracts the edges it holds. Passes grow with the logarithm of a component's
    size. A node with very many edges gathers no rows in one place.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    e = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    e = _tidy(e)
    seen = None
    while True:
        check = e.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if check == seen or not check["n"]:
            return e.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = check
        both, total = e.unionAll(e.select("b", "a")), 2 * check["n"]
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("size"))
        e = (look_up(both, low, "a", "size", total=total).where("b > a and b != m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        low = e.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("size"))
        near = look_up(e, low, "a", "size", total=total).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        e = _tidy(near.unionAll(low.select("a", F.col("m").alias("b"))).distinct())
