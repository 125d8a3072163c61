"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.session import checkpointed

#: Edges of one task. Few edges dealt over many tasks would take more disk for files than for edges.
TASK_EDGES = 100_000


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) for every ``node`` of the edges ``a``, ``b``.

    Repeatedly hangs each node's larger neighbours, then each node itself, on the
    smallest node near it, until every component is a star around its smallest.
    Every round sends each edge twice and aggregates before the shuffle, from as many
    tasks as the edges need.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    pairs = checkpointed(pairs)
    state = _state(pairs)
    while True:
        tasks = -(-state[0] // TASK_EDGES) or 1
        pairs = pairs.coalesce(tasks)
        both = pairs.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("low"))
        hung = both.where("component > node").join(lowest, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        hung = hung.where("node <> component").coalesce(tasks).distinct().coalesce(tasks)
        lowest = hung.groupBy("node").agg(F.min("component").alias("low"))
        moved = hung.join(lowest, "node").select(F.explode(F.array("node", "component")).alias("node"), F.col("low").alias("component"))
        pairs = checkpointed(moved.where("node <> component").coalesce(tasks).distinct().coalesce(tasks))
        before, state = state, _state(pairs)
        if state == before:
            return pairs


def _state(pairs: DataFrame) -> tuple:
    """Number of pairs and a sum of their hashes, which tell whether a round changed them."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
