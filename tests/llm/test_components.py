"""Connected components against a search by hand, and the files that they take."""

from __future__ import annotations

import random

from formline.llm.components import components


def _by_hand(edges: list[tuple[int, int]]) -> dict[int, int]:
    smallest = {node: node for edge in edges for node in edge}
    while True:
        before = dict(smallest)
        for a, b in edges:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            return {node: low for node, low in smallest.items() if node != low}


def test_few_edges_take_few_tasks(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(150)] + [(i, i + 1) for i in range(400, 430)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        found = components(spark.createDataFrame(edges, "a long, b long").repartition(8))
        assert found.rdd.getNumPartitions() == 1
    finally:
        spark.conf.set(name, before)
    assert {row.node: row.component for row in found.collect()} == _by_hand(edges)
