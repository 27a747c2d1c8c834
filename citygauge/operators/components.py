"""Connected components by randomised contraction.

Each iteration draws a new pseudo-random ranking, replaces every node with the lowest-ranked node it
is known to be connected to, and drops the resulting self-loops. The graph shrinks geometrically
regardless of its shape, so even a long chain needs few iterations (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the string or bigint columns ``a`` and ``b``."""
    leader_mappings = []
    while True:
        leaders = materialize(_elect_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))
        if edges.isEmpty():
            break

    # Later mappings are smaller, so composing them in reverse order processes each node only once.
    resolved = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        roots = resolved.selectExpr("node AS leader", "leader AS root")
        resolved = leaders.join(roots, "leader", "left").selectExpr(
            "node", "coalesce(root, leader) AS leader"
        )
    return resolved.withColumnRenamed("leader", "component")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})"
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = ranked_edges.mapInArrow(
        _propose_leaders, f"node {node_type}, rank bigint, leader {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.expr("min(struct(rank, leader)).leader AS leader")
    )


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each Arrow batch of edges, which resolves most small components in one pass."""
    for batch in batches:
        parent = {}
        for a, b, rank_a, rank_b in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            min_root, max_root = sorted(
                (_find_root(parent, (rank_a, a)), _find_root(parent, (rank_b, b)))
            )
            parent[max_root] = min_root
        ranks, leaders = zip(
            *[_find_root(parent, ranked_node) for ranked_node in parent]
        )
        nodes = [node for _, node in parent]
        yield pa.record_batch({"node": nodes, "rank": ranks, "leader": leaders})


def _find_root(parent: dict, node: tuple) -> tuple:
    while parent.setdefault(node, node) != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .where("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
