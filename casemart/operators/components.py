"""Connected components by randomized contraction (Boegeholz et al., ICDE 2020).

Each iteration ranks the nodes by a reseeded hash and merges each into the lowest-ranked node it is known to reach.
Even merging only direct neighbours removes a quarter of the nodes on average, so a single long path still converges
in a logarithmic number of iterations. Each task also runs union-find on the edges in its own partition, which
usually reduces that to two or three.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import lookup_join
from casemart.sources.scratch import materialize, materialize_as_table

_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = _EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component`` (minimum node) and component ``size``.

    Nodes must be non-null. Each task buffers about ``edges_in_memory`` edges at a time, regardless of component size.
    """
    edges = edges.select("a", "b").distinct()
    node_type = edges.schema["a"].dataType.simpleString()
    label_history = []
    while True:
        seed = len(label_history)
        ranked = edges.hint("rebalance", "a").selectExpr(
            "a", "b", *[f"xxhash64({column}, {seed})" for column in "ab"]
        )
        stars = materialize(
            ranked.mapInArrow(
                _make_star_finder(edges_in_memory),
                f"node {node_type}, root {node_type}",
            )
        )
        min_rank_root = F.expr(
            f"min(struct(xxhash64(root, {seed}), root)).root AS label"
        )
        has_multiple_roots = F.expr("min(root) <> max(root) AS disputed")
        labels = materialize(
            stars.groupBy("node").agg(min_rank_root, has_multiple_roots)
        )
        label_history.append(labels.select("node", "label"))
        if labels.filter("disputed").isEmpty():
            break
        edges = materialize_as_table(_contract_edges(stars, label_history[-1]))

    node_labels = label_history.pop()
    for previous_labels in reversed(label_history):
        joined = lookup_join(
            previous_labels, node_labels.toDF("label", "final"), ["label"], "left"
        )
        node_labels = materialize(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
    components = node_labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(node_labels, components, ["label"]).drop("label")


def link_members(memberships: DataFrame, group_cols: list[str]) -> DataFrame:
    """Build an edge from each ``node`` to the minimum node in its group, avoiding an all-pairs join."""
    hubs = memberships.groupBy(*group_cols).agg(
        F.min("node").alias("b"), F.max("node").alias("highest")
    )
    joined = lookup_join(
        memberships,
        broadcast_if_small(hubs.filter("b < highest").drop("highest")),
        group_cols,
    )
    return joined.filter("node <> b").select(F.col("node").alias("a"), "b")


def _contract_edges(stars: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their labels, dropping self-loops and duplicates."""
    root_to_label = (
        lookup_join(stars, labels, ["node"])
        .selectExpr("root AS node", "label AS a")
        .distinct()
    )
    return (
        lookup_join(root_to_label, labels, ["node"])
        .filter("a <> label")
        .selectExpr("a", "label AS b")
        .distinct()
    )


def _make_star_finder(
    edges_in_memory: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that maps ranked edges to (node, lowest-ranked node reachable through them).

    It is a closure so that it is serialized by value and executors do not need this package installed.
    """

    def find_stars(edges: pa.Table) -> list[pa.RecordBatch]:
        a, b, rank_a, rank_b = edges.columns
        endpoints = pa.concat_arrays([*a.chunks, *b.chunks]).dictionary_encode()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate([rank_a, rank_b])
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[endpoints.indices], 2)
        parent = np.arange(len(ranks))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.table({"node": nodes, "root": nodes.take(parent)}).to_batches(65_536)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_in_memory:
                yield from find_stars(pa.Table.from_batches(buffer))
                buffer, edge_count = [], 0
        if edge_count:
            yield from find_stars(pa.Table.from_batches(buffer))

    return process_partition
