"""A Hamming-distance self-join of 64-bit values using a binary trie.

Node pairs are traversed from the root while accumulating their Hamming distance, and a pair is pruned as soon as
it exceeds the distance budget. For any matching pair, one of the two 32-bit halves holds at most half of the
differing bits. The join therefore uses two tries, one starting with each half, and each allows only half the budget
in its top 32 levels. This finds the same edges as a single trie with the full budget, with a much smaller frontier.

Spark traverses the upper levels with joins that track node sizes. A pair is processed within a task only when both
nodes are small, so dense regions are split further than sparse ones.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.arrays import UnionFind, lengths_to_offsets
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import spread
from casemart.sources.scratch import materialize, materialize_as_table

NODE_CAPACITY = 65_536

_BITS = 64
_LEVELS_PER_JOIN = 4
_FRONTIER_BATCH_SIZE = 1 << 17


def hamming_links(
    values: DataFrame, max_distance: int, node_capacity: int = NODE_CAPACITY
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all matching ``value`` pairs.

    Two values match if their Hamming distance is at most ``max_distance``. Each task reduces its matches to a
    spanning forest and holds at most twice ``node_capacity`` values.
    """
    rotations = F.array(
        "value", F.expr("shiftleft(value, 32) | shiftrightunsigned(value, 32)")
    )
    keys = materialize_as_table(values.select("value").distinct())
    keys = keys.select(F.posexplode(rotations).alias("trie", "key"))
    pairs = values.sparkSession.sql(
        "SELECT * FROM VALUES (0, 0L, 0L), (1, 0L, 0L) AS roots(trie, a, b)"
    )
    edges = [pairs.select("a", "b").limit(0)]

    for depth in range(_LEVELS_PER_JOIN, _BITS + 1, _LEVELS_PER_JOIN):
        keys = keys.withColumn("node", F.shiftrightunsigned("key", _BITS - depth))
        pairs = materialize(
            _expand_node_pairs(
                pairs, keys, _distance_budget(depth, max_distance), node_capacity
            )
        )
        num_small, num_large = pairs.agg(
            F.count_if("small"), F.count_if(~F.col("small"))
        ).first()
        if num_small:
            edges.append(
                _find_leaf_edges(pairs.filter("small"), keys, depth, max_distance)
            )
        if not num_large:
            break
        pairs = pairs.filter("NOT small")
        if num_small:
            keys = materialize_as_table(_filter_keys_by_pairs(pairs, keys).drop("node"))
    return reduce(DataFrame.union, edges)


def _distance_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between the ``depth``-bit prefixes of two keys."""
    return max_distance // 2 if depth <= _BITS // 2 else max_distance


def _expand_node_pairs(
    pairs: DataFrame, keys: DataFrame, budget: int, node_capacity: int
) -> DataFrame:
    """Expand ``pairs`` to the non-empty child pairs within the distance budget, omitting symmetric duplicates."""
    node_sizes = keys.groupBy("trie", "node").count()
    for side in "ab":
        parent = F.shiftrightunsigned("node", _LEVELS_PER_JOIN)
        children = node_sizes.select("trie", parent, "node", "count").toDF(
            "trie", side, f"node_{side}", f"size_{side}"
        )
        pairs = pairs.join(children, ["trie", side])
    candidates = pairs.filter(
        f"bit_count(node_a ^ node_b) <= {budget} AND (a <> b OR node_a <= node_b)"
    )
    is_small = F.greatest("size_a", "size_b") <= node_capacity
    return candidates.select("trie", "node_a", "node_b", is_small).toDF(
        "trie", "a", "b", "small"
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "trie", "a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("node")
    )


def _filter_keys_by_pairs(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    nodes = broadcast_if_small(
        _explode_pair_nodes(pairs).select("trie", "node").distinct()
    )
    return keys.join(nodes, ["trie", "node"], "left_semi")


def _find_leaf_edges(
    pairs: DataFrame, keys: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Find the edges under pairs of small nodes by traversing each pair to its leaves within a task."""

    def build_spanning_forest(pair_table: pa.Table) -> pa.Table:
        nodes = [
            np.sort(key_list.values.to_numpy().view(np.uint64))
            for key_list in pair_table["keys"]
        ]
        pair_keys = np.concatenate(nodes)
        prefix_distance = (
            int(pair_keys[0] ^ pair_keys[-1]) >> (_BITS - depth)
        ).bit_count()
        root = (
            0,
            len(nodes[0]),
            len(pair_keys) - len(nodes[-1]),
            len(pair_keys),
            prefix_distance,
        )
        forest = UnionFind(len(pair_keys))
        for left, right in _traverse(pair_keys, root, depth, max_distance):
            forest.link(left, right)
        values = (
            pair_keys << 32 | pair_keys >> 32
            if pair_table["trie"][0].as_py()
            else pair_keys
        ).view(np.int64)
        is_non_root = values != values[forest.roots]
        return pa.table(
            {"a": values[is_non_root], "b": values[forest.roots][is_non_root]}
        )

    keys_by_node = (
        _filter_keys_by_pairs(pairs, keys)
        .groupBy("trie", "node")
        .agg(F.collect_list("key").alias("keys"))
    )
    pair_nodes = spread(
        _explode_pair_nodes(pairs).join(keys_by_node.hint("merge"), ["trie", "node"]),
        "trie",
        "a",
        "b",
    )
    return pair_nodes.groupBy("trie", "a", "b").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _traverse(
    keys: np.ndarray, root: tuple[int, ...], depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching keys under one node pair, in batches of bounded size.

    A node is a range of the sorted keys. A pair holds the bounds of two ranges, then their prefix Hamming distance.
    """
    prefix_sums_by_depth = {}
    stack = [(depth, np.array(root, np.int32)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        a_start, a_end, b_start, b_end, _ = pairs
        # When both nodes hold a single key, compute the distance directly instead of descending further.
        is_leaf_pair = (a_end - a_start == 1) & (b_end - b_start == 1)
        left = a_start[is_leaf_pair]
        right = b_start[is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue

        if depth not in prefix_sums_by_depth:
            prefix_sums_by_depth[depth] = lengths_to_offsets(
                (keys >> (_BITS - 1 - depth) & 1).astype(bool)
            ).astype(np.int32)
        prefix_sums = prefix_sums_by_depth[depth]
        a_start, a_end, b_start, b_end, distances = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        a_bounds = (a_start, a_end - (prefix_sums[a_end] - prefix_sums[a_start]), a_end)
        b_bounds = (b_start, b_end - (prefix_sums[b_end] - prefix_sums[b_start]), b_end)
        children = []
        for a_bit, b_bit in ((0, 0), (1, 1), (0, 1), (1, 0)):
            child = np.stack(
                [
                    *a_bounds[a_bit : a_bit + 2],
                    *b_bounds[b_bit : b_bit + 2],
                    distances + (a_bit ^ b_bit),
                ]
            )
            is_valid = (
                (child[0] < child[1]) & (child[2] < child[3]) & (child[0] <= child[2])
            )
            children.append(
                child.compress(
                    is_valid & (child[4] <= _distance_budget(depth + 1, max_distance)),
                    axis=1,
                )
            )
        frontier = np.hstack(children)
        stack += [
            (depth + 1, frontier[:, start : start + _FRONTIER_BATCH_SIZE])
            for start in range(0, frontier.shape[1], _FRONTIER_BATCH_SIZE)
        ]
