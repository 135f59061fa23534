"""Test connected components against a reference breadth-first search (BFS)."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from casemart.operators.bounded import create_local_df
from casemart.operators.components import connected_components
from casemart.schemas import TEXT, schema
from casemart.session import session_settings
from tests.support import assert_same_rows

EDGES_SCHEMA = schema(a=TEXT, b=TEXT)


def search(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited = set(neighbours)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component.extend(neighbours[node] & unvisited)
            unvisited -= neighbours[node]
        yield from ((node, min(component), len(component)) for node in component)


def make_edge_case_graph():
    rng = random.Random(3)
    chain = list(pairwise(f"chain{n:03d}" for n in range(150)))
    star = [("hub", f"leaf{n}") for n in range(100)]
    sparse = [(f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(120)]
    edges = chain + star + sparse + sparse[:10] + [("alone", "alone"), ("", "é")]
    return rng.sample(edges, len(edges))


@pytest.mark.parametrize(
    "edges", [make_edge_case_graph(), []], ids=["awkward", "empty"]
)
def test_components_match_bfs(spark, edges):
    assert_same_rows(
        connected_components(create_local_df(spark, edges, EDGES_SCHEMA)), search(edges)
    )


def test_components_match_bfs_when_edges_are_split_across_tasks(spark):
    edges = make_edge_case_graph()
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with session_settings(spark, small_batch_conf):
        assert_same_rows(
            connected_components(
                create_local_df(spark, edges, EDGES_SCHEMA), edges_in_memory=20
            ),
            search(edges),
        )
