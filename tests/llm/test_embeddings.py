import math

import numpy as np
import pytest

from casemart.llm.cosine_tiles import find_similar_blocks
from casemart.llm.embeddings import near_duplicate_vectors, assign_tiles
from casemart.llm.kmeans import find_nearby_cells
from tests.llm.support import reference_connected_components, table
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(("dims", "slice_values"), [(3, 10**6), (3, 60), (32, 1500)])
def test_counts_each_similar_pair_exactly_once(spark, dims, slice_values):
    rng = np.random.default_rng(dims)
    centroids = l2_normalize(rng.normal(size=(90, dims)))[
        np.append(rng.integers(90, size=400), [0] * 200)
    ]
    vectors = (
        centroids + rng.normal(size=centroids.shape) * 0.15 / math.sqrt(dims)
    ).astype(np.float32)
    vectors[:30] = vectors[599]
    labels = rng.integers(2, size=600)

    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(600), lambda a, b: adjacency[a, b]
    )
    vectors_df = table(
        spark, SCHEMA, zip(range(600), vectors.tolist(), labels.tolist(), strict=True)
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]
    assert_same_rows(
        near_duplicate_vectors(vectors_df, slice_values=slice_values), expected
    )


def test_narrow_margin_keeps_high_recall(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack(
        [originals, originals + 0.19 * l2_normalize(rng.normal(size=originals.shape))]
    )
    vectors_df = table(
        spark,
        SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    (total_links,) = (
        near_duplicate_vectors(vectors_df, margin=0.25).groupBy().sum("n_links").first()
    )
    assert (
        0.99
        < total_links
        / (
            (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98).sum()
            - len(vectors)
        )
        <= 1
    )


@pytest.mark.parametrize("dims", [2, 8, 64, 768])
def test_similarity_bounds_do_not_prune_pairs_at_threshold(dims):
    rng = np.random.default_rng(dims)
    angles = rng.uniform(0, 2 * math.pi, 300)
    rotated_angles = angles + np.arccos(0.98 + rng.choice([-1e-12, 1e-12], 300))
    left, right = (
        np.pad(np.column_stack([np.cos(a), np.sin(a)]), [(0, 0), (0, dims - 2)])
        for a in (angles, rotated_angles)
    )
    for left_vector, right_vector in zip(left[:, None], right[:, None], strict=True):
        ((_, _, is_similar),) = find_similar_blocks(left_vector, right_vector, 0.98)
        assert is_similar.sum() == (left_vector @ right_vector.T >= 0.98).sum()


def test_vectors_probe_small_fraction_of_cells():
    rng = np.random.default_rng(0)
    _, is_nearby = find_nearby_cells(
        l2_normalize(rng.normal(size=(500, 64))),
        l2_normalize(rng.normal(size=(200, 64))),
        reach=0.1,
    )
    assert 1 <= is_nearby.sum(1).min() and is_nearby.mean() < 0.1


def test_splits_skewed_cell_without_replicating_probe_vectors(spark):
    columns = (
        "id AS point",
        "0 AS label",
        "1 AS dims",
        "0 AS cell",
        "int(id >= 100) AS home",
    )
    tiles_df = assign_tiles(spark.range(3000).selectExpr(*columns), slice_values=100)
    assert_same_rows(tiles_df.groupBy("home").count(), [(0, 100 * 30), (1, 2900)])
    assert tiles_df.groupBy("low", "high").count().filter("count > 250").isEmpty()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, -0.0], 1),
        (None, [1e-40, 0.0], 1),
    ]
    result_df = near_duplicate_vectors(
        table(spark, SCHEMA, rows).selectExpr("*", "1 AS vector", "2 AS n_links")
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22, 23]]
    assert_same_rows(
        result_df,
        expected + [(vec_id, 3, 30, vec_id == 30) for vec_id in (30, 30, 31, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(table(spark, SCHEMA, [])).collect() == []
