"""Spherical k-means (Dhillon and Modha, 2001) and cell assignment for near-neighbour search."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import arrays
from casemart.llm.totals import sum_over_partitions
from casemart.sources.scratch import materialize_as_table

SAMPLE_PER_CELL = 64
MAX_CENTROID_BYTES = 32 << 20

_ITERATIONS = 4
_PRODUCTS_PER_BLOCK = 1 << 21
_ROUNDING_TOLERANCE = 1e-7


def fit_centroids(
    points: DataFrame, n_points: int, dims: int, n_cells: int, max_cosine: float
) -> np.ndarray:
    """Fit up to ``n_cells`` unit centroids, capped at ``MAX_CENTROID_BYTES``, to ``n_points`` non-zero ``vector``s.

    Training uses a hash sample of about ``SAMPLE_PER_CELL`` vectors per cell. Centroids with a cosine similarity of
    at least ``max_cosine`` are deduplicated, since a boundary through a dense cluster would not separate its points.
    """
    n_cells = max(1, min(n_cells, MAX_CENTROID_BYTES // (8 * dims)))
    vector_hash = F.xxhash64("vector")
    sample = materialize_as_table(
        points.select("vector").filter(
            F.pmod(vector_hash, F.lit(n_points)) < n_cells * SAMPLE_PER_CELL
        )
    )
    centroids = normalize_rows(
        sample.orderBy(vector_hash).limit(n_cells).toArrow()["vector"].combine_chunks(),
        dims,
    )
    for _ in range(_ITERATIONS):
        centroids = _deduplicate_centroids(
            _update_centroids(sample, centroids), max_cosine
        )
    return centroids


def find_nearby_cells(
    vectors: np.ndarray, centroids: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell and a mask of that cell and those whose boundary with it is within ``reach``."""
    cosines = vectors @ centroids.T
    home = cosines.argmax(1)
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids[home] @ centroids.T, 0))
    return (
        home,
        cosines.max(1, keepdims=True) - cosines
        <= reach * centroid_distances + _ROUNDING_TOLERANCE,
    )


def normalize_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors into float64 rows, then truncate or zero-pad them to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    row = arrays.parent_indices(lengths)
    column = arrays.concat_ranges(0, lengths)
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), starts)[row]
    values /= np.sqrt(np.add.reduceat(values * values, starts))[row]
    matrix = np.zeros((len(vectors), width))
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split ``n_rows`` into slices whose dot products with ``n_columns`` vectors fit in a few megabytes."""
    step = max(1, _PRODUCTS_PER_BLOCK // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the normalized sum of its vectors. Empty clusters keep their centroid."""

    def accumulate_sums(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for block in row_blocks(len(batch), max(centroids.shape)):
            vectors = normalize_rows(batch["vector"][block], centroids.shape[1])
            np.add.at(sums, (vectors @ centroids.T).argmax(1), vectors)

    sums = sum_over_partitions(sample, centroids.shape, accumulate_sums)
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.copy(), where=norms > 0)


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    duplicate_masks = [
        np.tril(centroids[block] @ centroids.T >= max_cosine, block.start - 1).any(1)
        for block in row_blocks(len(centroids), len(centroids))
    ]
    return centroids[~np.concatenate(duplicate_masks)]
