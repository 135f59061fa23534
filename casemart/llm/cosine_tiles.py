"""Blockwise cosine similarity between the vectors in one tile of a k-means cell.

Edges are kept as an adjacency matrix, so near-duplicates are counted and connected without materializing every pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from casemart.llm import arrays
from casemart.llm.kmeans import row_blocks, normalize_rows

TILE_LINKS_SCHEMA = "point binary, links long, root binary"

# Row indices, column indices, and a boolean matrix marking the similar pairs.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def link_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked ``point`` with its ``links`` count and connected component ``root`` within the tile."""
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    union_find = arrays.UnionFind(len(tile))
    for left, right, is_similar in _find_owned_pairs(tile, min_cosine):
        link_counts[left] += np.einsum("ij,j->i", is_similar, copy_counts[right])
        link_counts[right] += np.einsum("ij,i->j", is_similar, copy_counts[left])
        row, column = np.nonzero(
            is_similar & (union_find.roots[left, None] != union_find.roots[right])
        )
        union_find.link(left[row], right[column])
    result = pa.table(
        {
            "point": tile["point"],
            "links": link_counts,
            "root": tile["point"].take(union_find.roots),
        }
    )
    return result.filter(link_counts > 0)


def find_similar_blocks(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[Block]:
    """Yield blocks covering every pair of unit vectors whose dot product is at least ``min_cosine``.

    Cheap upper bounds first prune the rows of ``right`` that cannot match any row in a block. The remaining dot
    products are computed over all dimensions, in double precision.
    """
    reduced_left = _reduce_for_upper_bound(left)
    reduced_right = _reduce_for_upper_bound(right).T
    tolerance = 4 * len(reduced_right) * np.finfo(np.float32).eps
    for block in row_blocks(len(left), len(right) or 1):
        candidates = np.flatnonzero(
            (reduced_left[block] @ reduced_right).max(0) >= min_cosine - tolerance
        )
        yield np.arange(len(left))[block], candidates, left[block] @ right[
            candidates
        ].T >= min_cosine


def _reduce_for_upper_bound(vectors: np.ndarray) -> np.ndarray:
    """Reduce each vector to the first quarter of its components plus the norm of the rest.

    By Cauchy-Schwarz, the dot product of two reduced vectors is an upper bound on that of the originals.
    """
    head, tail = np.hsplit(vectors, [vectors.shape[1] // 4])
    return np.column_stack([head, np.linalg.norm(tail, axis=1)]).astype(np.float32)


def _find_owned_pairs(tile: pa.Table, min_cosine: float) -> Iterator[Block]:
    """Yield the similar pairs owned by this tile, so that no pair is reported twice.

    A pair is owned by the primary (``home``) cell of one of its points. If each point probes the other's primary
    cell, the lower cell id owns the pair.
    """
    cell, dims, low, high = (
        tile[name][0].as_py() for name in ("cell", "dims", "low", "high")
    )
    vectors = normalize_rows(tile["vector"].combine_chunks(), dims)
    home_cells = tile["home"].to_numpy()
    slice_ids = tile["slice"].to_numpy()
    probed_cells = tile["cells"].combine_chunks()
    point_indices = arrays.parent_indices(probed_cells.value_lengths().to_numpy())
    probe_keys = np.append(
        point_indices << 32 | probed_cells.flatten().to_numpy(), len(tile) << 32
    )

    for left_slice, right_slice in {(low, high), (high, low)}:
        members = np.flatnonzero((home_cells == cell) & (slice_ids == left_slice))
        candidates = np.flatnonzero(slice_ids == right_slice)
        for rows, columns, is_similar in find_similar_blocks(
            vectors[members], vectors[candidates], min_cosine
        ):
            left, right = members[rows], candidates[columns]
            is_similar &= (home_cells[right] != cell) | (left[:, None] < right)
            lower_columns = np.flatnonzero(home_cells[right] < cell)
            lower_cells, inverse = np.unique(
                home_cells[right[lower_columns]], return_inverse=True
            )
            reverse_keys = left[:, None] << 32 | lower_cells
            is_similar[:, lower_columns] &= (
                probe_keys[np.searchsorted(probe_keys, reverse_keys)] != reverse_keys
            )[:, inverse]
            yield left, right, is_similar
