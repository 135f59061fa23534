"""Near-duplicate detection for embeddings, using spherical k-means cells and blocked cosine similarity per cell.

If two similar vectors fall in different cells, at least one is within half their distance of the cell boundary.
Each vector is therefore replicated to every cell whose boundary is that close, so no matching pair is missed. The
centroids affect only performance.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.llm import arrays
from casemart.llm.cosine_tiles import TILE_LINKS_SCHEMA, link_tile
from casemart.llm.groups import with_component
from casemart.llm.kmeans import (
    find_nearby_cells,
    fit_centroids,
    row_blocks,
    normalize_rows,
)
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import lookup_join, spread
from casemart.sources.scratch import materialize_as_table

SLICE_VALUES = 1 << 19

_CELL_KEY = ["label", "dims", "cell"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    margin: float = 1.0,
    slice_values: int = SLICE_VALUES,
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (true for its group's lowest id).

    Two rows are linked if they share a non-null ``label`` and their ``embedding``s have the same dimension and a
    cosine similarity of at least ``min_cosine``. Embeddings that are null, empty or all zero, or that contain a
    null or non-finite value, are never linked. Exact duplicates are linked as usual but compared only once.

    A ``margin`` of 1 finds every link. In high dimensions, the difference between two similar vectors is rarely
    perpendicular to a boundary, so a smaller margin avoids most replication and shuffle at a small cost in recall.

    Cells with more than ``slice_values`` vector elements are split into slices, and a task compares at most two.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").alias("vector")
    )
    vectors = vectors.withColumn("point", F.when(_is_comparable(), _point_key()))
    distinct = (
        vectors.dropna(subset="point")
        .groupBy("point", "label", "vector")
        .agg(F.count("*").alias("copies"))
    )
    points = materialize_as_table(distinct.withColumn("dims", F.size("vector")))

    assignments = _assign_cells(
        points,
        _fit_cell_centroids(points, min_cosine),
        reach=margin * math.sqrt(2 - 2 * min_cosine) / 2,
    )
    tiles = spread(assign_tiles(assignments, slice_values), *_TILE_KEY).groupBy(
        *_TILE_KEY
    )
    tile_links = materialize_as_table(
        tiles.applyInArrow(lambda tile: link_tile(tile, min_cosine), TILE_LINKS_SCHEMA)
    )

    duplicate_links = points.filter("copies > 1").selectExpr(
        "point", "copies - 1 AS links"
    )
    link_counts = (
        tile_links.select("point", "links")
        .union(duplicate_links)
        .groupBy("point")
        .agg(F.sum("links").alias("n_links"))
    )
    members = lookup_join(
        vectors.select("vec_id", "point"),
        broadcast_if_small(link_counts),
        ["point"],
        "left",
    )
    edges = tile_links.filter("point <> root").selectExpr("point AS a", "root AS b")
    grouped = with_component(
        materialize_as_table(members.fillna(0, "n_links")), edges, "point", "vec_id"
    )
    return grouped.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def _is_comparable() -> Column:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _point_key() -> Column:
    """Hash the label and vector into a 128-bit surrogate key, which is shuffled in their place."""
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", "vector")), 16, "0")
        for salt in range(2)
    ]
    return F.unhex(F.concat(*hashes))


def _fit_cell_centroids(points: DataFrame, min_cosine: float) -> np.ndarray:
    """Fit about sqrt(largest label size) / 2 centroids, which balances assignment cost against comparison cost."""
    sizes = (
        points.groupBy("dims", "label")
        .count()
        .groupBy("dims")
        .agg(F.sum("count"), F.max("count").alias("largest"))
    )
    top_row = sizes.orderBy(F.desc("largest"), "dims").first()
    if top_row is None:
        return np.ones((1, 1))
    dims, count, max_label_size = top_row
    return fit_centroids(
        points.filter(F.col("dims") == dims),
        count,
        dims,
        math.isqrt(max_label_size) // 2 + 1,
        min_cosine,
    )


def _assign_cells(points: DataFrame, centroids: np.ndarray, reach: float) -> DataFrame:
    """Return one row per point and ``cell``, with its ``home`` cell. Only the home row lists all its ``cells``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(len(batch), max(centroids.shape)):
                home, is_nearby = find_nearby_cells(
                    normalize_rows(batch["vector"][block], centroids.shape[1]),
                    centroids,
                    reach,
                )
                cells = arrays.to_list_array(
                    arrays.lengths_to_offsets(is_nearby.sum(1)),
                    is_nearby.nonzero()[1].astype(np.int32),
                )
                yield batch[block].append_column(
                    "home", pa.array(home, pa.int32())
                ).append_column("cells", cells)

    schema = StructType(
        [*points.schema, *StructType.fromDDL("home int, cells array<int>")]
    )
    assignments = materialize_as_table(
        points.mapInArrow(assign_batches, schema)
    ).withColumn("cell", F.explode("cells"))
    return assignments.withColumn("cells", F.expr("IF(home = cell, cells, array())"))


def assign_tiles(assignments: DataFrame, slice_values: int) -> DataFrame:
    """Assign each point a ``slice`` of its cell and emit one row per tile (``low``, ``high``) containing that slice.

    In a large cell, home points (``resident``) and replicas from other cells (``visiting``) are sliced separately.
    Replicas can far outnumber home points, but are never compared with each other, so need only one copy per home slice.
    """

    def count_slices(condition: str) -> Column:
        return F.ceil(F.sum(F.expr(f"IF({condition}, dims, 0)")) / slice_values)

    cell_sizes = assignments.groupBy(*_CELL_KEY).agg(
        F.greatest(count_slices("home = cell"), F.lit(1)).alias("resident"),
        count_slices("home <> cell").alias("visiting"),
        (F.sum("dims") > slice_values).alias("large"),
    )
    large_cells = broadcast_if_small(cell_sizes.filter("large").drop("large"))
    sliced = lookup_join(assignments, large_cells, _CELL_KEY, "left").fillna(
        {"resident": 1, "visiting": 0}
    )
    point_hash = F.xxhash64("point")
    in_home_slice = F.expr("home = cell OR visiting = 0")
    slice_id = F.when(in_home_slice, F.pmod(point_hash, "resident")).otherwise(
        F.col("resident") + F.pmod(point_hash, "visiting")
    )
    other_slices = F.expr(
        "explode(sequence(0, IF(slice < resident, resident + visiting, resident) - 1))"
    )
    paired = sliced.withColumn("slice", slice_id).withColumn("other", other_slices)
    low = F.least("slice", "other").alias("low")
    high = F.greatest("slice", "other").alias("high")
    return paired.select(*assignments.columns, "slice", low, high)
