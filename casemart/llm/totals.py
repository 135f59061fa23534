"""Distributed array sums and ordered running totals that avoid moving all rows to a single task."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.llm.arrays import lengths_to_offsets
from casemart.sources.scratch import materialize

_BLOCK_SIZE = 8192
_BLOCK_SCHEMA = "start long, values binary"


def sum_over_partitions(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a zero-initialised array by calling ``accumulate(total, batch)`` on every batch.

    Each task computes a partial sum. The partial sums are then shuffled and merged in blocks, so the driver
    receives a single array of ``shape`` regardless of the number of partitions.
    """

    def serialize_block(start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, _BLOCK_SIZE):
            if (values := total.ravel()[start : start + _BLOCK_SIZE]).any():
                yield serialize_block(start, values)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(), batch["values"], strict=True
            ):
                totals[start] += np.frombuffer(values.as_py())
        return (serialize_block(start, values) for start, values in totals.items())

    partial_sums = df.mapInArrow(sum_partition, _BLOCK_SCHEMA).repartition("start")
    result = np.zeros(math.prod(shape))
    for start, values in partial_sums.mapInArrow(sum_blocks, _BLOCK_SCHEMA).collect():
        result[start : start + _BLOCK_SIZE] = np.frombuffer(values)
    return result.reshape(shape)


def with_running_total(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with ``rank`` and ``offset`` columns added, and the total ``size`` of all rows.

    ``rank`` is the number of preceding rows when sorted by ``order_by``, and ``offset`` is the sum of their sizes.

    Rows are range-partitioned and materialized so that a retried task sees the same range. Each task starts its
    running totals from the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    partition_starts = {}
    total_rows = 0
    total_size = 0
    for partition_id, count, size in sorted(
        materialized.groupBy("_range").agg(F.count("*"), F.sum("size")).collect()
    ):
        partition_starts[partition_id] = (total_rows, total_size)
        total_rows = total_rows + count
        total_size = total_size + size

    def add_rank_and_offset(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_start = None
        for batch in batches:
            rank, offset = next_start or partition_starts[batch["_range"][0].as_py()]
            offsets = offset + lengths_to_offsets(batch["size"].to_numpy())
            ranked = batch.drop_columns("_range").append_column(
                "rank", pa.array(rank + np.arange(len(batch)))
            )
            yield ranked.append_column("offset", pa.array(offsets[:-1]))
            next_start = (rank + len(batch), offsets[-1])

    schema = StructType(list(df.schema)).add("rank", "long").add("offset", "long")
    return materialized.mapInArrow(add_rank_and_offset, schema), total_size
