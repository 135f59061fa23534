"""Partition ordered rows into contiguous shards, minimising the largest shard without splitting a group.

A capacity is feasible if greedily filling each shard up to it covers all groups. Binary search finds the minimum
feasible capacity. The groups' running totals are stored in a table. A greedy pass needs only the group at each
shard boundary, so only the pages around those boundaries are collected to the driver.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.corpus import select_texts
from casemart.llm.totals import with_running_total
from casemart.sources.scratch import materialize_as_table

ROW_OVERHEAD_BYTES = 16

_GROUPS_PER_PAGE = 256
_MAX_CACHED_GROUPS = 1 << 20
_MAX_PUSHDOWN_RANGES = 64


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. Identical texts share a shard.

    Texts are ordered by SHA-256, so sharding also shuffles the corpus deterministically. A row's size is its
    text's UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``. Null text is treated as empty.
    """
    text_bytes = F.col("text").cast("binary")
    metadata = select_texts(docs).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )
    # Range partitioning scans its input twice (first to sample), so materialize the metadata to avoid rereading texts.
    materialized = materialize_as_table(metadata)
    return assign_shards(
        materialized, num_shards, F.col("digest"), F.col("size"), F.col("doc_id")
    ).drop("digest")


def assign_shards(
    df: DataFrame, num_shards: int, group_key: Column, size: Column, sort_key: Column
) -> DataFrame:
    """Add or replace ``shard`` (less than ``num_shards``) and ``slot`` (consecutive from 0 within each shard).

    Shards are ranges of ``group_key``. Slots are ordered by ``group_key``, then ``sort_key``, with nulls first and
    ties in consecutive slots. Subject to the minimum capacity, each boundary targets an even split of the remaining
    size. A shard is empty only if there are fewer groups than shards. A null ``size`` or one below 1 is treated as 1.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(
        F.struct("*"), group_key, sort_key, F.greatest(size.cast("long"), F.lit(1))
    )
    ranked, total_size = with_running_total(
        keyed.toDF("row", "group", "order", "size"), ["group", "order"]
    )
    start_ranks = np.array(
        _find_shard_start_ranks(_PagedGroupIndex(ranked, total_size), num_shards)
        if total_size
        else [0]
    )

    def find_shard_and_slot(ranks: pa.Array) -> pa.Array:
        shard = np.searchsorted(start_ranks, ranks, "right") - 1
        slot = ranks.to_numpy() - start_ranks[shard]
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    assigned = ranked.withColumn(
        "place", F.arrow_udf(find_shard_and_slot, "shard int, slot long")("rank")
    )
    row = (
        F.col("row")
        .withField("shard", F.col("place.shard"))
        .withField("slot", F.col("place.slot"))
    )
    return assigned.select(row.alias("row")).select("row.*")


class _PagedGroupIndex:
    """Looks up the group containing an offset in the cumulative size, fetching pages of groups on demand."""

    def __init__(self, ranked: DataFrame, total_size: int):
        extents = ranked.groupBy("group").agg(
            F.min("offset"), F.max(F.col("offset") + F.col("size")), F.min("rank")
        )
        bounds = extents.drop("group").toDF("start", "end", "rank")
        self.total = total_size
        self._table = materialize_as_table(bounds.sortWithinPartitions("start"))
        self.count, self.largest = self._table.agg(
            F.count("*"), F.max(F.col("end") - F.col("start"))
        ).first()
        (median_size,) = self._table.agg(
            F.percentile_approx(F.col("end") - F.col("start"), 0.5)
        ).first()
        self._page_size = median_size * _GROUPS_PER_PAGE
        self._pages: dict[int, list[tuple[int, int, int]]] = {}
        self._missing: set[int] = set()

    def at(self, offset: int) -> tuple[int, int, int]:
        """Return the start, end and first rank of the group at ``offset``.

        On a cache miss, record the page for ``settle`` to fetch and return an estimate.
        """
        page = offset // self._page_size
        if page not in self._pages:
            self._missing.add(page)
            return offset, offset + 1, 0
        groups = self._pages[page]
        return groups[bisect_right(groups, offset, key=lambda group: group[0]) - 1]

    def floor(self, offset: int) -> int:
        """Return the last group boundary at or before ``offset``."""
        return self.total if offset >= self.total else self.at(max(offset, 0))[0]

    def ceiling(self, offset: int) -> int:
        """Return the first group boundary at or after ``offset``."""
        return 0 if offset <= 0 else self.at(min(offset, self.total) - 1)[1]

    def settle[T](self, compute: Callable[[], T]) -> T:
        """Rerun ``compute`` until it has no cache misses, then return its result.

        Continuing with estimates after a miss lets a single scan fetch the pages for many boundaries.
        """
        if sum(map(len, self._pages.values())) > _MAX_CACHED_GROUPS:
            self._pages.clear()
        while True:
            result = compute()
            if not self._missing:
                return result
            self._fetch(sorted(self._missing))
            self._missing.clear()

    def _fetch(self, page_numbers: list[int]) -> None:
        """Load pages into the cache. The Parquet files are sorted, so range predicate pushdown skips most data."""
        size = self._page_size
        pages_sql = ",".join(f"{number}L" for number in page_numbers)
        chunks = np.array_split(
            page_numbers, min(len(page_numbers), _MAX_PUSHDOWN_RANGES)
        )
        range_filter = " OR ".join(
            f"end > {chunk[0] * size} AND start < {(chunk[-1] + 1) * size}"
            for chunk in chunks
        )
        first_page = f"start DIV {size}"
        last_page = f"(end - 1) DIV {size}"
        candidates = self._table.filter(range_filter).filter(
            f"{first_page} < {last_page} OR {first_page} IN ({pages_sql})"
        )
        overlapping_pages = F.expr(
            f"explode(filter(array({pages_sql}), page -> page BETWEEN {first_page} AND {last_page}))"
        )
        for page, *group in sorted(
            candidates.select(overlapping_pages, "start", "end", "rank").collect()
        ):
            self._pages.setdefault(page, []).append(tuple(group))


def _find_shard_start_ranks(groups: _PagedGroupIndex, num_shards: int) -> list[int]:
    """Return the rank of the first row of each non-empty shard."""
    num_shards = min(num_shards, groups.count)
    avg_size = -(-groups.total // num_shards)
    capacities = range(max(avg_size, groups.largest), avg_size + groups.largest + 1)
    min_index = bisect_left(
        capacities,
        True,
        key=lambda capacity: groups.settle(
            lambda: _fits_in_shards(groups, num_shards, capacity)
        ),
    )
    return groups.settle(
        lambda: [
            groups.at(start)[2]
            for start in _find_balanced_starts(
                groups, num_shards, capacities[min_index]
            )
        ]
    )


def _fits_in_shards(groups: _PagedGroupIndex, num_shards: int, capacity: int) -> bool:
    offset = 0
    for _ in range(num_shards):
        offset = groups.floor(offset + capacity)
    return offset == groups.total


def _find_balanced_starts(
    groups: _PagedGroupIndex, num_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard.

    Greedy packing would leave all spare capacity in the last shards. Instead, each boundary is the one closest to
    an even split that still lets the remaining shards hold the remaining data, with at least one group each.
    """
    bounds = []
    earliest = groups.total
    latest = groups.total
    for _ in range(num_shards - 1):
        earliest = groups.ceiling(earliest - capacity)
        latest = groups.floor(latest - 1)
        bounds.append((earliest, latest))

    starts = [0]
    while bounds:
        start = starts[-1]
        target = start + (groups.total - start) // (len(bounds) + 1)
        nearest = min(
            groups.floor(target),
            groups.ceiling(target),
            key=lambda boundary: abs(boundary - target),
        )
        earliest, latest = bounds.pop()
        starts.append(
            min(
                max(nearest, earliest, groups.ceiling(start + 1)),
                latest,
                groups.floor(start + capacity),
            )
        )
    return starts
