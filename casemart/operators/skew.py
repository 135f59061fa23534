"""Skew-resistant joins and row expansion that distribute the work for hot keys across the cluster."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.bounded import broadcast_if_small

_SAMPLED_PER_SLICE = 32
_LEFT_SLICE_FACTOR = 100
_COPIES_PER_TASK = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has one or a few rows per key, using null-safe equality.

    Use this to join an aggregate back to its source rows. Adaptive query execution (AQE) splits a hot key only
    if both sides come directly from a shuffle, but a plain join would reuse the aggregate's partitioning.
    Null-safe keys hash differently, which reshuffles the aggregate and lets the skew join optimization apply.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        operator.and_,
        (F.expr(f"`{key}` <=> `{alias}`") for key, alias in aliases.items()),
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_block_size(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Add each block's row count as ``block_size`` and drop single-row blocks.

    Uses a join because a window would count each block in a single task. If ``block_cols`` is empty, all rows
    form one block and none are dropped.
    """
    if not block_cols:
        return df.withColumn("block_size", df.agg(F.count("*")).scalar())
    sizes = df.groupBy(*block_cols).agg(F.count("*").alias("block_size"))
    return lookup_join(df, sizes.filter("block_size > 1"), block_cols)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_rows: int = 500
) -> DataFrame:
    """Inner join with salting, for keys that may have many rows on both sides.

    The skew is in the join's output rather than its input, so AQE does not detect it. Each hot key is salted on
    a two-dimensional grid: distinct ``right`` rows are hashed into buckets of about ``slice_rows`` on one axis,
    ``left`` rows into larger buckets on the other, and each cell is joined independently. Other keys get one cell.
    Bucket counts are estimated from a sample, but the result always equals that of a plain join.
    """
    keys, fraction = list(keys), min(1.0, _SAMPLED_PER_SLICE / slice_rows)

    def estimate_salt_counts(df: DataFrame, bucket_size: int, axis: str) -> DataFrame:
        sampled = df.select(*keys).sample(fraction, seed=0)
        return (
            sampled.groupBy(*keys)
            .agg(F.ceil(F.count("*") / (fraction * bucket_size)).alias(axis))
            .filter(f"{axis} > 1")
        )

    right_counts = estimate_salt_counts(right, slice_rows, "_across")
    if right_counts.isEmpty():
        return left.join(right.hint("merge"), keys)
    salt_counts = broadcast_if_small(
        estimate_salt_counts(left, slice_rows * _LEFT_SLICE_FACTOR, "_down").join(
            right_counts, keys, "full"
        )
    )

    def add_salt(df: DataFrame, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return (
            df.join(salt_counts, keys, "left")
            .fillna(1, [hashed_axis, replicated_axis])
            .withColumn(
                hashed_axis, F.pmod(F.xxhash64(*df.columns), F.col(hashed_axis))
            )
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicated_axis) - 1)),
            )
        )

    salted_keys = [*keys, "_down", "_across"]
    joined = spread(add_salt(left, "_down", "_across"), *salted_keys).join(
        add_salt(right, "_across", "_down").hint("merge"), salted_keys
    )
    return joined.drop("_down", "_across")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    This is the inverse of grouping and counting identical rows. Very large counts are split across multiple tasks.
    """
    count = F.col(count_col)
    small_counts = df.filter(count.between(1, _COPIES_PER_TASK))
    chunks = df.filter(count > _COPIES_PER_TASK).withColumn(
        "_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_TASK)))
    )
    chunk_counts = spread(chunks, *chunks.columns).withColumn(
        count_col, F.least(count - F.col("_done"), F.lit(_COPIES_PER_TASK))
    )
    expanded = small_counts.unionByName(chunk_counts.drop("_done")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), count))
    )
    return expanded.drop("_copy", count_col)


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions, before a step that is expensive for its input size.

    An explicit partition count prevents AQE from coalescing the partitions based on their size in bytes.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns
    )
