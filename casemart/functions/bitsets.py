"""Bitsets of the integers 0 to 62, stored in a bigint. Unlike arrays, they can be aggregated without a sort."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_BITS = 63


def singleton(bit_index: Column) -> Column:
    """Return a bitset with only the given bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def has(bitset: Column, bit_index: Column) -> Column:
    """Check whether the given bit is set."""
    return F.getbit(bitset, bit_index) == 1


def lowest_set_bit(bitset: Column) -> Column:
    """Return the index of the lowest set bit, or null if the bitset is empty."""
    return F.when(bitset != 0, F.bit_count(bitset.bitwiseAND(-bitset) - 1))


def mask_above_lowest_bit(bitset: Column) -> Column:
    """Return a mask of all bits above the lowest set bit, or 0 if the bitset is empty."""
    return bitset.bitwiseXOR(-bitset)


def collect_known_values(column: str, known_values: Collection[str]) -> Column:
    """Aggregate a column like a sorted ``collect_set``. A non-null value outside ``known_values`` fails the job."""
    values = sorted(known_values)
    if len(values) > _MAX_BITS:
        raise ValueError(f"a set holds at most {_MAX_BITS} values")
    value_mask = F.when(F.isnull(column), 0)
    for bit_index, value in enumerate(values):
        value_mask = value_mask.when(
            F.col(column) == value, singleton(F.lit(bit_index))
        )
    bitset = F.bit_or(
        value_mask.otherwise(
            F.raise_error(F.concat(F.lit(f"unknown {column}: "), column))
        )
    )
    return F.filter(F.lit(values), lambda _, bit_index: has(bitset, bit_index))
