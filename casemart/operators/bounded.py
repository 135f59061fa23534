"""Size-checked helpers for small tables, such as settings, load lists and lookups."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.sources.scratch import materialize

MAX_CONTROL_ROWS = 200_000
MAX_BROADCAST_BYTES = 48 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def exclude_rows(
    rows: DataFrame, excluded: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Anti-join ``rows`` against the literal ``excluded`` rows on the columns of ``schema``."""
    excluded = list(excluded)
    return (
        rows.join(
            create_local_df(rows.sparkSession, excluded, schema),
            schema.names,
            "left_anti",
        )
        if excluded
        else rows
    )


def collect_small(
    rows: DataFrame, description: str, max_rows: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect a control table to the driver. Raises ``ValueError`` above ``max_rows`` instead of truncating."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return collected


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Eagerly materialize ``rows`` and hint a broadcast join if it fits in ``max_bytes``, else a sort-merge join.

    Spark's size estimate for a derived table can be far off, and by the time adaptive query execution has the
    actual size, the other side of the join has already been shuffled.
    """
    materialized = materialize(rows)
    (size_bytes,) = materialized.selectExpr(
        f"sum(octet_length(string(struct(*))) + {8 * len(rows.columns)}L)"
    ).collect()[0]
    return materialized.hint("broadcast" if (size_bytes or 0) <= max_bytes else "merge")
