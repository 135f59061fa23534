"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.similarity import deletion_variants, shifted_segments
from casemart.operators.skew import salted_join, with_block_size
from casemart.sources.scratch import materialize

# Performance tuning only: these thresholds select between exact bucketing strategies and never affect results.
_CROWDED = 64
_MAX_VARIANTS = 1_000
_MAX_SELECTIVE_DISTANCE = 6


def edit_distance_pairs(
    texts: DataFrame, block: Sequence[str], max_distance: int, crowded: int = _CROWDED
) -> DataFrame:
    """Return all pairs of different strings in the same ``block`` with an edit ``distance`` up to ``max_distance``.

    ``texts`` must have one row per block and ``text``. Block columns are compared with null-safe equality. Each
    pair is returned in both directions. The block columns appear once, and the second row's other columns are
    prefixed with ``matched_``, as in ``matched_text``.

    A block of at most ``crowded`` strings forms one bucket. Larger blocks are bucketed by deletion variants
    (Bocek et al., 2007), or by segments for strings too long for those. Buckets that are still large are
    distributed across tasks by a salted join.
    """
    signatures = F.when(
        F.col("block_size") > crowded, _signatures(F.col("text"), max_distance)
    ).otherwise(F.lit([0]))
    exploded = with_block_size(texts, block).withColumn(
        "signature", F.explode(signatures)
    )
    bucketed = materialize(
        exploded.select(*texts.columns, F.xxhash64(*block, "signature").alias("bucket"))
    )
    matched = bucketed.withColumnsRenamed(
        {name: f"matched_{name}" for name in texts.columns}
    )
    return (
        salted_join(bucketed, matched, ["bucket"])
        .filter(
            " AND ".join(
                [
                    "text <> matched_text",
                    *[f"{name} <=> matched_{name}" for name in block],
                ]
            )
        )
        .withColumn("distance", F.levenshtein("text", "matched_text", max_distance))
        .filter("distance >= 0")
        .drop("bucket", *[f"matched_{name}" for name in block])
        .distinct()
    )


def _signatures(text: Column, max_distance: int) -> Column:
    """Return hash signatures such that any two strings within ``max_distance`` share at least one.

    A distance as long as a whole name prunes no candidates, so large distances get a constant signature.
    """
    if max_distance > _MAX_SELECTIVE_DISTANCE:
        return F.lit([0])

    def hash_if(condition: Column, tokens: Column) -> Column:
        return F.when(
            condition, F.transform(tokens, lambda token: F.xxhash64(token))
        ).otherwise(F.array())

    max_length = max(
        n for n in range(256) if _variant_count(n, max_distance) <= _MAX_VARIANTS
    )
    return F.concat(
        hash_if(F.length(text) <= max_length, deletion_variants(text, max_distance)),
        hash_if(
            F.length(text) > max_length - max_distance,
            shifted_segments(text, max_distance),
        ),
    )


def _variant_count(length: int, max_deletions: int) -> int:
    return sum(
        math.comb(length, deletions)
        for deletions in range(min(length, max_deletions) + 1)
    )
