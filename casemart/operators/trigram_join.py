"""Trigram similarity self-join that avoids all-pairs comparison within large blocks.

Each text is assigned signatures such that any two similar texts share at least one. An equi-join on the
signatures generates candidate pairs, which are then verified against the full texts.

Signatures are based on prefix filtering: with trigrams sorted rarest first, similar texts must share one trigram
in their prefixes, and two in slightly longer prefixes (Bayardo et al., WWW 2007; Wang et al., SIGMOD 2012).
Signatures are single trigrams, except that short texts in blocks above the ``crowded`` size use trigram pairs,
which give much smaller buckets. Buckets that are still large are salted to spread them across many tasks.

The signature join shuffles a dozen or more rows per text. Small blocks need no splitting, so their texts are
instead shuffled once by block and compared pairwise.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.literals import typed_literal
from casemart.functions.similarity import trigrams
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import lookup_join, salted_join, spread, with_block_size
from casemart.sources.scratch import materialize

# These sizes only tune the join strategy and never affect results. Above _SMALL, comparing all pairs in a
# block starts to cost more CPU than the signature join.
_SMALL = 1_500
_CROWDED = 2_000
_SHORT = 64
_COUNTERS = 1 << 16


def trigram_similar_pairs(
    texts: DataFrame,
    block: Sequence[str],
    threshold: float,
    small: int = _SMALL,
    crowded: int = _CROWDED,
) -> DataFrame:
    """Return all pairs of distinct texts in the same ``block`` with trigram similarity of at least ``threshold``.

    ``texts`` contains the blocking columns, if any, and ``text``. The result contains the blocking columns,
    ``text`` and ``matched_text`` (with ``text < matched_text``), and ``similarity``, the Jaccard index of their
    trigram sets.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    distinct_texts = texts.filter("text <> ''").select(*block, "text").distinct()
    if not block:
        return _join_by_signature(distinct_texts, block, threshold, crowded)
    distinct_texts = materialize(distinct_texts)
    large_blocks = broadcast_if_small(
        distinct_texts.groupBy(*block)
        .count()
        .filter(F.col("count") > min(small, crowded))
    )
    small_df, large_df = (
        lookup_join(distinct_texts, large_blocks, block, how)
        for how in ("left_anti", "left_semi")
    )
    return _join_by_block(small_df, block, threshold).union(
        _join_by_signature(large_df, block, threshold, crowded)
    )


def _join_by_block(
    texts: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Find similar pairs in small blocks. Both sides of the join reuse one shuffle with one row per text."""
    # Wrapping the blocking columns in a struct makes the join key null-safe.
    summaries = texts.withColumn("hashes", _trigram_hashes()).select(
        F.struct(*block).alias("block"),
        "text",
        _hashes_if_long().alias("hashes"),
        *_hash_summary_columns(),
    )
    left = spread(summaries, "block")
    right = left.withColumnsRenamed(
        {name: f"matched_{name}" for name in left.columns if name != "block"}
    )
    overlap_filter = _overlap_bound_predicate(
        Fraction(threshold).limit_denominator(), "size"
    )
    pairs = left.join(right.hint("merge"), "block").filter(
        f"{overlap_filter} AND text < matched_text"
    )
    return _verify_candidate_pairs(
        pairs.select("block.*", "text", "hashes", "matched_text", "matched_hashes"),
        block,
        threshold,
    )


def _join_by_signature(
    texts: DataFrame, block: Sequence[str], threshold: float, crowded: int
) -> DataFrame:
    """Find similar pairs in blocks of any size by generating candidate id pairs and joining the texts back."""
    items = materialize(
        spread(with_block_size(texts, block), "text").withColumns(
            {"id": F.monotonically_increasing_id(), "hashes": _trigram_hashes()}
        )
    )
    candidates = _generate_candidate_pairs(
        _rank_trigrams(items, block, crowded), Fraction(threshold).limit_denominator()
    )
    items = items.drop("block_size").withColumn("hashes", _hashes_if_long())
    matched_items = items.toDF(*[f"matched_{name}" for name in items.columns])
    pairs = candidates.join(items, "id").join(matched_items, "matched_id")
    for name in block:
        pairs = pairs.filter(f"{name} <=> matched_{name}")
    return _verify_candidate_pairs(pairs, block, threshold)


def _trigram_hashes() -> Column:
    return F.transform(trigrams("text"), lambda trigram: F.xxhash64(trigram))


def _hashes_if_long() -> Column:
    return F.when(F.length("text") > _SHORT, F.col("hashes"))


def _hash_summary_columns() -> list[Column]:
    """Return the ``size`` of ``hashes`` and the ``low`` and ``high`` halves of their 128-bit parity bitmap.

    The columns must be non-nullable, or a join on them would recompute them in an inferred null filter.
    """
    parity_sql = "aggregate(hashes, 0L, (bits, h) -> bits ^ shiftleft({} & 1, int(shiftright(h, 1) & 63)))"
    expressions = {
        "size": "size(hashes)",
        "low": parity_sql.format("h"),
        "high": parity_sql.format("~h"),
    }
    return [F.zeroifnull(F.expr(sql)).alias(name) for name, sql in expressions.items()]


def _overlap_bound_predicate(threshold: Fraction, reach: str) -> str:
    """Build a SQL predicate that prunes pairs whose parity bitmaps or minimum ``reach`` rule out enough overlap."""
    p, q = threshold.as_integer_ratio()
    hamming_distance = "bit_count(low ^ matched_low) + bit_count(high ^ matched_high)"
    return f"""
        {p + q}L * ({hamming_distance}) <= {q - p}L * (size + matched_size)
        AND {p + q}L * least({reach}, matched_{reach}) >= {p}L * (size + matched_size)"""


def _rank_trigrams(items: DataFrame, block: Sequence[str], crowded: int) -> DataFrame:
    """Return each text's trigrams as ``tokens`` sorted rarest first, with their ``size`` and 128-bit parity bitmap.

    Any ordering is correct as long as all texts share it, so frequencies are approximated with a fixed number of
    hash buckets. The counts fit in the query plan regardless of alphabet size, which lets each row sort its
    trigrams without a join or shuffle.
    """

    def to_bucket(trigram_hash: Column) -> Column:
        return F.pmod(trigram_hash, F.lit(_COUNTERS)).cast("int")

    def to_token(trigram_hash: Column) -> Column:
        return F.shiftleft(F.get(log_counts, to_bucket(trigram_hash)), 40).bitwiseOR(
            F.shiftrightunsigned(trigram_hash, 24)
        )

    occurrences = items.select(F.explode("hashes").alias("hashed"))
    counts = dict(occurrences.groupBy(to_bucket(F.col("hashed"))).count().collect())
    log_counts = typed_literal(
        [int(100 * math.log(counts.get(n, 1))) for n in range(_COUNTERS)],
        "array<bigint>",
    )
    return materialize(
        items.select(
            "id",
            F.xxhash64(*block, F.lit(0)).alias("block"),
            (F.col("block_size") > crowded).alias("crowded"),
            F.sort_array(F.transform("hashes", to_token)).alias("tokens"),
            *_hash_summary_columns(),
        )
    )


def _generate_candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return distinct candidate pairs of ``id`` (the text with fewer trigrams) and ``matched_id``.

    For a threshold p/q, sizes m <= n require an overlap of p(m + n)/(p + q): at least 2p/(p + q) of the smaller
    text and p/q of the larger. The join also applies a positional filter on the trigrams remaining after the
    signature (Xiao et al., WWW 2008) and a bitmap filter on the Hamming distance between the parity bitmaps
    (Sandes et al., 2020).
    """
    p, q = threshold.as_integer_ratio()
    # The smaller text determines the signature type, so the larger side emits every type a match could use.
    smaller = _signatures(ranked, Fraction(2 * p, p + q), pairs_up_to=_SHORT)
    larger = _signatures(ranked, threshold, pairs_up_to=_SHORT * q // p)
    payload_cols = ["id", "size", "low", "high", "reach"]
    matched = larger.select(
        "signature", *[F.col(name).alias(f"matched_{name}") for name in payload_cols]
    )
    order_filter = "size < matched_size OR size = matched_size AND id < matched_id"
    pairs = salted_join(
        matched, smaller.select("signature", *payload_cols), ["signature"]
    )
    return (
        pairs.filter(_overlap_bound_predicate(threshold, "reach"))
        .filter(order_filter)
        .select("id", "matched_id")
        .distinct()
    )


def _signatures(
    ranked: DataFrame, min_overlap_ratio: Fraction, pairs_up_to: int
) -> DataFrame:
    """Generate one row per ``signature``, for matches sharing at least ``min_overlap_ratio`` of a text's trigrams.

    ``reach`` is the upper bound on the overlap, assuming the signature contains the rarest shared trigrams.
    """
    p, q = min_overlap_ratio.as_integer_ratio()
    max_unmatched = f"int(size - ({p}L * size + {q - 1}) div {q})"
    # j = i produces a single-trigram signature; j > i produces a trigram pair.
    min_j = f"if(crowded AND size <= {_SHORT}, i + 1, i)"
    max_j = f"if(crowded AND size <= {pairs_up_to}, size(rare) - 1, i)"
    # Append a sentinel token so that texts with only one trigram in common still share a pair.
    prefix = f"slice(array_append(tokens, -1L), 1, {max_unmatched} + 2)"
    return (
        ranked.selectExpr("*", f"{prefix} AS rare")
        .selectExpr("*", "posexplode(slice(rare, 1, size(rare) - 1)) AS (i, first)")
        .selectExpr("*", f"explode(sequence({min_j}, {max_j})) AS j")
        .selectExpr(
            "*", "xxhash64(block, first, rare[j]) AS signature", "j > i AS is_pair"
        )
        .selectExpr("*", "size - j + int(is_pair) AS reach")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, block: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the exact similarity of each candidate pair and keep those that meet ``threshold``.

    Long texts saturate the parity bitmaps, so their stored hashes are used to prune most candidates instead.
    """
    too_different = f"array_size(array_except(hashes, matched_hashes)) > 1 + {1 - threshold} * array_size(hashes)"
    return (
        pairs.filter(f"({too_different}) IS NOT TRUE")
        .withColumns({"x": trigrams("text"), "y": trigrams("matched_text")})
        # explode() blocks predicate pushdown, so the filter below does not recompute the intersection.
        .withColumn("shared", F.expr("explode(array(size(array_intersect(x, y))))"))
        .selectExpr(
            *block,
            "least(text, matched_text) AS text",
            "greatest(text, matched_text) AS matched_text",
            "shared / (size(x) + size(y) - shared) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )
