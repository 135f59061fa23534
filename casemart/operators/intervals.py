"""Operators on date intervals from ``start`` to ``end``, both inclusive.

Intervals are aggregated by day before any window function runs, so each window partition is bounded by the
number of calendar days, regardless of how many rows its key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.skew import lookup_join, salted_join, with_block_size
from casemart.sources.scratch import materialize

_ITEM_KEY = ["group", "owner", "item"]

# Performance tuning only: the threshold selects between exact counting strategies and never affects results.
_SMALL_GROUP_THRESHOLD = 64
_PATTERNS_PER_SLICE = 2_000


def assign_spans(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each key and ``start`` day to its span of transitively overlapping intervals (gaps and islands).

    Intervals overlap if they share a day. Adds ``span_start``, ``span_end`` and the span's row count, ``span_rows``.
    """
    daily = intervals.groupBy(*keys, "start").agg(
        F.max("end").alias("end"), F.count("*").alias("rows")
    )
    start_window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(F.col("start") <= max_previous_end, None).otherwise(
        F.col("start")
    )
    span_window = Window.partitionBy(*keys, "span_start")
    return (
        daily.withColumn("opened", new_span_start)
        .withColumn("span_start", F.max("opened").over(start_window))
        .withColumns(
            {
                "span_end": F.max("end").over(span_window),
                "span_rows": F.sum("rows").over(span_window),
            }
        )
        .drop("end", "rows", "opened")
    )


def count_overlaps_with_others(
    intervals: DataFrame, small_group_threshold: int = _SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """For each ``group``, ``owner`` and ``item``, count the distinct overlapping items of the group's other owners.

    Only rows with a positive ``overlapping`` count are returned. Nearly all groups have at most
    ``small_group_threshold`` intervals and use a direct self-join. Larger groups avoid a pairwise join.
    """
    sized = materialize(
        with_block_size(intervals.select(*_ITEM_KEY, "start", "end"), ["group"])
    )
    is_small = F.col("block_size") <= small_group_threshold
    counts = _count_in_small_groups(sized.filter(is_small))
    large_groups = sized.filter(~is_small)
    return (
        counts
        if large_groups.isEmpty()
        else counts.union(_count_in_large_groups(large_groups))
    )


def _count_in_small_groups(intervals: DataFrame) -> DataFrame:
    others = intervals.selectExpr(
        "group", "owner AS other_owner", "item AS other", "start AS low", "end AS high"
    )
    return (
        intervals.join(others.hint("merge"), "group")
        .filter("owner <> other_owner AND low <= end AND start <= high")
        .groupBy(*_ITEM_KEY)
        .agg(F.count_distinct("other").alias("overlapping"))
    )


def _count_in_large_groups(intervals: DataFrame) -> DataFrame:
    """Count overlaps using running totals instead of a self-join.

    An interval overlaps an item if and only if the number of the item's intervals it overlaps is one more than
    the number of the item's gaps it spans. Both numbers are running totals. This breaks down only when both
    sides have gaps, so only the distinct interval patterns of those items are compared pairwise.
    """
    # From here on, dates are epoch days and `end` is exclusive.
    half_open = intervals.selectExpr(
        *_ITEM_KEY, "unix_date(start) AS start", "unix_date(end) + 1 AS end"
    )
    merged = materialize(_merge_intervals(half_open, _ITEM_KEY))
    own = merged.selectExpr(
        "*", "explode(array(array(group), array(group, owner))) AS scope"
    )
    others = materialize(
        _merge_intervals(
            _weighted_intervals_by_scope(merged), ["scope", "item", "weight"]
        )
    )
    min_start, max_start, any_gaps = others.agg(
        F.min("start"), F.max("start"), F.bool_or("has_gaps")
    ).first()
    counts = _count_by_totals(own, others, min_start or 0, max_start or 0)
    if any_gaps:
        counts = counts.union(
            _count_by_pattern(own.filter("has_gaps"), others.filter("has_gaps"))
        )
    return (
        counts.groupBy(*_ITEM_KEY)
        .agg(F.sum("overlapping").alias("overlapping"))
        .filter("overlapping > 0")
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's intervals into disjoint ones, adding ``previous_end`` and a per-key ``has_gaps`` flag."""
    merged = (
        assign_spans(intervals, keys)
        .filter("start = span_start")
        .selectExpr(*keys, "start", "span_end AS end")
    )
    window = Window.partitionBy(*keys)
    return merged.withColumns(
        {
            "previous_end": F.lag("end").over(window.orderBy("start")),
            "has_gaps": F.count("*").over(window) > 1,
        }
    )


def _weighted_intervals_by_scope(intervals: DataFrame) -> DataFrame:
    """Return each item's weighted intervals per ``scope``, which is either a whole group or one of its owners.

    In the group scope, an item counts once with all its days. An owner's count must exclude days on which it is
    the item's sole owner, so in that owner's scope the item is subtracted and then added back without those days.
    """
    keys = ["group", "item"]
    events = intervals.selectExpr(
        *keys,
        "stack(2, start, 1, struct(end, owner), end, -1, NULL) AS (start, step, taken)",
    )
    window = Window.partitionBy(*keys).orderBy("start")
    owner_count = F.sum("step").over(window)
    # The sole owner is the one whose interval ends last among those started so far.
    sole_owner = F.when(owner_count == 1, F.max("taken").over(window)["owner"])
    segments = (
        events.groupBy(*keys, "start")
        .agg(F.sum("step").alias("step"), F.max("taken").alias("taken"))
        .withColumns(
            {
                "end": F.lead("start").over(window),
                "holders": owner_count,
                "alone": sole_owner,
            }
        )
        .filter("holders > 0")
        .withColumn("loners", F.collect_set("alone").over(Window.partitionBy(*keys)))
    )
    scoped = segments.withColumn(
        "owner", F.explode(F.array_append("loners", F.lit(None)))
    )
    weights_expr = "CASE WHEN owner IS NULL THEN array(1) WHEN owner = alone THEN array(-1) ELSE array(-1, 1) END"
    scope_expr = "if(owner IS NULL, array(group), array(group, owner)) AS scope"
    return scoped.selectExpr(
        scope_expr, "item", f"explode({weights_expr}) AS weight", "start", "end"
    )


def _count_by_totals(
    own: DataFrame, others: DataFrame, min_start: int, max_start: int
) -> DataFrame:
    """Return signed partial overlap counts for the pairs in which at most one side has gaps.

    A gap is encoded as a reversed range (end to start), so the overlap predicate also tests for spanning a gap.
    """

    def to_signed_ranges(intervals: DataFrame) -> DataFrame:
        signed = intervals.selectExpr(
            "*", "start AS low", "stack(2, end, 1, previous_end, -1) AS (high, sign)"
        )
        return signed.filter("high IS NOT NULL")

    keys = ["scope", "low", "high"]
    weighted = to_signed_ranges(others).selectExpr(
        *keys, "sign * weight AS every", "if(has_gaps, 0, sign * weight) AS gapless"
    )
    distinct_ranges = (
        weighted.union(to_signed_ranges(own).selectExpr(*keys, "0", "0"))
        .groupBy(*keys)
        .agg(F.sum("every").alias("every"), F.sum("gapless").alias("gapless"))
    )
    totals = _sum_over_overlapping(
        distinct_ranges, ["every", "gapless"], min_start, max_start
    )
    partial_count_expr = "sign * if(has_gaps, gapless, every) AS overlapping"
    return lookup_join(to_signed_ranges(own), totals, keys).selectExpr(
        *_ITEM_KEY, partial_count_expr
    )


def _sum_over_overlapping(
    ranges: DataFrame, weight_cols: Sequence[str], min_low: int, max_low: int
) -> DataFrame:
    """For each range r, sum ``weight_cols`` over the ranges in its scope with ``low < r.high`` and ``high > r.low``.

    Weighted ranges must have ``low`` between ``min_low`` and ``max_low``. The smaller of two integers has a 0 at
    the most significant bit where they differ. Partitioning by bit position and the higher bits therefore turns
    the first inequality into an equality, and a running total handles the second.
    """
    width = max_low - min_low + 1
    points_expr = f"stack(2, false, low - ({min_low}), high, true, least(high - ({min_low}), {width}), low) AS (asks, x, y)"
    by_bit = (
        ranges.selectExpr("*", points_expr)
        .selectExpr("*", f"explode(sequence(0, {width.bit_length() - 1})) AS bit")
        .filter("x >= 0 AND getbit(x, bit) = int(asks)")
    )
    window = Window.partitionBy(
        "scope", "bit", F.expr("shiftright(x, bit + 1)")
    ).orderBy(F.desc("y"), F.desc("asks"))
    running_totals = {
        name: F.sum(F.expr(f"if(asks, 0, {name})")).over(window) for name in weight_cols
    }
    query_totals = by_bit.withColumns(running_totals).filter("asks")
    return query_totals.groupBy("scope", "low", "high").agg(
        *[F.sum(name).alias(name) for name in weight_cols]
    )


def _count_by_pattern(own: DataFrame, others: DataFrame) -> DataFrame:
    """Return signed partial overlap counts for the pairs in which both sides have gaps.

    Items with identical intervals collapse into one weighted pattern. Each pair of patterns is compared once,
    and the weights are summed in the same task, so the pairs are never shuffled.
    """
    pattern = F.sort_array(F.collect_list(F.struct("start", "end")))
    own_patterns = materialize(
        own.groupBy("scope", *_ITEM_KEY).agg(pattern.alias("pattern"))
    )
    other_patterns = others.groupBy("scope", "item", "weight").agg(
        pattern.alias("other")
    )
    weighted = materialize(
        other_patterns.groupBy("scope", "other")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight <> 0")
    )
    totals = (
        salted_join(
            own_patterns.select("scope", "pattern").distinct(),
            weighted,
            ["scope"],
            _PATTERNS_PER_SLICE,
        )
        .filter(
            "exists(pattern, mine -> exists(other, theirs -> theirs.start < mine.end AND mine.start < theirs.end))"
        )
        .groupBy("scope", "pattern")
        .agg(F.sum("weight").alias("overlapping"))
    )
    return lookup_join(own_patterns, totals, ["scope", "pattern"]).select(
        *_ITEM_KEY, "overlapping"
    )
