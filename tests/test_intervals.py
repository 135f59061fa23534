"""Tests for running-total interval overlap counts against a brute-force reference."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from casemart.operators.bounded import create_local_df
from casemart.operators.intervals import count_overlaps_with_others
from casemart.schemas import DATE, TEXT, schema
from tests.support import assert_same_rows, work_done

INTERVALS_SCHEMA = schema(group=TEXT, owner=TEXT, item=TEXT, start=DATE, end=DATE)


def brute_force_overlap_counts(rows):
    overlaps = defaultdict(set)
    for group, owner, item, start, end in rows:
        for other_group, other_owner, other_item, other_start, other_end in rows:
            if (
                group == other_group
                and owner != other_owner
                and start <= other_end
                and other_start <= end
            ):
                overlaps[group, owner, item].add(other_item)
    return [(*key, len(items)) for key, items in overlaps.items()]


@pytest.mark.parametrize(
    ("share_with_several_intervals", "small"),
    [(0, 0), (0.3, 0), (1, 0), (0.3, 120), (1, 1000)],
)
def test_overlap_counts_match_brute_force(spark, share_with_several_intervals, small):
    rng = random.Random(5)

    def generate_interval():
        start = date(1969, 10, 1) + timedelta(10 * rng.randrange(40))
        return start, start + timedelta(rng.choice([0, 10, 10, 50, 300]))

    rows = [("g", "o0", "endless", date(1970, 3, 1), date(9999, 12, 31))]
    for item in range(90):
        base_interval = generate_interval()
        is_multi_interval = rng.random() < share_with_several_intervals
        for _ in range(rng.randint(1, 5)):
            owner = f"o{rng.choice([0, 0, 0, 1, 2, item])}"
            rows.append(
                (
                    rng.choice("ggh"),
                    owner,
                    f"i{item}",
                    *(generate_interval() if is_multi_interval else base_interval),
                )
            )
    assert_same_rows(
        count_overlaps_with_others(
            create_local_df(spark, rows, INTERVALS_SCHEMA), small
        ),
        brute_force_overlap_counts(rows),
    )


def test_shuffle_records_scale_linearly_for_items_with_two_intervals(spark):
    def count_shuffle_records(num_items):
        intervals_df = spark.range(2 * num_items).selectExpr(
            "'g' AS group",
            "string(id div 2) AS owner",
            "string(id div 2) AS item",
            "date_add(DATE '2020-01-01', int(id % 2 * 400 + pmod(hash(id), 100))) AS start",
            "date_add(start, 150) AS end",
        )
        with work_done(spark) as metrics:
            assert {
                row.overlapping
                for row in count_overlaps_with_others(intervals_df).collect()
            } == {num_items - 1}
        return metrics.shuffled

    assert 3000 < count_shuffle_records(3000) < 3.3 * count_shuffle_records(1000)
