"""Tests that the skew helpers match the plain operations and distribute hot keys across tasks."""

import pytest

from casemart.operators.bounded import broadcast_if_small, collect_small
from casemart.operators.skew import lookup_join, repeat_rows, salted_join
from casemart.session import session_settings
from tests.support import assert_same_rows, executed_plan, rows_per_task


def test_lookup_join_with_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "md5(string(id)) AS text"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, skew_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in executed_plan(joined_df)


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id % 7) AS key", "id AS x")
    right_df = spark.range(400).selectExpr(
        "if(id < 300, 0, nullif(id % 9, 3)) AS key", "id AS y"
    )
    joined_df = salted_join(left_df, right_df, ["key"], slice_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max(rows_per_task(joined_df)) < joined_df.count() / 3


def test_salted_join_distributes_key_skewed_on_left_side_only(spark):
    left_df = spark.range(40_000).selectExpr("if(id = 0, 0, 1) AS key", "id AS x")
    right_df = spark.range(31).selectExpr("if(id < 30, 0, 1) AS key", "id AS y")
    joined_df = salted_join(left_df, right_df, ["key"], slice_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max(rows_per_task(joined_df)) < joined_df.count() / 3


def test_salted_join_skips_salting_without_hot_keys(spark):
    left_df = spark.range(300).selectExpr("nullif(id % 7, 3) AS key", "id AS x")
    right_df = spark.range(40).selectExpr("nullif(id % 9, 3) AS key", "id AS y")
    joined_df = salted_join(left_df, right_df, ["key"], slice_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert "Generate" not in executed_plan(joined_df)


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    counts_df = spark.sql(
        "SELECT * FROM VALUES ('a', 0L), ('b', -2L), ('c', 3L), ('d', 2000001L) AS t(name, n)"
    )
    repeated_df = repeat_rows(counts_df, "n")
    assert_same_rows(repeated_df.groupBy("name").count(), [("c", 3), ("d", 2_000_001)])
    assert max(rows_per_task(repeated_df)) < 1_000_000


def test_oversized_table_is_not_truncated_or_broadcast(spark):
    df = spark.range(11)
    for max_bytes, strategy in [(100, "SortMergeJoin"), (1000, "BroadcastHashJoin")]:
        joined_df = df.join(broadcast_if_small(df, max_bytes), "id")
        assert_same_rows(joined_df, df)
        assert strategy in executed_plan(joined_df)
    assert broadcast_if_small(df.filter("false")).isEmpty()
    with pytest.raises(ValueError, match="at most 10 loads"):
        collect_small(df, "loads", max_rows=10)
