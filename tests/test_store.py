from datetime import date

import pytest

from casemart.operators.bounded import create_local_df
from casemart.schemas import DATE, INT, TEXT, schema
from tests.support import assert_same_rows, sorted_column_values

ROWS_SCHEMA = schema(vendor=TEXT, day=DATE, n=INT)
DAY = date(2026, 1, 6)


def test_transaction_is_atomic(spark, store):
    with pytest.raises(RuntimeError), store.change() as txn:
        txn.append("first", spark.range(1))
        assert txn.read("first").count() == 1
        assert not store.snapshot().tables
        raise RuntimeError("stopped")
    assert store.snapshot().version == 0
    assert store.read("first", ROWS_SCHEMA).isEmpty()
    with pytest.raises(KeyError):
        store.read("first")


def test_overwriting_table_from_itself_keeps_old_snapshots_readable(spark, store):
    with store.change() as txn:
        original_df = txn.replace("numbers", spark.range(2))
    with store.change() as txn:
        txn.replace("numbers", txn.read("numbers").selectExpr("id + 10 AS id"))
    assert sorted_column_values(store.read("numbers"), "id") == [10, 11]
    assert (
        sorted_column_values(original_df, "id")
        == sorted_column_values(store.snapshot(1).read("numbers"), "id")
        == [0, 1]
    )


def test_partitions_do_not_collide_and_are_overwritten_independently(spark, store):
    vendors = ["A", "a", " A", "", None, "é/=%", "x" * 400]
    with store.change() as txn:
        txn.replace(
            "rows",
            create_local_df(
                spark, [(vendor, DAY, 1) for vendor in vendors], ROWS_SCHEMA
            ),
            ["vendor", "day"],
        )
    with store.change() as txn:
        partition_keys = [(vendor, DAY) for vendor in vendors[3:]]
        txn.replace_parts(
            "rows",
            create_local_df(spark, [("", DAY, 2)], ROWS_SCHEMA),
            ["vendor", "day"],
            partition_keys,
        )
        txn.replace_parts(
            "rows",
            create_local_df(spark, [("a", DAY, 3)], ROWS_SCHEMA),
            ["vendor", "day"],
            [("a", DAY)],
        )
    assert_same_rows(
        store.read("rows").drop("day"), [("A", 1), ("a", 3), (" A", 1), ("", 2)]
    )


def test_unused_folders_excludes_retained_versions_and_open_transactions(spark, store):
    with store.change() as txn:
        txn.replace(
            "rows",
            create_local_df(spark, [("A", DAY, 1), ("B", DAY, 1)], ROWS_SCHEMA),
            ["vendor"],
        )
    superseded_folders = txn.folders("rows", [("A",)])
    with store.change() as txn:
        txn.replace_part("rows", create_local_df(spark, [], ROWS_SCHEMA), ("A",))
        assert store.unused_folders() == []
    assert store.unused_folders() == superseded_folders
    assert store.unused_folders(kept_versions=2) == []


def test_second_concurrent_commit_is_rejected(store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.notes["winner"] = "slow"
        with store.change() as quick_txn:
            quick_txn.notes["winner"] = "quick"
    assert store.snapshot().notes == {"winner": "quick"}


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="holds"), store.change() as txn:
        txn.append("rows", spark.range(1))
        txn.append("rows", create_local_df(spark, [], ROWS_SCHEMA))
