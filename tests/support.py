"""Helpers for building small inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace

import duckdb
from pyspark.sql import functions as F

from casemart.operators.bounded import create_local_df
from casemart.schemas import CASE_EXTRACT

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts, filling omitted columns with null."""
    rows = list(rows)
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def cases(spark, *rows):
    """Build a case extract DataFrame. Case and patient IDs default to C0/P0, C1/P1 and so on."""
    rows_with_ids = [
        {"case_id": f"C{i}", "patient_id": f"P{i}", **row} for i, row in enumerate(rows)
    ]
    return make_df(spark, CASE_EXTRACT, rows_with_ids)


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def sorted_column_values(df, column="case_id"):
    """Return a column's values, sorted with nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert (
        not extra and not missing
    ), f"{extra.total()} unexpected, like {list(extra)[:3]}; {missing.total()} missing, like {list(missing)[:3]}"


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and return Spark-style dtypes and the rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        spark_types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the query's column names, order, types and unordered rows. Return the row count."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def executed_plan(df):
    """Return the physical plan as text. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_done(spark):
    """Yield event log metrics, populated on exit: ``files`` (location per scan) and ``shuffled`` (record count)."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = SimpleNamespace()
    with TemporaryDirectory() as log_dir:
        conf = sc.getConf()
        conf.set("spark.eventLog.compress", "false").set(
            "spark.eventLog.rolling.enabled", "false"
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]

    final_plans = {
        event["executionId"]: event["sparkPlanInfo"]
        for event in events
        if "sparkPlanInfo" in event
    }
    metrics.files = [
        location for plan in final_plans.values() for location in _iter_scans(plan)
    ]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    metrics.shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def _iter_scans(plan):
    if "Location" in plan["metadata"]:
        yield plan["metadata"]["Location"]
    for child in plan["children"]:
        yield from _iter_scans(child)


def rows_per_task(df):
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, bytearray):
        return bytes(value)
    return round(value, 12) if isinstance(value, float) else value
