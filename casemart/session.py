"""Helpers for configuring a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size, so fall back from whole-stage to per-operator codegen.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# These settings do not affect results, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One load generates more classes than the default codegen cache holds, so the next load would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sort and aggregation zeroes a whole memory page, up to 64 MB by default. A task is limited to 8,192 pages,
    # so executors with a heap over 100 GB need a larger page size than this.
    "spark.buffer.pageSize": "8m",
    **CODEGEN_SETTINGS,
}

# Maps (session, config key) to the original value followed by its active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("casemart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    Contexts on different threads may exit in any order: a setting is restored only when its last override is removed.
    """
    with _overrides_lock:
        for key, value in values.items():
            _overrides.setdefault((spark, key), [spark.conf.get(key, None)]).append(
                value
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key, value in values.items():
                _remove_override(spark, key, value)


def _remove_override(spark: SparkSession, key: str, value: str) -> None:
    value_stack = _overrides[spark, key]
    del value_stack[-1 - value_stack[::-1].index(value)]
    if value_stack[-1] is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value_stack[-1])
    if len(value_stack) == 1:
        del _overrides[spark, key]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to improve cluster utilization, and return their results in order.

    Actions inherit the caller's job group. If one fails, its exception is raised after all have finished.
    """
    with session_settings(
        spark, _concurrent_planning_settings(spark)
    ), ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _concurrent_planning_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that exclude the ``ConvertToLocalRelation`` optimizer rule.

    The rule evaluates expressions over in-memory rows during both initial and adaptive planning. Concurrent
    actions on the same DataFrame would share those expressions' buffers and corrupt each other's results.
    """
    rule = "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation"
    settings = {}
    for key in (
        "spark.sql.optimizer.excludedRules",
        "spark.sql.adaptive.optimizer.excludedRules",
    ):
        excluded_rules = spark.conf.get(key, "")
        settings[key] = (
            excluded_rules
            if rule in excluded_rules
            else f"{excluded_rules},{rule}".lstrip(",")
        )
    return settings
