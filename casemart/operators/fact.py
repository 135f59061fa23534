"""The slowly changing case fact table and its history table.

A load replaces its vendor's fact rows, whether or not they passed the quality rules. A case missing from the
load is carried forward, unless it already appears in history. Rows removed from the fact table are archived to
history, so no case is ever lost. Null case ids never match in joins, so their rows are always retained.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions import bitsets
from casemart.operators.bounded import create_local_df
from casemart.operators.loads import LOAD_KEY, Load
from casemart.operators.skew import lookup_join, repeat_rows
from casemart.schemas import CASE_FACT, INT, LOAD, STAGING, schema
from casemart.sources.scratch import materialize

FACT_COLUMNS = CASE_FACT.names

# Backlog loads are numbered as steps from 1, and all steps must fit in a bitset. Step 0 is the initial state.
MAX_BACKLOG = 60


def merge_fact(checked: DataFrame, *extra_columns: str) -> DataFrame:
    """Project quality-checked rows, passed or failed, to the fact schema followed by any ``extra_columns``."""
    return checked.select(
        *STAGING.names,
        F.col("vendor").alias("external_source"),
        "qc_passed",
        *extra_columns,
    )


def carry_forward(
    fact: DataFrame, staged: DataFrame, history: DataFrame, vendors: Sequence[str]
) -> DataFrame:
    """Return the fact rows of ``vendors`` whose case is in neither that vendor's ``staged`` rows nor history."""
    staged_keys = staged.select("case_id", F.col("vendor").alias("external_source"))
    vendor_rows = fact.filter(F.col("external_source").isin(list(vendors)))
    # Deduplicate the join keys to avoid quadratic comparisons on a hot case id in the anti join.
    excluded_keys = (
        staged_keys.unionByName(history.select("case_id"), allowMissingColumns=True)
        .filter("case_id IS NOT NULL")
        .distinct()
        .toDF("seen_case", "seen_vendor")
    )
    join_condition = F.expr(
        "case_id = seen_case AND (seen_vendor IS NULL OR seen_vendor = external_source)"
    )
    return vendor_rows.join(excluded_keys, join_condition, "left_anti").select(
        *FACT_COLUMNS
    )


def archive_history(before: DataFrame, after: DataFrame, batch_id: str) -> DataFrame:
    """Return one load's history rows: the multiset difference of the fact table ``before`` and ``after`` it."""
    deltas = before.selectExpr(*FACT_COLUMNS, "1 AS copies").union(
        after.selectExpr(*FACT_COLUMNS, "-1")
    )
    net_counts = deltas.groupBy(*FACT_COLUMNS).agg(F.sum("copies").alias("copies"))
    return repeat_rows(net_counts, "copies").withColumn(
        "archived_batch_id", F.lit(batch_id)
    )


class Backlog:
    """The result of applying several loads in order, computed in one pass instead of one per load.

    Cases are independent, so the only state needed per case is which loads contain it and which load first
    archives it. No rows are removed before that load, so it is the first to contain the case with fewer copies
    of some row than before. A row remains in the fact table until its vendor's next load that either contains
    the case or runs after the case was first archived.
    """

    def __init__(
        self,
        fact: DataFrame,
        history: DataFrame,
        checked: DataFrame,
        loads: Sequence[Load],
    ):
        """``fact`` only needs to cover the vendors in ``loads``. Rows of ``checked`` from other loads are ignored."""
        if not 0 < len(loads) <= MAX_BACKLOG:
            raise ValueError(f"a backlog takes 1 to {MAX_BACKLOG} loads")
        self._loads = list(loads)
        versions = self._versions(fact, checked)
        self._stays = _stays(
            materialize(
                lookup_join(versions, _case_timelines(versions, history), ["case_id"])
            )
        )

    def fact(self) -> DataFrame:
        """Return the fact rows remaining after the last load."""
        return repeat_rows(
            self._stays.filter("left_at IS NULL").select(*FACT_COLUMNS, "held"), "held"
        )

    def archived(self) -> DataFrame:
        """Return the rows that the loads append to history."""
        batch_id = F.get(
            F.lit([load.batch_id for load in self._loads]), F.col("left_at") - 1
        )
        rows = self._stays.select(
            *FACT_COLUMNS, batch_id.alias("archived_batch_id"), "archived"
        )
        return repeat_rows(rows, "archived")

    def movements(self) -> DataFrame:
        """Return a changelog of fact inserts and deletes, with the ``step`` and signed row count ``change``."""
        changes = self._stays.selectExpr(
            *FACT_COLUMNS, "stack(2, step, held, left_at, -held) AS (at, change)"
        )
        return changes.filter("at IS NOT NULL").withColumnRenamed("at", "step")

    def growth(self) -> list[tuple[int, int]]:
        """Return the net number of rows that each load adds to the fact and history tables."""
        changes = self._stays.selectExpr(
            "stack(2, step, held, 0L, left_at, -held, archived) AS (at, fact, history)"
        )
        deltas = {
            step: (fact, history)
            for step, fact, history in changes.groupBy("at")
            .sum("fact", "history")
            .collect()
        }
        return [deltas.get(step, (0, 0)) for step in range(1, len(self._loads) + 1)]

    def _versions(self, fact: DataFrame, checked: DataFrame) -> DataFrame:
        """Return each distinct row with its count per step (``copies``) and its vendor's step bitset (``own``)."""
        numbered_loads = [
            (*load, step) for step, load in enumerate(self._loads, start=1)
        ]
        steps = F.broadcast(
            create_local_df(fact.sparkSession, numbered_loads, schema(LOAD, step=INT))
        )
        rows = merge_fact(checked.join(steps, LOAD_KEY), "step").unionByName(
            fact.withColumn("step", F.lit(0))
        )
        counts_sql = ", ".join(
            f"count_if(step = {step})" for step in range(len(self._loads) + 1)
        )
        versions = rows.groupBy(*FACT_COLUMNS).agg(
            F.expr(f"array({counts_sql}) AS copies")
        )
        return versions.withColumn("own", self._own_steps())

    def _own_steps(self) -> Column:
        masks: dict[str, int] = {}
        for step, load in enumerate(self._loads, start=1):
            masks[load.vendor] = masks.get(load.vendor, 0) | 1 << step
        mask_by_vendor = F.map_from_arrays(
            F.lit(list(masks)), F.lit(list(masks.values())).cast("array<bigint>")
        )
        return F.zeroifnull(F.try_element_at(mask_by_vendor, F.col("external_source")))


def _case_timelines(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Return two bitsets per case: steps that load it (``deliver``) and steps after its archival (``in_history``)."""
    step, row_count = F.col("step"), F.col("held")
    max_prior_count = F.array_max(F.slice("copies", 1, step))
    step_masks = (
        _explode_by_step(versions)
        .filter(bitsets.has(F.col("own"), step))
        .select(
            "case_id",
            F.when(row_count > 0, bitsets.singleton(step))
            .otherwise(0)
            .alias("deliver"),
            F.when(row_count < max_prior_count, bitsets.singleton(step))
            .otherwise(0)
            .alias("shrink"),
        )
    )
    initial_mask = bitsets.singleton(F.lit(0))
    already_archived = history.select(
        "case_id", initial_mask.alias("deliver"), initial_mask.alias("shrink")
    )
    archive_mask = F.bit_or("deliver").bitwiseAND(F.bit_or("shrink"))
    return (
        step_masks.unionByName(already_archived)
        .groupBy("case_id")
        .agg(
            F.bit_or("deliver").alias("deliver"),
            bitsets.mask_above_lowest_bit(archive_mask).alias("in_history"),
        )
    )


def _stays(versions_with_timelines: DataFrame) -> DataFrame:
    """Return a validity interval for each distinct row and step that loads it. ``held`` is the row count,
    ``left_at`` is the step that removes the rows, and ``archived`` is how many that step does not reload.
    """
    later_vendor_steps = F.col("own").bitwiseAND(
        bitsets.mask_above_lowest_bit(bitsets.singleton(F.col("step")))
    )
    removal_steps = later_vendor_steps.bitwiseAND(
        F.col("deliver").bitwiseOR(F.col("in_history"))
    )
    archived_count = F.greatest(F.col("held") - F.get("copies", "left_at"), F.lit(0))
    return (
        _explode_by_step(versions_with_timelines)
        .filter("held > 0")
        .withColumn(
            "left_at",
            F.when(F.isnotnull("case_id"), bitsets.lowest_set_bit(removal_steps)),
        )
        .select(
            *FACT_COLUMNS, "step", "held", "left_at", archived_count.alias("archived")
        )
    )


def _explode_by_step(versions: DataFrame) -> DataFrame:
    return versions.select("*", F.posexplode("copies").alias("step", "held"))


def case_custody(staged: DataFrame, fact: DataFrame, history: DataFrame) -> DataFrame:
    """Return first and last load dates and staged, fact and history row counts per ``staged`` vendor and case.

    This is the record-level reconciliation behind the totals in ``completeness_audit``.
    """
    stored_columns = ("case_id", "external_source", "NULL")
    tagged_rows = (
        staged.selectExpr("case_id", "vendor", "load_date", "'delivered' AS place")
        .union(fact.selectExpr(*stored_columns, "'fact'"))
        .union(history.selectExpr(*stored_columns, "'history'"))
    )
    counts = [
        F.count_if(F.col("place") == tag).alias(f"{tag}_rows")
        for tag in ("delivered", "fact", "history")
    ]
    return (
        tagged_rows.filter("case_id IS NOT NULL")
        .groupBy("vendor", "case_id")
        .agg(
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
            *counts,
        )
        .filter("delivered_rows > 0")
    )


def completeness_audit(
    received: DataFrame, fact: DataFrame, history: DataFrame
) -> DataFrame:
    """Reconcile ``received`` (``vendor``, ``case_id``) with fact and history per vendor. ``lost`` should be 0."""
    stored_columns = ("external_source AS vendor", "case_id")
    tagged_rows = (
        received.selectExpr(
            "vendor", "case_id", "'received' AS place", "false AS failing"
        )
        .union(fact.selectExpr(*stored_columns, "'fact'", "qc_passed = 'N'"))
        .union(history.selectExpr(*stored_columns, "'history'", "false"))
    )
    presence_flags = [
        F.expr(f"bool_or(place = '{tag}') AS {tag}")
        for tag in ("received", "fact", "history")
    ]
    cases = (
        tagged_rows.filter("case_id IS NOT NULL")
        .groupBy("vendor", "case_id")
        .agg(*presence_flags, F.bool_or("failing").alias("failing"))
    )
    return (
        cases.filter("received")
        .groupBy("vendor")
        .agg(
            F.count("*").alias("received_cases"),
            F.count_if("fact").alias("in_fact"),
            F.count_if("failing").alias("failing_qc"),
            F.expr("count_if(history AND NOT fact) AS history_only"),
            F.expr("count_if(NOT history AND NOT fact) AS lost"),
        )
    )
