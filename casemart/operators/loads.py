"""Load tracking and change detection between consecutive loads. A load is one full extract from one vendor."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.literals import typed_literal
from casemart.operators.bounded import broadcast_if_small, collect_small, exclude_rows
from casemart.schemas import LOAD, STAGING

LOAD_KEY = LOAD.names


class Load(NamedTuple):
    vendor: str
    load_date: date
    batch_id: str

    def as_text(self) -> list[str]:
        """Serialize the load to the strings that jobs persist in a store."""
        return [self.vendor, self.load_date.isoformat(), self.batch_id]

    @classmethod
    def from_text(cls, fields: Sequence[str]) -> "Load":
        vendor, load_date, batch_id = fields
        return cls(vendor, date.fromisoformat(load_date), batch_id)


def list_pending_loads(staged: DataFrame, completed: Iterable[Load] = ()) -> list[Load]:
    """List the staged loads not in ``completed``, oldest first. Batch ids alone do not sort chronologically."""
    pending = exclude_rows(staged.select(*LOAD_KEY).distinct(), completed, LOAD)
    loads = (Load(*row) for row in collect_small(pending, "waiting loads"))
    return sorted(loads, key=lambda load: (load.load_date, load.batch_id, load.vendor))


def filter_by_loads(df: DataFrame, loads: Iterable[Load]) -> DataFrame:
    """Return the rows that belong to ``loads``. The separate batch id predicate is pushed down to the Parquet scan."""
    load_keys = [load._asdict() for load in loads]
    in_loads = F.array_contains(
        typed_literal(load_keys, f"array<{LOAD.simpleString()}>"), F.struct(*LOAD_KEY)
    )
    return df.filter(
        F.col("batch_id").isin([load["batch_id"] for load in load_keys]) & in_loads
    )


def number_loads(staged: DataFrame) -> DataFrame:
    """Return one row per load with ``load_no``, its 1-based sequence number within its vendor."""
    window = Window.partitionBy("vendor").orderBy("load_date", "batch_id")
    loads = staged.select(*LOAD_KEY).distinct()
    return broadcast_if_small(loads.withColumn("load_no", F.row_number().over(window)))


def load_changes(staged: DataFrame) -> DataFrame:
    """Return the cases that each load ``added``, ``changed`` or ``dropped`` relative to its vendor's previous load.

    A case has changed if its set of distinct rows differs. Full rows are shuffled only once, to find the loads
    that contain each row; later steps work on case ids alone.
    """
    loads = number_loads(staged)
    versions = (
        staged.filter("case_id IS NOT NULL")
        .join(loads, LOAD_KEY)
        .groupBy(*STAGING.names, "vendor")
        .agg(F.collect_set("load_no").alias("seen"))
    )
    versions_by_load = versions.selectExpr(
        "vendor",
        "case_id",
        "seen",
        "explode(array_union(seen, transform(seen, n -> n + 1))) AS load_no",
    )
    in_current = F.expr("array_contains(seen, load_no)")
    in_previous = F.expr("array_contains(seen, load_no - 1)")
    change_type = (
        F.when(~F.bool_or(in_previous), "added")
        .when(~F.bool_or(in_current), "dropped")
        .when(F.bool_or(in_current != in_previous), "changed")
    )
    return (
        versions_by_load.filter("load_no > 1")
        .groupBy("vendor", "load_no", "case_id")
        .agg(change_type.alias("change_type"))
        .filter("change_type IS NOT NULL")
        .join(loads, ["vendor", "load_no"])
        .select(*LOAD_KEY, "case_id", "change_type")
    )
