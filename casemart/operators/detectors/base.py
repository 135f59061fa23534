"""Shared detector inputs and the two main detector types, row-level and group-level.

A detector is a declarative definition. Calling it with the active cases returns its hits; the flag job instead
combines many definitions into a single scan and aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.normalize import (
    normalize_address,
    normalize_email,
    normalize_name,
    normalize_phone,
)
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import lookup_join

Threshold = int | float | Decimal

# Source column for each distinct-count measure of a group detector. Surnames are handled separately.
_MEASURE_COLUMNS = {
    "cases": "case_id",
    "patients": "patient_id",
    "distinct_patients": "patient_id",
    "distinct_prescribers": "md_npi",
    "patient_states": "addr_state",
}


def active_cases(cases: DataFrame) -> DataFrame:
    """Filter out superseded rows, which would otherwise be detected as duplicate identities."""
    return cases.filter("is_latest IS NULL OR is_latest = true")


def normalize_identifiers(cases: DataFrame) -> DataFrame:
    """Select the case and patient ids with the normalized address, phone, email and names used for matching."""
    return cases.select(
        "case_id",
        "patient_id",
        normalize_address("addr1").alias("addr1_norm"),
        normalize_phone("phone_preferred").alias("phone_norm"),
        normalize_email("email_addr").alias("email_norm"),
        normalize_name("fname").alias("fname_norm"),
        normalize_name("lname").alias("lname_norm"),
    )


def counted_value(measure: str) -> Column:
    """Return the column expression whose distinct values are counted for ``measure``."""
    return (
        normalize_name("lname")
        if measure == "distinct_surnames"
        else F.col(_MEASURE_COLUMNS[measure])
    )


@dataclass(frozen=True, eq=False)
class RowDetector:
    """Detects rows where ``condition`` is true.

    ``columns`` are selected for each hit. ``evidence`` maps the keys logged with its flag to their source columns.
    """

    name: str
    condition: Column
    columns: Sequence[Column | str]
    evidence: Mapping[str, Column | str]

    def __call__(self, active: DataFrame) -> DataFrame:
        return active.filter(self.condition).select(*self.columns)


@dataclass(frozen=True, eq=False)
class Identifier:
    """An attribute that cases can share, defined by one or two named string ``keys`` and a ``present`` predicate."""

    name: str
    keys: Mapping[str, Column]
    present: Column

    # The key comes first, because Spark's sort is only fast when rows differ in the leading column.
    VALUE_FIELDS: ClassVar[list[str]] = ["key", "subkey", "identifier"]

    def value(self) -> Column:
        """Return a row's value as a struct of ``VALUE_FIELDS``, the schema common to all identifiers.

        The ``identifier`` field is null for rows that have no value.
        """
        return self._as_value(F.when(self.present, self.name), list(self.keys.values()))

    def hit_value(self) -> Column:
        """Return the same struct as ``value`` for a hit row, where the keys are already columns."""
        return self._as_value(
            F.lit(self.name), [F.col(name).cast("string") for name in self.keys]
        )

    def _as_value(self, name: Column, keys: list[Column]) -> Column:
        key, subkey, *_ = *keys, F.lit("")
        return F.struct(
            key.alias("key"), subkey.alias("subkey"), name.alias("identifier")
        )

    def count(self, active: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Compute exact distinct counts of ``measures`` per identifier value.

        Spark first deduplicates on the keys plus the counted column, which spreads hot keys across partitions.
        """
        return (
            self._counted(active, measures)
            .groupBy(*self.keys)
            .agg(*map(_distinct_count, measures))
        )

    def add_counts(
        self, hits: DataFrame, active: DataFrame, measures: Sequence[str]
    ) -> DataFrame:
        """Add distinct counts of ``measures`` to ``hits``, which has one row per identifier value.

        Each distinct count shuffles its input rows again, so purely descriptive counts are computed for hits only.
        """
        if not measures:
            return hits
        hit_rows = lookup_join(
            self._counted(active, measures), broadcast_if_small(hits), list(self.keys)
        )
        return hit_rows.groupBy(*hits.columns).agg(*map(_distinct_count, measures))

    def _counted(self, active: DataFrame, measures: Sequence[str]) -> DataFrame:
        columns = {
            **self.keys,
            **{measure: counted_value(measure) for measure in measures},
        }
        return active.filter(self.present).select(
            *[column.alias(name) for name, column in columns.items()]
        )


def _distinct_count(measure: str) -> Column:
    return F.count_distinct(measure).alias(measure)


def explode_identifiers(
    df: DataFrame, identifiers: Iterable[Identifier], *keep_cols: Column | str
) -> DataFrame:
    """Explode each row into one row per identifier present, with ``keep_cols`` and the ``VALUE_FIELDS``.

    Identifiers with the same name must have the same keys, and produce a single row if any of them is present.
    """
    merged: dict[str, Identifier] = {}
    for identifier in identifiers:
        existing = merged.get(identifier.name)
        merged[identifier.name] = (
            replace(existing, present=existing.present | identifier.present)
            if existing
            else identifier
        )
    return explode_structs(
        df, [ident.value() for ident in merged.values()], *keep_cols
    ).filter("identifier IS NOT NULL")


def explode_structs(
    df: DataFrame, structs: Sequence[Column], *keep_cols: Column | str
) -> DataFrame:
    """Explode each row into one row per struct, with ``keep_cols`` and the struct's fields.

    The structs are built in a projection so that Spark evaluates shared normalization expressions only once.
    The outer generator prevents Spark from evaluating them all again in an inferred filter for empty arrays.
    """
    projected = df.select(*keep_cols, F.array(*structs).alias("structs"))
    return projected.select(*projected.columns[:-1], F.inline_outer("structs"))


@dataclass(frozen=True, eq=False)
class GroupDetector:
    """Detects ``identifier`` values for which the first of ``measures`` reaches the ``at_least`` threshold."""

    name: str
    identifier: Identifier
    measures: Sequence[str]
    at_least: Threshold
    largest_first: bool = False

    def __call__(self, active: DataFrame) -> DataFrame:
        primary_measure, *extra_measures = self.measures
        hit_groups = self.identifier.count(active, [primary_measure]).filter(
            F.col(primary_measure) >= F.lit(self.at_least)
        )
        hits = self.identifier.add_counts(hit_groups, active, extra_measures)
        return hits.orderBy(F.desc(primary_measure)) if self.largest_first else hits
