"""Run detectors together and report their hits as findings: ``(case_id, rule_id, evidence)``.

Detectors are logically independent but share computation. All row detectors share one scan, and all group
detectors share one aggregation and one join back to the cases. Evidence is JSON that includes the detector name.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.literals import typed_literal
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.detectors.base import (
    GroupDetector,
    Identifier,
    RowDetector,
    counted_value,
    explode_structs,
    explode_identifiers,
)
from casemart.operators.skew import lookup_join
from casemart.schemas import DOUBLE, TEXT, schema
from casemart.session import run_concurrently
from casemart.sources.scratch import materialize, materialize_as_table

# Each entry pairs a rule id with a detector that triggers the rule.
RowRules = Sequence[tuple[str, RowDetector, *tuple[Column, ...]]]
GroupRules = Sequence[tuple[str, GroupDetector]]

_HIT_COLUMNS = [*Identifier.VALUE_FIELDS, "rule_id", "detector", "measure", "size"]
_LIMIT_SCHEMA = schema(
    identifier=TEXT, rule_id=TEXT, detector=TEXT, measure=TEXT, at_least=DOUBLE
)


class GroupSearch(NamedTuple):
    """A group detector that needs custom logic beyond a count threshold.

    ``find`` takes the active cases and returns the matching groups: the ``identifier`` keys and the ``measure``.
    """

    rule_id: str
    name: str
    identifier: Identifier
    measure: str
    find: Callable[[DataFrame], DataFrame]


def row_findings(active: DataFrame, rules: RowRules) -> DataFrame:
    """Return one finding per row and matching detector, in one scan with no shuffle. Supports streaming input.

    Any named columns after a detector in ``rules`` are appended to its findings.
    """

    def build_finding(
        rule_id: str, detector: RowDetector, *extra_columns: Column
    ) -> Column:
        evidence = as_json(
            {"detector": F.lit(detector.name), **detector.evidence}
        ).alias("evidence")
        return F.when(
            detector.condition,
            F.struct(F.lit(rule_id).alias("rule_id"), evidence, *extra_columns),
        )

    return explode_structs(
        active, [build_finding(*rule) for rule in rules], "case_id"
    ).filter("rule_id IS NOT NULL")


def normalized_base(
    active: DataFrame, rules: GroupRules, keep_columns: Sequence[str]
) -> tuple[DataFrame, GroupRules]:
    """Materialize ``keep_columns`` and the rule identifiers, returning the table and ``rules`` rewritten to read it.

    Identifiers are normalized once on write instead of in every downstream aggregation and join.
    """
    columns, presence_columns, rewritten_rules = (
        {name: F.col(name) for name in keep_columns},
        {},
        [],
    )
    for rule_id, detector in rules:
        identifier = detector.identifier
        flag_name = presence_columns.setdefault(
            str(identifier.present), f"present_{len(presence_columns)}"
        )
        columns |= {**identifier.keys, flag_name: identifier.present}
        precomputed = replace(
            identifier,
            keys={name: F.col(name) for name in identifier.keys},
            present=F.col(flag_name),
        )
        rewritten_rules.append((rule_id, replace(detector, identifier=precomputed)))
    return (
        materialize_as_table(
            active.select(*[column.alias(name) for name, column in columns.items()])
        ),
        rewritten_rules,
    )


def group_findings(
    active: DataFrame, rules: GroupRules, searches: Sequence[GroupSearch] = ()
) -> DataFrame:
    """Return one finding, with ``group_size``, for each row of each group matched by ``rules`` or ``searches``.

    Matching groups are computed first and then joined back to the rows, so no group has to fit in one partition.
    """
    identifiers = [detector.identifier for _, detector in rules] + [
        search.identifier for search in searches
    ]
    return member_findings(active, group_hits(active, rules, searches), identifiers)


def group_hits(
    active: DataFrame, rules: GroupRules, searches: Sequence[GroupSearch] = ()
) -> DataFrame:
    """Return the groups matched by ``rules`` or ``searches``, with ``rule_id``, ``evidence`` and ``group_size``."""
    jobs = [
        partial(_aggregate_group_hits, active, rules),
        *[partial(_search_group_hits, active, search) for search in searches],
    ]
    hits = reduce(DataFrame.union, run_concurrently(active.sparkSession, *jobs))
    evidence = "to_json(struct(detector, key, nullif(subkey, '') AS subkey, measure, size)) AS evidence"
    return broadcast_if_small(
        hits.selectExpr(
            *Identifier.VALUE_FIELDS, "rule_id", evidence, "size AS group_size"
        )
    )


def member_findings(
    active: DataFrame, hits: DataFrame, identifiers: Sequence[Identifier]
) -> DataFrame:
    """Join rows to the output of ``group_hits`` on their ``identifiers``, returning one finding per match."""
    identifier_values = explode_identifiers(
        active.filter("case_id IS NOT NULL"), identifiers, "case_id"
    )
    return lookup_join(identifier_values, hits, Identifier.VALUE_FIELDS).drop(
        *Identifier.VALUE_FIELDS
    )


def case_findings(rule_id: str, detector_name: str, hits: DataFrame) -> DataFrame:
    """Convert case-level hits to findings, using every column except ``case_id`` as evidence."""
    evidence = {
        "detector": F.lit(detector_name),
        **{name: name for name in hits.columns if name != "case_id"},
    }
    return hits.select(
        "case_id", F.lit(rule_id).alias("rule_id"), as_json(evidence).alias("evidence")
    )


def as_json(fields: Mapping[str, Column | str]) -> Column:
    """Serialize ``fields`` as a JSON object. Nulls are included because a null can be the reason for a flag."""
    struct_column = F.named_struct(
        *[arg for key, value in fields.items() for arg in (F.lit(key), value)]
    )
    return F.to_json(struct_column, {"ignoreNullFields": "false"})


def _aggregate_group_hits(active: DataFrame, rules: GroupRules) -> DataFrame:
    """Evaluate all ``rules`` in one aggregation. Distinct counts shared by several detectors are computed once."""
    count_inputs, thresholds = {}, defaultdict(list)
    for rule_id, detector in rules:
        identifier = detector.identifier
        measure = detector.measures[0]
        count_key = identifier.name, str(identifier.present), measure
        fields = [
            F.lit(len(count_inputs)).alias("number"),
            identifier.value().alias("value"),
        ]
        count_inputs.setdefault(
            count_key, F.struct(*fields, counted_value(measure).alias("counted"))
        )
        thresholds[count_key].append(
            (identifier.name, rule_id, detector.name, measure, float(detector.at_least))
        )
    threshold_lookup = [
        [dict(zip(_LIMIT_SCHEMA.names, row, strict=True)) for row in rows]
        for rows in thresholds.values()
    ]
    group_sizes = (
        explode_structs(active, list(count_inputs.values()))
        .filter("value.identifier IS NOT NULL")
        .groupBy("value.key", "value.subkey", "number")
        .agg(F.count_distinct("counted").alias("size"))
    )
    candidates = group_sizes.select(
        "*",
        F.inline(
            F.get(
                typed_literal(
                    threshold_lookup, f"array<array<{_LIMIT_SCHEMA.simpleString()}>>"
                ),
                "number",
            )
        ),
    )
    return materialize(candidates.filter("size >= at_least").select(*_HIT_COLUMNS))


def _search_group_hits(active: DataFrame, search: GroupSearch) -> DataFrame:
    groups = search.find(active).select(
        search.identifier.hit_value().alias("value"), search.measure
    )
    metadata_columns = map(F.lit, (search.rule_id, search.name, search.measure))
    return materialize(
        groups.select("value.*", *metadata_columns, search.measure).toDF(*_HIT_COLUMNS)
    )
