"""Data quality (QC) rules for staged rows, and the sections of the exception report."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.literals import matching_labels
from casemart.operators.loads import LOAD_KEY, number_loads


class QualityRule(NamedTuple):
    """A QC rule. A row fails if the SQL predicate ``violation`` is true; a null result passes."""

    number: str
    description: str
    violation: str


Rules = Sequence[QualityRule]

STANDARD_RULES: Rules = (
    QualityRule("1", "Date of birth is missing", "dob IS NULL"),
    QualityRule("2", "Drug is missing or blank", "drug IS NULL OR trim(drug) = ''"),
    QualityRule(
        "3",
        "Eligibility ends before it starts",
        "eligibility_end_date < eligibility_start_date",
    ),
    QualityRule(
        "3A",
        "Reported household is larger than validated",
        "patient_household_size_reported > patient_household_size_validated",
    ),
)

# Columns a vendor needs to find and fix a record: ids, demographics and financials.
DETAIL_COLUMNS = [
    "vendor_id",
    "patient_id",
    "case_id",
    "fname",
    "lname",
    "dob",
    "addr1",
    "patient_income_reported",
    "patient_household_size_reported",
    "patient_household_size_validated",
]


def apply_qc_rules(staged: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add ``broken_rules``, in the order of ``rules``, and ``qc_passed``: ``Y`` if none are violated, else ``N``."""
    if len({rule.number for rule in rules}) != len(rules) or not rules:
        raise ValueError(
            "give at least one quality rule, and a different number to each"
        )
    broken_rules = matching_labels(
        {rule.number: F.expr(rule.violation) for rule in rules}
    )
    qc_passed = F.when(F.size("broken_rules") == 0, "Y").otherwise("N")
    return staged.withColumn("broken_rules", broken_rules).withColumn(
        "qc_passed", qc_passed
    )


def split_by_result(qc_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``apply_qc_rules`` into passed and failed rows."""
    return qc_results.filter("qc_passed = 'Y'"), qc_results.filter("qc_passed = 'N'")


def qc_rule_history(
    qc_results: DataFrame, rules: Rules, loads: DataFrame | None = None
) -> DataFrame:
    """Return the ``count`` of violating rows per load and rule, including zeros, with the load's ``staged_rows``.

    Pass ``loads`` to include empty loads.
    """
    df = qc_results.select(*LOAD_KEY, "broken_rules")
    if loads is not None:
        df = df.unionByName(loads.select(*LOAD_KEY), allowMissingColumns=True)
    rule_counts = [
        F.struct(
            F.lit(rule.number).alias("qc_rule_no"),
            F.lit(rule.description).alias("qc_rule"),
            F.count_if(_violates_rule(rule)).alias("count"),
        )
        for rule in rules
    ]
    totals = df.groupBy(*LOAD_KEY).agg(
        F.array(*rule_counts).alias("per_rule"),
        F.count("broken_rules").alias("staged_rows"),
    )
    return totals.select(*LOAD_KEY, F.inline("per_rule"), "staged_rows")


def qc_exception_detail(qc_results: DataFrame) -> DataFrame:
    """Return one row per input row and violated rule."""
    return qc_results.select(
        *LOAD_KEY, F.explode("broken_rules").alias("qc_rule_no"), *DETAIL_COLUMNS
    )


def qc_count_delta(history: DataFrame, loads: DataFrame) -> DataFrame:
    """Compare each rule's count with the vendor's previous load; a decrease gives a negative ``difference``.

    ``loads`` provides the load order, as returned by ``number_loads``.
    """
    window = Window.partitionBy("vendor", "qc_rule_no").orderBy("load_no")
    previous_count = F.zeroifnull(F.sum("count").over(window.rangeBetween(-1, -1)))
    return (
        history.join(loads, LOAD_KEY)
        .select(
            *LOAD_KEY,
            "qc_rule_no",
            "qc_rule",
            "count",
            previous_count.alias("last_load_count")
        )
        .withColumn("difference", F.col("count") - F.col("last_load_count"))
    )


def qc_new_exceptions(detail: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the cases from ``qc_exception_detail`` that had no exception in their vendor's previous load.

    ``loads`` provides the load order, as returned by ``number_loads``, and must include loads without exceptions.
    """
    failing_cases = (
        detail.filter("case_id IS NOT NULL")
        .join(loads, LOAD_KEY)
        .groupBy("case_id", *LOAD_KEY, "load_no")
        .agg(F.sort_array(F.collect_set("qc_rule_no")).alias("broken_rules"))
    )
    last_failed = F.lag("load_no").over(
        Window.partitionBy("case_id", "vendor").orderBy("load_no")
    )
    return (
        failing_cases.withColumn("last_failed", last_failed)
        .filter("last_failed IS DISTINCT FROM load_no - 1")
        .select(*LOAD_KEY, "case_id", "broken_rules")
    )


def qc_remediation(qc_results: DataFrame, rules: Rules) -> DataFrame:
    """For each load and rule, count the cases that violated it in the vendor's previous load, by current status.

    A lower violation count can mean that cases were ``remediated``, or just dropped from the extract (``vanished``).
    """
    loads = number_loads(qc_results)
    violation_entries = [
        (F.lit(rule.number), F.bool_or(_violates_rule(rule))) for rule in rules
    ]
    cases = (
        qc_results.filter("case_id IS NOT NULL")
        .join(loads, LOAD_KEY)
        .groupBy("vendor", "case_id", "load_no")
        .agg(
            F.create_map(
                *[column for entry in violation_entries for column in entry]
            ).alias("breaks")
        )
    )
    window = Window.partitionBy("case_id", "vendor").orderBy("load_no")
    next_load_no = F.col("load_no") + 1
    with_next_load = cases.select(
        "vendor",
        next_load_no.alias("next_no"),
        "breaks",
        F.when(
            F.lead("load_no").over(window) == next_load_no,
            F.lead("breaks").over(window),
        ).alias("next"),
    )
    still_failing = F.expr("next[qc_rule_no]")
    status_counts = (
        with_next_load.select(
            "vendor",
            "next_no",
            "next",
            F.explode("breaks").alias("qc_rule_no", "broken"),
        )
        .filter("broken")
        .groupBy("vendor", F.col("next_no").alias("load_no"), "qc_rule_no")
        .agg(
            F.count("*").alias("prior_cases"),
            F.count_if(still_failing).alias("still_failing"),
            F.count_if(~still_failing).alias("remediated"),
            F.count_if(still_failing.isNull()).alias("vanished"),
        )
    )
    rule_numbers = F.lit([rule.number for rule in rules])
    load_rule_pairs = loads.filter("load_no > 1").withColumn(
        "qc_rule_no", F.explode(rule_numbers)
    )
    count_cols = ["prior_cases", "still_failing", "remediated", "vanished"]
    return (
        status_counts.join(loads, ["vendor", "load_no"])
        .unionByName(load_rule_pairs, allowMissingColumns=True)
        .groupBy(*LOAD_KEY, "qc_rule_no")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols])
    )


def _violates_rule(rule: QualityRule) -> Column:
    return F.array_contains("broken_rules", rule.number)
