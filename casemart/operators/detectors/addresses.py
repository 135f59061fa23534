"""Standardize addresses to detect fraud rings hidden by spelling variations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.literals import typed_literal
from casemart.functions.normalize import normalize_address, normalize_name
from casemart.operators.detectors.base import Threshold

# Postal abbreviations for common street address words.
ABBREVIATIONS = {
    "STREET": "ST",
    "ROAD": "RD",
    "AVENUE": "AVE",
    "LANE": "LN",
    "DRIVE": "DR",
    "COURT": "CT",
    "APARTMENT": "APT",
    "SUITE": "STE",
}


def standard_address(
    column: str, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """Normalize an address, abbreviating whole-word matches in any position."""
    abbreviation_map = typed_literal(dict(abbreviations), "map<string,string>")
    words = F.split(F.upper(column), "[^A-Z0-9]+")
    return F.array_join(
        F.transform(
            words,
            lambda word: F.coalesce(F.try_element_at(abbreviation_map, word), word),
        ),
        "",
    )


def standardize_addresses(
    active_cases: DataFrame,
    min_surnames: Threshold = 4,
    abbreviations: Mapping[str, str] = ABBREVIATIONS,
) -> DataFrame:
    """Count distinct spellings, surnames, patients and cases per standardized address and ZIP, and flag rings.

    A ring is hidden if no single spelling reaches ``min_surnames``. Blank addresses are skipped. All counts come
    from one scan, and values are deduplicated before an address's rows are shuffled to a single task.
    """
    address_key = ["addr_standard", "addr_zip"]
    measures = ["distinct_surnames", "distinct_patients", "cases"]
    normalized = active_cases.withColumns(
        {
            "addr_standard": standard_address("addr1", abbreviations),
            "written": normalize_address("addr1"),
            "surname": normalize_name("lname"),
        }
    )
    unpivoted = normalized.filter("written <> ''").selectExpr(
        *address_key,
        """stack(4, 'spelling', written, surname, 'distinct_surnames', NULL, surname,
            'distinct_patients', NULL, patient_id, 'cases', NULL, case_id) AS (measure, spelling, member)""",
    )

    def max_count(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("size")))

    counts = unpivoted.groupBy(*address_key, "measure", "spelling").agg(
        F.count_distinct("member").alias("size")
    )
    is_ring = max_count("distinct_surnames") >= F.lit(min_surnames)
    return counts.groupBy(*address_key).agg(
        F.count("spelling").alias("spellings"),
        *[max_count(measure).alias(measure) for measure in measures],
        is_ring.alias("is_ring"),
        (is_ring & (max_count("spelling") < F.lit(min_surnames))).alias("hidden_ring"),
    )
