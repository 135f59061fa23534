"""Scoring rule ids, default points, and settings read from a config table."""

import json
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.bounded import collect_small
from casemart.operators.detectors import contacts, income

ACTIVE_CONFIG = "v1"

# Default points by rule id. Zero-point rules still count as fired and contribute to corroboration.
DEFAULT_POINTS = {
    "B-001": 10,  # many cases at one address
    "B-002": 10,  # many cases sharing a phone number
    "B-003": 0,  # correctional facility
    "R-100": 25,  # one person under several ids
    "R-110": 25,  # contact shared across many surnames
    "R-120": 25,  # reported vs. validated income mismatch
    "R-121": 25,  # income bunching just below the cutoff
    "R-122": 15,  # large assets
    "R-200": 15,  # prescriber volume
    "R-210": 20,  # office contact shared by many prescribers
    "R-220": 0,  # prescriber at the patient's address
    "R-300": 10,  # implausible geography
    "R-310": 20,  # drug shipped to a different location
    "R-401": 40,  # determined before receipt
    "R-402": 10,  # shipped too soon
    "R-403": 20,  # shipped after eligibility ended
    "R-404": 0,  # inverted eligibility dates
    "R-410": 0,  # overlapping eligibility
    "R-500": 25,  # insured during assistance
    "R-510": 10,  # fake phone number
}


class RuleSetting(NamedTuple):
    """A rule's points and primary threshold. A threshold of None uses the detector's default."""

    points: int = 0
    threshold: Decimal | None = None


Settings = Mapping[str, RuleSetting]

DEFAULT_SETTINGS: Settings = {
    rule_id: RuleSetting(points) for rule_id, points in DEFAULT_POINTS.items()
}


class DetectorLimits(NamedTuple):
    """Detector limits that can be configured in addition to each rule's primary threshold."""

    net_worth_fpl_cutoff: Decimal = Decimal(income.FPL_CUTOFF)
    income_ratio: Decimal = income.INCOME_RATIO
    shared_email_patients: Decimal = Decimal(contacts.SHARED_EMAIL_PATIENTS)
    shared_phone_surnames: Decimal = Decimal(contacts.SHARED_PHONE_SURNAMES)
    facility_keywords: Sequence[str] = contacts.FACILITY_KEYWORDS

    @classmethod
    def from_text(cls, values: Mapping[str, str]) -> "DetectorLimits":
        """Parse limits from JSON numbers, or a JSON list for the keywords. Raises ``ValueError`` for anything else."""
        limits = {}
        for name, raw_value in values.items():
            if name not in cls._fields:
                raise ValueError(
                    f"no limit is named {name!r}; there are {', '.join(cls._fields)}"
                )
            value = limits[name] = json.loads(
                raw_value, parse_float=Decimal, parse_int=Decimal
            )
            is_keyword_list = isinstance(value, list) and all(
                isinstance(word, str) and word for word in value
            )
            if not (
                is_keyword_list
                if name == "facility_keywords"
                else isinstance(value, Decimal)
            ):
                raise ValueError(f"{raw_value} is no value for {name}")
        return cls(**limits)


def read_configs(config: DataFrame) -> dict[str, dict[str, RuleSetting]]:
    """Read a config table into settings keyed by config name and rule id. Null points default to 0."""
    configs: dict[str, dict[str, RuleSetting]] = {}
    for row in collect_small(config, "rule settings"):
        configs.setdefault(row.config_name, {})[row.rule_id] = RuleSetting(
            row.points or 0, row.threshold
        )
    return configs


def read_settings(config: DataFrame, name: str = ACTIVE_CONFIG) -> Settings:
    """Read the rule settings of the named config."""
    return read_configs(config.filter(F.col("config_name") == name)).get(name, {})
