"""Map rules to detectors and generate flags: ``(case_id, rule_id, points, evidence, scored_at)``."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.literals import typed_literal
from casemart.operators.detectors import (
    contacts,
    geography,
    income,
    insurance,
    matches,
    prescribers,
    timelines,
)
from casemart.operators.detectors.base import RowDetector, Threshold, explode_structs
from casemart.operators.findings import (
    GroupRules,
    GroupSearch,
    RowRules,
    as_json,
    case_findings,
    group_findings,
    group_hits,
    member_findings,
    normalized_base,
    row_findings,
)
from casemart.operators.rules import DetectorLimits, RuleSetting, Settings
from casemart.session import CODEGEN_SETTINGS, run_concurrently, session_settings
from casemart.sources.scratch import materialize

Config = tuple[Settings, DetectorLimits]

TUNABLE_ROW_RULES = {
    "R-120": income.income_divergence,
    "R-122": income.net_worth_conflict,
    "R-402": timelines.rapid_ship,
}

RULE_SETS = ("rows", "groups", "identity", "context")

# Columns required by the cross-row rules, in addition to the group rule identifiers.
_COMPARED_COLUMNS = (
    "case_id",
    "patient_id",
    "dob",
    "lname",
    "addr1",
    "addr_zip",
    "addr_state",
    "md_npi",
    "md_state",
    geography.SHIP_TO,
    "patient_fpl_reported",
    "eligibility_start_date",
    "eligibility_end_date",
)


class KnownFindings(NamedTuple):
    """An extract's precomputed findings for given settings and limits, keyed by rule set, one per case and rule."""

    settings: Settings
    limits: DetectorLimits
    by_rule_set: Mapping[str, DataFrame]

    def hold_under(self, settings: Settings, limits: DetectorLimits) -> bool:
        """Return whether these findings are still valid for ``settings`` and ``limits``. Points are ignored."""
        rule_ids = {*settings, *self.settings}
        return limits == self.limits and all(
            _threshold_args(rule_id, settings)
            == _threshold_args(rule_id, self.settings)
            for rule_id in rule_ids
        )


def timeline_rules(settings: Settings) -> RowRules:
    """Return the four date detectors with their rule ids."""
    return [
        ("R-401", timelines.determined_before_receipt()),
        _build_configured_detector("R-402", timelines.rapid_ship, settings),
        ("R-403", timelines.ship_after_eligibility()),
        ("R-404", timelines.inverted_eligibility()),
    ]


def row_rules(
    settings: Settings, limits: DetectorLimits = DetectorLimits()
) -> RowRules:
    """Return the detectors for rules that evaluate each row independently, with their rule ids."""
    return [
        ("B-003", contacts.facility_keyword_match(limits.facility_keywords)),
        _build_configured_detector(
            "R-120", income.income_divergence, settings, ratio=limits.income_ratio
        ),
        _build_configured_detector(
            "R-122",
            income.net_worth_conflict,
            settings,
            cutoff=limits.net_worth_fpl_cutoff,
        ),
        ("R-220", prescribers.prescriber_address_collision()),
        *timeline_rules(settings),
        ("R-500", insurance.insurance_overlap()),
        ("R-500", insurance.payer_flag_conflict()),
        ("R-510", contacts.degenerate_phones()),
        ("R-510", contacts.sequential_phones()),
    ]


def network_rules(settings: Settings) -> GroupRules:
    """Return the group detectors that flag an address or prescriber office, with their rule ids."""
    return [
        _build_configured_detector("R-110", contacts.address_rings, settings),
        _build_configured_detector("R-210", prescribers.office_contact_reuse, settings),
        _build_configured_detector(
            "R-300", prescribers.prescriber_state_spread, settings
        ),
        _build_configured_detector("R-310", geography.ship_to_clusters, settings),
    ]


def group_rules(
    settings: Settings, limits: DetectorLimits = DetectorLimits()
) -> GroupRules:
    """Return all detectors that count distinct values per identifier, with their rule ids."""
    return [
        _build_configured_detector("B-001", contacts.address_clusters, settings),
        _build_configured_detector("B-002", contacts.phone_clusters, settings),
        ("R-100", contacts.shared_emails(limits.shared_email_patients)),
        ("R-100", contacts.shared_phones(limits.shared_phone_surnames)),
        _build_configured_detector("R-110", contacts.phone_rings, settings),
        _build_configured_detector("R-110", contacts.email_rings, settings),
        *network_rules(settings),
    ]


def detect_all(
    active: DataFrame,
    zip_states: DataFrame,
    settings: Settings,
    limits: DetectorLimits,
    scored_at: datetime,
    write: Callable[[str, DataFrame], object],
    cached: KnownFindings | None = None,
) -> None:
    """Write one flag per case and triggered rule, keeping one of the rule's findings as evidence.

    ``RULE_SETS`` are disjoint, so ``write`` is called with each set's name and flags as soon as they are ready.
    The extract is scanned twice: once for the row rules and once to build the narrow table shared by all others.
    If the ``cached`` findings are still valid, both scans are skipped and only points and timestamps are added.
    """

    def write_flags(rule_set: str, findings: DataFrame) -> None:
        write(rule_set, findings_to_flags(findings, settings, F.lit(scored_at)))

    spark = active.sparkSession
    with session_settings(spark, CODEGEN_SETTINGS):
        if cached is not None and cached.hold_under(settings, limits):
            run_concurrently(
                spark,
                *[
                    partial(write_flags, rule_set, cached.by_rule_set[rule_set])
                    for rule_set in RULE_SETS
                ],
            )
        else:
            _run_detectors(active, zip_states, [(settings, limits)], write_flags)


def detect_for_configs(
    active: DataFrame, zip_states: DataFrame, *configs: Config
) -> list[KnownFindings]:
    """Return the findings ``detect_all`` would produce for each config, running the detectors only once."""
    findings: dict[str, Sequence[DataFrame]] = {}

    def store_findings(rule_set: str, *by_config: DataFrame) -> None:
        findings[rule_set] = by_config

    with session_settings(active.sparkSession, CODEGEN_SETTINGS):
        _run_detectors(active, zip_states, configs, store_findings)
    return [
        KnownFindings(*config, {name: findings[name][i] for name in RULE_SETS})
        for i, config in enumerate(configs)
    ]


def findings_to_flags(
    findings: DataFrame, settings: Settings, scored_at: Column
) -> DataFrame:
    """Convert findings to flags by adding rule points and ``scored_at``. Unconfigured rules score 0."""
    points_by_rule = typed_literal(
        {rule_id: setting.points for rule_id, setting in settings.items()},
        "map<string,int>",
    )
    points = F.zeroifnull(F.try_element_at(points_by_rule, F.col("rule_id")))
    return findings.select(
        "case_id",
        "rule_id",
        points.alias("points"),
        "evidence",
        scored_at.alias("scored_at"),
    )


def emit_flags(
    active: DataFrame,
    detector: RowDetector,
    rule_id: str,
    points: int,
    scored_at: datetime,
) -> DataFrame:
    """Return one flag per row matched by ``detector``, without deduplicating."""
    findings = active.filter(detector.condition).select(
        "case_id",
        F.lit(rule_id).alias("rule_id"),
        as_json(detector.evidence).alias("evidence"),
    )
    return findings_to_flags(findings, {rule_id: RuleSetting(points)}, F.lit(scored_at))


def hits_to_cases(active: DataFrame, settings: Settings) -> DataFrame:
    """Return the cases linked to each flagged address, prescriber, office contact and ship-to address.

    ``group_size`` is the size of the rule's largest group containing the case.
    """
    findings = group_findings(
        active, network_rules(settings), [_prescriber_volume_search(settings)]
    )
    return findings.groupBy("case_id", "rule_id").agg(
        F.max("group_size").alias("group_size")
    )


def compare_configs(active: DataFrame, configs: Mapping[str, Settings]) -> DataFrame:
    """Return the cases that each config's tunable row rules would flag, with their points, in one scan."""
    hit_schema = "struct<config_name:string,rule_id:string,points:int>"
    hit_exprs = [
        F.when(
            factory(*_threshold_args(rule_id, settings)).condition,
            F.struct(F.lit(name), F.lit(rule_id), F.lit(settings[rule_id].points)).cast(
                hit_schema
            ),
        )
        for name, settings in configs.items()
        for rule_id, factory in TUNABLE_ROW_RULES.items()
        if rule_id in settings
    ]
    hits = explode_structs(
        active.filter("case_id IS NOT NULL"),
        hit_exprs or [F.lit(None).cast(hit_schema)],
        "case_id",
    )
    return (
        hits.filter("rule_id IS NOT NULL")
        .select("config_name", "rule_id", "case_id", "points")
        .distinct()
    )


def _run_detectors(
    active: DataFrame,
    zip_states: DataFrame,
    configs: Sequence[Config],
    callback: Callable[..., object],
) -> None:
    """Invoke ``callback`` with each rule set's name, followed by one findings DataFrame per config.

    Cross-row comparisons run once with the loosest thresholds, and the results are then filtered per config.
    """

    def materialize_if_reused(df: DataFrame) -> DataFrame:
        return materialize(df) if len(configs) > 1 else df

    def merge_findings(*findings: DataFrame) -> DataFrame:
        combined = reduce(
            DataFrame.union,
            [df.select("case_id", "rule_id", "evidence") for df in findings],
        )
        return (
            combined.filter("case_id IS NOT NULL")
            .groupBy("case_id", "rule_id")
            .agg(F.min("evidence").alias("evidence"))
        )

    def run_row_rules() -> None:
        rules = [
            (*rule, F.lit(i).alias("config"))
            for i in config_indices
            for rule in row_rules(*configs[i])
        ]
        findings = materialize_if_reused(row_findings(active, rules))
        callback(
            "rows",
            *[
                merge_findings(findings.filter(F.col("config") == i))
                for i in config_indices
            ],
        )

    def run_context_rules(base: DataFrame) -> None:
        cutoffs = _thresholds_by_config("R-121", configs, income.FPL_CUTOFF)
        near_cutoffs = materialize_if_reused(income.filter_near_cutoffs(base, cutoffs))
        bunching_hits = [
            income.fpl_bunching_cases(near_cutoffs, cutoff) for cutoff in cutoffs
        ]
        overlaps = case_findings(
            "R-410",
            "eligibility_overlaps",
            materialize_if_reused(timelines.count_overlaps(base).drop("copies")),
        )
        callback(
            "context",
            *[
                merge_findings(
                    case_findings("R-121", "fpl_bunching_cases", df), overlaps
                )
                for df in bunching_hits
            ],
        )

    def run_identity_rules(
        base: DataFrame,
        base_rules: GroupRules,
        hits: DataFrame,
        fuzzy_matches: DataFrame,
    ) -> None:
        contact_identifiers = [
            detector.identifier
            for rule_id, detector in base_rules
            if rule_id == "R-100"
        ]
        contact_findings = materialize_if_reused(
            member_findings(base, hits.filter("rule_id = 'R-100'"), contact_identifiers)
        )
        # The closest match has the minimum distance, so a stricter threshold keeps either that match or none.
        best_matches = materialize_if_reused(fuzzy_matches)
        matches_by_config = [
            best_matches.filter(F.col("lname_dist") <= F.lit(distance))
            for distance in max_distances
        ]
        match_findings = [
            case_findings("R-100", "identity_pairs", df) for df in matches_by_config
        ]
        callback(
            "identity",
            *[
                merge_findings(match_findings[i], contact_findings.filter(f"hit_{i}"))
                for i in config_indices
            ],
        )

    def run_group_rules(
        base: DataFrame, base_rules: GroupRules, hits: DataFrame
    ) -> None:
        identifiers = [
            *(detector.identifier for _, detector in base_rules),
            prescribers.prescriber(),
        ]
        members = materialize_if_reused(
            member_findings(base, hits.filter("rule_id <> 'R-100'"), identifiers)
        )
        geo_findings = materialize_if_reused(_row_level_findings(base, zip_states))
        callback(
            "groups",
            *[
                merge_findings(members.filter(f"hit_{i}"), geo_findings)
                for i in config_indices
            ],
        )

    def run_identity_and_group_rules(base: DataFrame, base_rules: GroupRules) -> None:
        fuzzy_matches, hits = run_concurrently(
            spark,
            lambda: matches.closest_matches(base, max(max_distances)),
            lambda: _hits_by_config(base, base_rules, configs).drop("group_size"),
        )
        run_concurrently(
            spark,
            lambda: run_identity_rules(base, base_rules, hits, fuzzy_matches),
            lambda: run_group_rules(base, base_rules, hits),
        )

    def run_cross_row_rules() -> None:
        rule_variants = zip(*[group_rules(*config) for config in configs], strict=True)
        loosest_rules = [
            min(rules, key=lambda rule: rule[1].at_least) for rules in rule_variants
        ]
        base, base_rules = normalized_base(active, loosest_rules, _COMPARED_COLUMNS)
        run_concurrently(
            spark,
            lambda: run_identity_and_group_rules(base, base_rules),
            lambda: run_context_rules(base),
        )

    spark = active.sparkSession
    config_indices = range(len(configs))
    max_distances = _thresholds_by_config("R-100", configs, matches.MAX_DISTANCE)
    run_concurrently(spark, run_cross_row_rules, run_row_rules)


def _hits_by_config(
    base: DataFrame, loosest_rules: GroupRules, configs: Sequence[Config]
) -> DataFrame:
    """Return ``group_hits`` at the loosest thresholds, with ``hit_<i>`` marking groups that config i also matches."""
    min_cases = _thresholds_by_config("R-200", configs, prescribers.OUTLIER_CASES)
    volume_search = _prescriber_volume_search(
        {"R-200": RuleSetting(threshold=min(min_cases))}
    )
    if len(configs) == 1:
        return group_hits(base, loosest_rules, [volume_search]).withColumn(
            "hit_0", F.lit(True)
        )
    outliers = materialize(volume_search.find(base))
    # Percentile rank is monotonic in case count, so the rank cutoff can be expressed as a minimum count.
    (count_cutoff,) = (
        outliers.filter(F.col("pctl") >= prescribers.OUTLIER_RANK)
        .agg(F.min("cases"))
        .first()
    )

    def is_hit(index: int) -> Column:
        thresholds = {
            detector.name: float(detector.at_least)
            for _, detector in group_rules(*configs[index])
        }
        thresholds[volume_search.name] = float(
            min_cases[index]
            if count_cutoff is None
            else min(min_cases[index], count_cutoff)
        )
        detector_name = F.get_json_object("evidence", "$.detector")
        return F.col("group_size") >= F.try_element_at(
            typed_literal(thresholds, "map<string,double>"), detector_name
        )

    hits = group_hits(
        base, loosest_rules, [volume_search._replace(find=lambda _: outliers)]
    )
    return hits.withColumns({f"hit_{i}": is_hit(i) for i in range(len(configs))})


def _prescriber_volume_search(settings: Settings) -> GroupSearch:
    def find_outliers(active: DataFrame) -> DataFrame:
        return prescribers.prescriber_outliers(
            active, *_threshold_args("R-200", settings), also_count=[]
        )

    return GroupSearch(
        "R-200", "prescriber_outliers", prescribers.prescriber(), "cases", find_outliers
    )


def _row_level_findings(active: DataFrame, zip_states: DataFrame) -> DataFrame:
    """Return the row-level findings for rules that also have a group detector."""
    mismatches = row_findings(
        active,
        [
            ("R-300", geography.state_mismatch()),
            ("R-310", geography.ship_to_mismatch()),
        ],
    )
    zip_mismatches = geography.zip_state_mismatch(active, zip_states)
    return mismatches.union(
        case_findings("R-300", "zip_state_mismatch", zip_mismatches)
    )


def _threshold_args(rule_id: str, settings: Settings) -> tuple:
    """Return the rule's threshold as positional detector arguments, or an empty tuple if it is not configured."""
    threshold = settings.get(rule_id, RuleSetting()).threshold
    return () if threshold is None else (threshold,)


def _thresholds_by_config(
    rule_id: str, configs: Sequence[Config], default: Threshold
) -> list[Threshold]:
    """Return the rule's threshold for each config, falling back to the detector's ``default``."""
    thresholds = [
        settings.get(rule_id, RuleSetting()).threshold for settings, _ in configs
    ]
    return [default if threshold is None else threshold for threshold in thresholds]


def _build_configured_detector(
    rule_id: str, factory: Callable, settings: Settings, **extra_limits: Decimal
) -> tuple:
    return rule_id, factory(*_threshold_args(rule_id, settings), **extra_limits)
