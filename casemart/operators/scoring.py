"""Aggregate flags into risk scores, tiers and review queues."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions import bitsets
from casemart.operators.skew import lookup_join

# Minimum score for each tier above LOW.
TIER_FLOORS = {"CRITICAL": 60, "HIGH": 40, "MEDIUM": 20}
AUDITED_TIERS = ["CRITICAL", "HIGH"]


def score_to_tier(score_col: str) -> Column:
    """Map the score in ``score_col`` to its risk tier."""
    when_clauses = " ".join(
        f"WHEN `{score_col}` >= {floor} THEN '{tier}'"
        for tier, floor in TIER_FLOORS.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'LOW' END")


def scorecard(flags: DataFrame, known_rules: Collection[str] = ()) -> DataFrame:
    """Return each flagged case's total points, flag count, distinct rules and tier.

    Passing ``known_rules`` (at most 63) avoids sorting the flags, but a flag for any other rule then fails the job.
    """
    rules = (
        bitsets.collect_known_values("rule_id", known_rules)
        if known_rules
        else F.sort_array(F.collect_set("rule_id"))
    )
    totals = flags.groupBy("case_id").agg(
        F.sum("points").alias("risk_score"),
        F.count("*").alias("rules_fired"),
        rules.alias("rules"),
    )
    return totals.withColumn("tier", score_to_tier("risk_score"))


def merge_scorecards(scores: DataFrame) -> DataFrame:
    """Merge the rows of partial scorecards, each built from a disjoint subset of the flags."""
    totals = scores.groupBy("case_id").agg(
        F.sum("risk_score").alias("risk_score"),
        F.sum("rules_fired").alias("rules_fired"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("rules")))).alias(
            "rules"
        ),
    )
    return totals.withColumn("tier", score_to_tier("risk_score"))


def corroborate(
    scores: DataFrame, min_families: int = 3, factor: Decimal = Decimal("1.3")
) -> DataFrame:
    """Multiply the score by ``factor`` for cases flagged by at least ``min_families`` independent rule families.

    A family is the first three characters of a rule id. The result, ``adjusted_score``, is exact, not rounded.
    """
    family_count = F.expr(
        "bigint(size(array_distinct(transform(rules, id -> substring(id, 1, 3)))))"
    )
    multiplier = F.when(F.col("families") >= min_families, F.lit(factor)).otherwise(1)
    scale = max(-factor.as_tuple().exponent, 0)
    adjusted = (F.col("risk_score") * multiplier).cast(f"decimal({19 + scale},{scale})")
    return (
        scores.withColumn("families", family_count)
        .select(
            "case_id",
            "risk_score",
            "rules_fired",
            "rules",
            "families",
            adjusted.alias("adjusted_score"),
            "tier",
        )
        .withColumn("adjusted_tier", score_to_tier("adjusted_score"))
    )


def compare_scores(live: DataFrame, trial: DataFrame) -> DataFrame:
    """Compare two corroborated scorecards by case, returning both scores and tiers and the rules gained and lost."""

    def select_prefixed(scores: DataFrame, prefix: str) -> DataFrame:
        selected = scores.select("case_id", "adjusted_score", "adjusted_tier", "rules")
        return selected.toDF(
            "case_id", f"{prefix}_score", f"{prefix}_tier", f"{prefix}_rules"
        )

    before, after = (
        F.coalesce(name, F.array()) for name in ("live_rules", "trial_rules")
    )
    return (
        select_prefixed(live, "live")
        .join(select_prefixed(trial, "trial"), "case_id", "full")
        .withColumns(
            {
                "rules_gained": F.array_except(after, before),
                "rules_lost": F.array_except(before, after),
            }
        )
        .drop("live_rules", "trial_rules")
    )


def audit_queue(scores: DataFrame, tier_col: str = "tier") -> DataFrame:
    """Return the cases whose tier in ``tier_col`` requires a manual audit."""
    return scores.filter(F.isnotnull("case_id") & F.col(tier_col).isin(AUDITED_TIERS))


def with_evidence(queue: DataFrame, flags: DataFrame) -> DataFrame:
    """Join each queued case's scores to its flags, one row per flag. The number of flags per case is unbounded."""
    return lookup_join(flags, queue, ["case_id"])


def sample_medium_tier(
    scores: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample MEDIUM-tier cases for review. Sampling hashes the case id, so it is deterministic across reruns."""
    num_buckets = 1 << 32
    is_sampled = (
        F.pmod(F.xxhash64("case_id", F.lit(seed)), F.lit(num_buckets))
        < fraction * num_buckets
    )
    return scores.filter("case_id IS NOT NULL AND tier = 'MEDIUM'").filter(is_sampled)
