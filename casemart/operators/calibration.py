"""Backtest rules, tiers and thresholds against investigation outcomes."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.bounded import collect_small, create_local_df
from casemart.operators.rules import DEFAULT_POINTS, Settings
from casemart.operators.scoring import AUDITED_TIERS, score_to_tier
from casemart.schemas import DOUBLE, INT, LONG, TEXT, schema

CANDIDATE_GAPS = (0, 25, 50, 75, 100, 150)

WEIGHTS_SCHEMA = schema(
    rule_id=TEXT,
    labelled_cases=LONG,
    confirmed_cases=LONG,
    rule_precision=DOUBLE,
    old_points=INT,
    new_points=INT,
)


def case_labels(outcomes: DataFrame) -> DataFrame:
    """Return the ``label`` and latest decision date for each case.

    The label is true if any outcome confirms fraud, false if all decided outcomes clear it, and null if undecided.
    """
    return outcomes.groupBy("case_id").agg(
        _label(), F.max("decided_on").alias("decided_on")
    )


def rule_precision(flags: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each rule's precision: the fraction of its flagged, labelled cases that were confirmed as fraud."""
    flagged = (
        flags.select("case_id", "rule_id")
        .distinct()
        .join(case_labels(outcomes), "case_id", "left")
    )
    counts = flagged.groupBy("rule_id").agg(
        F.count("case_id").alias("flagged_cases"),
        F.count("label").alias("labelled_cases"),
        F.count_if("label").alias("confirmed_cases"),
    )
    return _with_precision(counts)


def rule_contribution(flags: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count each rule's audited cases, the ``decisive_cases`` that would not be audited without it, and their
    outcomes. This shows the work saved and the fraud missed if the rule were retired.

    Flags are pre-aggregated by case and rule, so each window partition has at most one row per rule.
    """
    rule_points = (
        flags.filter("case_id IS NOT NULL")
        .groupBy("case_id", "rule_id")
        .agg(F.sum("points").alias("share"))
    )
    score = F.sum("share").over(Window.partitionBy("case_id"))
    is_audited = score_to_tier("score").isin(AUDITED_TIERS)
    is_decisive = is_audited & ~score_to_tier("without").isin(AUDITED_TIERS)
    return (
        rule_points.withColumns({"score": score, "without": score - F.col("share")})
        .join(case_labels(outcomes), "case_id", "left")
        .groupBy("rule_id")
        .agg(
            F.count_if(is_audited).alias("audited_cases"),
            F.count_if(is_decisive).alias("decisive_cases"),
            F.count_if(is_decisive & F.col("label")).alias("decisive_confirmed"),
            F.count_if(is_decisive & ~F.col("label")).alias("decisive_cleared"),
        )
    )


def reweight_rules(settings: Settings, precision: DataFrame) -> DataFrame:
    """Scale each configured rule's points by the ratio of its precision to the overall precision.

    Rules with no labelled cases keep their points. ``precision`` has only one row per rule, so it is collected and
    the scaling uses exact fractions, rounded half away from zero.
    """
    counts_by_rule = {
        row.rule_id: (row.labelled_cases, row.confirmed_cases)
        for row in collect_small(precision, "rules")
    }
    total_labelled = sum(labelled for labelled, _ in counts_by_rule.values())
    total_confirmed = sum(confirmed for _, confirmed in counts_by_rule.values())
    weights = []
    for rule_id, (points, _) in sorted(settings.items()):
        labelled, confirmed = counts_by_rule.get(rule_id, (0, 0))
        scaled = Fraction(points)
        if labelled and total_confirmed:
            scaled *= Fraction(confirmed, labelled) / Fraction(
                total_confirmed, total_labelled
            )
        new_points = int(scaled + Fraction(1 if scaled > 0 else -1, 2))
        weights.append(
            (
                rule_id,
                labelled,
                confirmed,
                confirmed / labelled if labelled else None,
                points,
                new_points,
            )
        )
    return create_local_df(precision.sparkSession, weights, WEIGHTS_SCHEMA)


def tier_shift(flags: DataFrame, outcomes: DataFrame, weights: DataFrame) -> DataFrame:
    """Count total and confirmed cases for each (old tier, new tier) transition under the new ``weights``."""
    scores = (
        flags.filter("case_id IS NOT NULL")
        .join(weights.select("rule_id", "new_points"), "rule_id", "left")
        .groupBy("case_id")
        .agg(
            F.sum("points").alias("old"),
            F.sum(F.coalesce("new_points", "points")).alias("new"),
        )
    )
    return (
        scores.join(case_labels(outcomes), "case_id", "left")
        .groupBy(
            score_to_tier("old").alias("old_tier"),
            score_to_tier("new").alias("new_tier"),
        )
        .agg(F.count("*").alias("cases"), F.count_if("label").alias("confirmed_cases"))
    )


def false_positive_rate(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the fraction of reviewed cases with no confirmed fraud for each scorecard tier."""
    return (
        scores.filter("case_id IS NOT NULL")
        .join(case_labels(outcomes), "case_id", "left")
        .groupBy("tier")
        .agg(
            F.count("*").alias("cases"),
            F.count("label").alias("reviewed"),
            F.count_if(~F.col("label")).alias("false_positives"),
        )
        .withColumn("false_positive_rate", F.try_divide("false_positives", "reviewed"))
    )


def evidence_threshold_backtest(
    flags: DataFrame, outcomes: DataFrame, gaps: Sequence[int] = CANDIDATE_GAPS
) -> DataFrame:
    """Backtest the income rule's precision at each candidate FPL gap threshold, using its logged evidence."""
    value_sql = "try_variant_get(parsed, '$.{}', 'decimal(37,18)')"
    is_numeric_sql = "schema_of_variant(try_variant_get(parsed, '$.{}', 'variant')) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    validated, reported = (
        f"if({is_numeric_sql.format(key)}, {value_sql.format(key)}, NULL)"
        for key in ("fpl_validated", "fpl_reported")
    )
    max_gaps = (
        flags.filter("rule_id = 'R-120' AND case_id IS NOT NULL")
        .select("case_id", F.try_parse_json("evidence").alias("parsed"))
        .groupBy("case_id")
        .agg(F.expr(f"max({validated} - {reported}) AS gap"))
        .join(case_labels(outcomes), "case_id", "left")
    )
    threshold_aggs = [
        F.expr(f"""struct({gap:d} AS min_gap, count_if(gap > {gap}) AS flagged_cases,
            count_if(gap > {gap} AND label IS NOT NULL) AS labelled_cases,
            count_if(gap > {gap} AND label) AS confirmed_cases)""") for gap in gaps
    ]
    return _with_precision(
        max_gaps.agg(F.array(*threshold_aggs).alias("trials")).select(
            F.inline("trials")
        )
    )


def flag_features(
    flags: DataFrame,
    outcomes: DataFrame,
    open_cases: DataFrame,
    rule_ids: Sequence[str] = tuple(DEFAULT_POINTS),
) -> DataFrame:
    """Build one row per closed case with its ``label`` and a 0/1 indicator per rule, such as ``r_120`` for R-120.

    A case is closed if it appears in ``flags``, or in ``outcomes`` but not in ``open_cases``. All three tables
    are unioned so that a single aggregation replaces a pivot and two joins.
    """
    sources = [
        flags.select("case_id", "rule_id"),
        outcomes.selectExpr("case_id", "confirmed", "false AS is_open"),
        open_cases.selectExpr("case_id", "true AS is_open"),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    rule_indicators = [
        F.max(F.equal_null("rule_id", F.lit(rule_id)))
        .cast("int")
        .alias(rule_id.lower().replace("-", "_"))
        for rule_id in rule_ids
    ]
    is_closed = F.expr("count(rule_id) > 0 OR NOT bool_or(is_open) AS closed")
    cases = (
        unioned.filter("case_id IS NOT NULL")
        .groupBy("case_id")
        .agg(*rule_indicators, _label(), is_closed)
    )
    return cases.filter("closed").drop("closed")


def _label() -> Column:
    return F.bool_or("confirmed").alias("label")


def _with_precision(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "rule_precision", F.try_divide("confirmed_cases", "labelled_cases")
    )
