"""Find the matched patient for each duplicate-identity hit without generating all matching pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.detectors.base import Threshold
from casemart.operators.detectors.identity import (
    NAME_KEY,
    find_similar_surnames,
    select_matchable_rows,
)
from casemart.operators.skew import lookup_join, salted_join
from casemart.sources.scratch import materialize

# Maximum edit distance between matching surnames.
MAX_DISTANCE = 2

# Sort key that ranks the closest match first. Null case ids sort last.
_MATCH_SORT_KEY = """struct(lname_dist, leader.patient_id AS matched_patient_id, leader.case_id IS NULL AS unnamed,
    leader.case_id AS matched_case_id, matched_lname)"""
_MATCH_COLUMNS = [
    "patient_id",
    "dob",
    "lname",
    "matched_patient_id",
    "matched_case_id",
    "matched_lname",
    "lname_dist",
]


def closest_matches(
    active: DataFrame, max_distance: Threshold = MAX_DISTANCE
) -> DataFrame:
    """Return the closest fuzzy match for each case that has one, with the birth date and both patients and surnames.

    Matches are ranked by edit distance, then by matched patient id, case id and surname. The closest match is always
    one of the two lowest patient ids for a surname, so only those two are kept as candidates.
    """
    rows = select_matchable_rows(active, "case_id")
    return _select_closest_per_case(
        _join_best_match(rows, _build_name_links(rows, max_distance))
    )


def identity_match_evidence(
    active: DataFrame, max_distance: Threshold = 2
) -> DataFrame:
    """Return ``closest_matches`` with an exact distinct count of ``matched_patients`` across each case's rows."""
    rows = select_matchable_rows(active, "case_id")
    links = materialize(_build_name_links(rows, max_distance))
    matched = materialize(_join_best_match(rows, links).distinct())
    return _select_closest_per_case(matched).join(
        _count_matched_patients(matched, links), "case_id"
    )


def _build_name_links(rows: DataFrame, max_distance: Threshold) -> DataFrame:
    """Link each name to its matching surnames, including itself if shared, and their two lowest-id patients."""
    patient_names = rows.groupBy(*NAME_KEY, "patient_id").agg(
        F.min("case_id").alias("case_id")
    )
    patient_rank = F.row_number().over(
        Window.partitionBy(*NAME_KEY).orderBy("patient_id")
    )
    top_two_by_name = (
        patient_names.withColumn("place", patient_rank)
        .filter("place <= 2")
        .groupBy(*NAME_KEY)
    )
    candidate = F.struct("patient_id", "case_id")
    names = materialize(
        top_two_by_name.agg(
            F.array_distinct(F.array(F.min(candidate), F.max(candidate))).alias(
                "leaders"
            )
        )
    )
    exact_matches = names.filter("size(leaders) > 1").selectExpr(
        *NAME_KEY, "lname AS matched_lname", "0 AS lname_dist", "leaders"
    )
    fuzzy_matches = find_similar_surnames(names, ["dob"], max_distance)
    links = exact_matches.union(
        fuzzy_matches.select(
            *NAME_KEY, "matched_lname", "lname_dist", "matched_leaders"
        )
    )
    return links.filter(F.col("lname_dist") <= F.lit(max_distance))


def _join_best_match(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Add each row's closest ``match``, falling back to the next patient on a self-match, and drop unmatched rows."""
    candidates = links.withColumn("leader", F.explode("leaders")).selectExpr(
        *NAME_KEY, f"{_MATCH_SORT_KEY} AS offer"
    )
    top_candidates = (
        candidates.withColumn(
            "first", F.min("offer").over(Window.partitionBy(*NAME_KEY))
        )
        .groupBy(*NAME_KEY, "first")
        .agg(
            F.expr(
                "min(offer) FILTER (WHERE offer.matched_patient_id <> first.matched_patient_id) AS second"
            )
        )
    )
    match_expr = "if(first.matched_patient_id <> patient_id, first, second) AS match"
    return (
        lookup_join(rows, top_candidates, NAME_KEY)
        .selectExpr(*rows.columns, match_expr)
        .filter("match IS NOT NULL")
    )


def _select_closest_per_case(matched: DataFrame) -> DataFrame:
    by_case = matched.filter("case_id IS NOT NULL").groupBy("case_id")
    closest = by_case.agg(
        F.min(F.struct("match.*", "patient_id", "lname", "dob")).alias("pair")
    )
    return closest.select("case_id", *[f"pair.{name}" for name in _MATCH_COLUMNS])


def _count_matched_patients(matched: DataFrame, links: DataFrame) -> DataFrame:
    """Count matched patients per case. A case's own patient counts only if another patient on that case matches it.

    Cases with the same name set match the same patients, and patients with the same name set match the same cases.
    Only distinct name sets are therefore joined, regardless of how many cases or patients share a name.
    """
    patient_names = matched.select(*NAME_KEY, "patient_id").distinct()
    case_rows = matched.filter("case_id IS NOT NULL").drop("match")
    name_lookup = (
        links.select(*NAME_KEY, "matched_lname")
        .union(patient_names.select(*NAME_KEY, "lname"))
        .distinct()
    )

    def expand_to_matched_names(df: DataFrame) -> DataFrame:
        return lookup_join(df, name_lookup, NAME_KEY).withColumn(
            "lname", F.col("matched_lname")
        )

    case_hashes, case_name_sets = _hash_name_sets(case_rows, "case_id", "asking")
    patient_hashes, patient_name_sets = _hash_name_sets(
        patient_names, "patient_id", "bearing"
    )
    hash_pairs = (
        salted_join(
            expand_to_matched_names(case_name_sets), patient_name_sets, NAME_KEY
        )
        .select("asking", "bearing")
        .distinct()
    )
    match_counts = (
        lookup_join(hash_pairs, patient_hashes.groupBy("bearing").count(), ["bearing"])
        .groupBy("asking")
        .sum("count")
    )

    case_patients = case_rows.select("case_id", "patient_id").distinct()
    multi_patient_rows = case_rows.join(
        case_patients.groupBy("case_id").count().filter("count > 1"),
        "case_id",
        "left_semi",
    )
    self_matches = case_patients.join(
        _find_within_case_matches(
            multi_patient_rows,
            expand_to_matched_names(multi_patient_rows),
            patient_names,
        ),
        case_patients.columns,
        "left_anti",
    )

    partial_counts = (
        lookup_join(case_hashes, match_counts, ["asking"])
        .drop("asking")
        .union(self_matches.select("case_id", F.lit(-1)))
    )
    return (
        partial_counts.toDF("case_id", "patients")
        .groupBy("case_id")
        .agg(F.sum("patients").alias("matched_patients"))
    )


def _find_within_case_matches(
    case_rows: DataFrame, matched_names: DataFrame, patient_names: DataFrame
) -> DataFrame:
    """Find patients with a name that is matched by another patient's row on the same case.

    A single id can have very many names, so each case-patient pair is first joined to the side with fewer names.
    """
    patient_id_bounds = F.min("patient_id").alias("low"), F.max("patient_id").alias(
        "high"
    )
    case_matches = materialize(
        matched_names.groupBy("case_id", *NAME_KEY).agg(*patient_id_bounds)
    )
    pairs = case_rows.select("case_id", "patient_id").distinct()
    for names, id_col in ((case_matches, "case_id"), (patient_names, "patient_id")):
        pairs = lookup_join(
            pairs,
            names.groupBy(id_col).agg(F.count("*").alias(f"{id_col}_names")),
            [id_col],
        )
    pairs = materialize(pairs)
    patient_side_smaller = F.col("patient_id_names") <= F.col("case_id_names")
    by_patient = (
        pairs.filter(patient_side_smaller)
        .join(patient_names, "patient_id")
        .join(case_matches, ["case_id", *NAME_KEY])
    )
    by_case = (
        pairs.filter(~patient_side_smaller)
        .join(case_matches, "case_id")
        .join(patient_names, ["patient_id", *NAME_KEY])
    )
    return by_patient.unionByName(by_case).filter(
        "low <> patient_id OR high <> patient_id"
    )


def _hash_name_sets(
    df: DataFrame, id_col: str, hash_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return a 128-bit hash of the name set for each ``id_col`` value, and a mapping from each hash to its names."""
    distinct_names = df.select(id_col, *NAME_KEY).distinct()
    set_hash = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), *NAME_KEY)) for seed in range(2)]
    )
    hashes = materialize(distinct_names.groupBy(id_col).agg(set_hash.alias(hash_col)))
    return (
        hashes,
        lookup_join(distinct_names, hashes, [id_col])
        .select(hash_col, *NAME_KEY)
        .distinct(),
    )
