"""Detectors for duplicate identities (one person with several patient ids) and rings of connected patients.

Two patients are a fuzzy match if they have rows with the same birth date and surnames that share a Soundex code
and are within a maximum edit distance. Matching runs once per distinct birth date and surname, and patient
pairs are only generated by the functions that return them.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.normalize import (
    normalize_email,
    normalize_name,
    normalize_phone,
)
from casemart.functions.similarity import word_form
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.components import connected_components, link_members
from casemart.operators.detectors.base import Identifier, Threshold, explode_identifiers
from casemart.operators.detectors.contacts import email, genuine, home_address, phone
from casemart.operators.detectors.geography import SHIP_TO
from casemart.operators.detectors.timelines import eligibility_windows
from casemart.operators.intervals import count_overlaps_with_others
from casemart.operators.skew import lookup_join, salted_join
from casemart.operators.spelling_join import edit_distance_pairs
from casemart.operators.trigram_join import trigram_similar_pairs
from casemart.sources.scratch import materialize

NAME_KEY = ["dob", "lname"]

_HAS_IDENTITY_FIELDS = (
    "dob IS NOT NULL AND lname IS NOT NULL AND patient_id IS NOT NULL"
)


def select_matchable_rows(active: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``dob``, normalized ``lname``, ``patient_id`` and ``extra_cols`` from rows with all identity fields."""
    return active.filter(_HAS_IDENTITY_FIELDS).select(
        "dob", normalize_name("lname").alias("lname"), "patient_id", *extra_cols
    )


def find_similar_surnames(
    names: DataFrame, block_keys: list[str], max_distance: Threshold
) -> DataFrame:
    """Return pairs of different surnames in each block that fuzzy match, with their edit distance ``lname_dist``.

    ``names`` must be unique on ``block_keys`` and ``lname``. The right side's other columns are prefixed ``matched_``.
    """
    spellings = names.withColumn("sound", F.soundex("lname")).withColumnRenamed(
        "lname", "text"
    )
    pairs = edit_distance_pairs(
        spellings, [*block_keys, "sound"], max(math.floor(max_distance), 0)
    )
    return pairs.withColumnsRenamed(
        {"text": "lname", "matched_text": "matched_lname", "distance": "lname_dist"}
    )


def lookalike_names(active: DataFrame, max_distance: Threshold = 2) -> DataFrame:
    """Return the surname pairs per ``dob`` on which two different patients fuzzy match, in both directions.

    A surname matches itself if several patients share it. ``hub`` and ``matched_hub`` are the minimum patient
    ids for ``lname`` and ``matched_lname``.
    """
    return _link_names_in_block(select_matchable_rows(active), ["dob"], max_distance)


def corroborated_identities(
    active: DataFrame, max_distance: Threshold = 2
) -> DataFrame:
    """Return cases that share a phone, email or home address with a fuzzy match, listing the types in ``shared``.

    Blocking on both birth date and contact value avoids generating patient pairs. Placeholders are excluded.
    """
    identity_cols = [
        "case_id",
        "patient_id",
        "dob",
        normalize_name("lname").alias("lname"),
    ]
    contacts = explode_identifiers(
        active.filter(_HAS_IDENTITY_FIELDS),
        map(genuine, [phone(), email(), home_address()]),
        *identity_cols,
    )
    block_keys = ["dob", *Identifier.VALUE_FIELDS]
    linked_names = broadcast_if_small(
        _link_names_in_block(contacts, block_keys, max_distance).select(
            *block_keys, "lname"
        )
    )
    return (
        lookup_join(
            contacts.filter("case_id IS NOT NULL"),
            linked_names,
            linked_names.columns,
            "left_semi",
        )
        .groupBy("case_id", "patient_id")
        .agg(F.sort_array(F.collect_set("identifier")).alias("shared"))
    )


def identity_pairs(active: DataFrame, max_distance: Threshold = 2) -> DataFrame:
    """Return each pair of fuzzy-matched rows, lower patient id first, with phone and email match indicators.

    Rows are joined to distinct matching patients first and then to those patients' rows, so the cost scales with
    the output size: rows of the same patient are never compared with each other.
    """
    links = broadcast_if_small(
        lookalike_names(active, max_distance).drop("hub", "matched_hub")
    )
    contact_cols = [
        normalize_phone("phone_preferred").alias("phone"),
        normalize_email("email_addr").alias("email"),
    ]
    candidates = lookup_join(
        select_matchable_rows(active, "case_id", *contact_cols),
        links.select(*NAME_KEY),
        NAME_KEY,
        "left_semi",
    )
    # Add a unique row id so that the salted joins can distribute even exact duplicates across partitions.
    left = materialize(candidates.withColumn("row_no", F.monotonically_increasing_id()))
    right = left.toDF(
        *[name if name == "dob" else f"matched_{name}" for name in left.columns]
    )

    name_keys = ["dob", "matched_lname"]
    patient_keys = [*name_keys, "matched_patient_id"]
    patient_matches = salted_join(
        right.select(*patient_keys).distinct(),
        lookup_join(left, links, NAME_KEY),
        name_keys,
    )
    return salted_join(
        patient_matches.filter("patient_id < matched_patient_id"), right, patient_keys
    ).selectExpr(
        "case_id",
        "matched_case_id",
        *NAME_KEY,
        "matched_lname",
        "lname_dist",
        "phone = matched_phone AS phone_match",
        "email = matched_email AS email_match",
    )


def identity_clusters(active: DataFrame, max_distance: Threshold = 2) -> DataFrame:
    """Return each fuzzy-matched patient with the minimum patient id and size of its connected component."""
    links = broadcast_if_small(lookalike_names(active, max_distance))
    members = lookup_join(
        select_matchable_rows(active),
        links.select(*NAME_KEY, "hub").distinct(),
        NAME_KEY,
    )
    edges = (
        members.select("patient_id", "hub")
        .union(links.select("hub", "matched_hub"))
        .toDF("a", "b")
    )
    return connected_components(edges.filter("a > b")).toDF(
        "patient_id", "cluster_id", "cluster_size"
    )


def stitched_double_enrollment(active: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return cases whose eligibility overlaps that of another patient id in the same ``identity_clusters`` cluster."""
    windows = eligibility_windows(active).filter("case_id IS NOT NULL")
    cluster_windows = lookup_join(windows, broadcast_if_small(clusters), ["patient_id"])
    intervals = cluster_windows.withColumnsRenamed(
        {"cluster_id": "group", "patient_id": "owner", "case_id": "item"}
    )
    return count_overlaps_with_others(intervals).toDF(
        "cluster_id", "patient_id", "case_id", "overlapping_cases"
    )


def enrollment_rings(active: DataFrame, min_surnames: Threshold = 4) -> DataFrame:
    """Return the patients in each ring, a connected component with at least ``min_surnames`` distinct surnames.

    Shared addresses, phones and emails form the edges. Addresses without a ZIP and placeholder phones are excluded.
    """
    patient_rows = active.filter("patient_id IS NOT NULL")
    address = home_address()
    identifiers = [
        replace(address, present=address.present & F.isnotnull("addr_zip")),
        genuine(phone()),
        email(),
    ]
    memberships = explode_identifiers(
        patient_rows, identifiers, F.col("patient_id").alias("node")
    )
    edges = link_members(memberships, Identifier.VALUE_FIELDS)
    members = broadcast_if_small(
        connected_components(edges).toDF("patient_id", "ring_id", "ring_patients")
    )
    surnames = patient_rows.select(
        "patient_id", normalize_name("lname").alias("surname")
    )
    rings = (
        lookup_join(surnames, members, ["patient_id"])
        .groupBy("ring_id")
        .agg(F.count_distinct("surname").alias("ring_surnames"))
        .filter(F.col("ring_surnames") >= F.lit(min_surnames))
    )
    return lookup_join(members, rings, ["ring_id"])


def similar_names(active: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return patient pairs with the same birth date and similar full names, with their highest ``similarity``.

    Trigram similarity finds matches that Soundex misses, such as swapped first and last names or a changed initial.
    """
    full_name = word_form("concat_ws(' ', fname, lname)").alias("text")
    valid_rows = active.filter("dob IS NOT NULL AND patient_id IS NOT NULL")
    patient_names = materialize(
        valid_rows.select("dob", full_name, "patient_id")
        .filter("text <> ''")
        .distinct()
    )
    fuzzy_matches = trigram_similar_pairs(patient_names, ["dob"], threshold)
    exact_matches = (
        patient_names.groupBy("dob", "text")
        .count()
        .filter("count > 1")
        .selectExpr("dob", "text", "text", "1.0D")
    )
    links = broadcast_if_small(fuzzy_matches.union(exact_matches))
    join_keys = ["dob", "matched_text"]
    left = lookup_join(patient_names, links, ["dob", "text"])
    right = lookup_join(
        patient_names.toDF(*join_keys, "other"), links, join_keys, "left_semi"
    )
    pairs = salted_join(left, right, join_keys)
    return (
        pairs.filter(
            "patient_id < other OR (patient_id > other AND text <> matched_text)"
        )
        .selectExpr(
            "least(patient_id, other) AS low",
            "greatest(patient_id, other) AS high",
            "similarity",
        )
        .groupBy("low", "high")
        .max("similarity")
        .toDF("patient_id", "matched_patient_id", "similarity")
    )


def similar_addresses(active: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Return pairs of home addresses in the same ZIP that are likely spelling variants of one address."""
    addresses = active.filter("addr_zip IS NOT NULL").select(
        "addr_zip", word_form("addr1").alias("text")
    )
    pairs = trigram_similar_pairs(addresses, ["addr_zip"], threshold)
    return pairs.toDF("addr_zip", "address", "matched_address", "similarity")


def similar_ship_to_addresses(active: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of near-duplicate ship-to addresses across the program, without blocking by ZIP."""
    pairs = trigram_similar_pairs(
        active.select(word_form(SHIP_TO).alias("text")), [], threshold
    )
    return pairs.toDF("address", "matched_address", "similarity")


def _link_names_in_block(
    df: DataFrame, block_keys: list[str], max_distance: Threshold
) -> DataFrame:
    """Compute ``lookalike_names`` within each block of rows that share the same ``block_keys`` values."""
    patient_aggs = [
        F.min("patient_id").alias("hub"),
        F.expr("min(patient_id) < max(patient_id) AS shared"),
    ]
    names = materialize(df.groupBy("lname", *block_keys).agg(*patient_aggs))
    fuzzy_matches = (
        find_similar_surnames(names, block_keys, max_distance)
        .filter("shared OR matched_shared OR hub <> matched_hub")
        .select(
            *block_keys, "lname", "matched_lname", "lname_dist", "hub", "matched_hub"
        )
    )
    exact_matches = names.filter("shared").selectExpr(
        *block_keys, "lname", "lname", "0", "hub", "hub"
    )
    return fuzzy_matches.union(exact_matches).filter(
        F.col("lname_dist") <= F.lit(max_distance)
    )
