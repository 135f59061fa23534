"""Boundary tests for each detector. All names, addresses and numbers are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from casemart.operators.bounded import create_local_df
from casemart.operators.detectors import (
    base,
    contacts,
    geography,
    identity,
    income,
    insurance,
    prescribers,
    timelines,
)
from casemart.schemas import ZIP_STATES
from tests.support import assert_same_rows, cases, sorted_column_values

BIRTH = date(1980, 5, 17)


def day(offset):
    return date(2026, 1, 1) + timedelta(offset)


def eligibility_window(start, end, **more):
    return {
        "eligibility_start_date": day(start),
        "eligibility_end_date": None if end is None else day(end),
        **more,
    }


def fpl(reported, validated=None, **more):
    fpl_values = {"patient_fpl_reported": reported, "patient_fpl_validated": validated}
    return {
        name: Decimal(value) for name, value in fpl_values.items() if value is not None
    } | more


def assert_hits(spark, detector, flagged, unflagged):
    assert sorted_column_values(detector(cases(spark, *flagged, *unflagged))) == [
        f"C{i}" for i in range(len(flagged))
    ]


def test_active_cases_excludes_only_superseded_rows(spark):
    assert_hits(
        spark,
        base.active_cases,
        [{"is_latest": True, "qc_passed": "N"}, {}],
        [{"is_latest": False}],
    )


def test_normalizers_preserve_nulls_tabs_and_accents(spark):
    row = {
        "addr1": " 12 Große Allée. ",
        "phone_preferred": "n/a",
        "email_addr": " A@Example.org\t",
        "lname": " weiß é",
    }
    normalized_df = base.normalize_identifiers(cases(spark, row))
    assert_same_rows(
        normalized_df,
        [("C0", "P0", "12GROSSEALLE", "", "a@example.org\t", None, "WEISS É")],
    )


def test_address_clusters_require_more_than_five_distinct_cases_and_nonblank_address(
    spark,
):
    rows = (
        [{"addr1": "1 Elm St"}] * 3
        + [{"addr1": "1 ELM ST."}] * 3
        + [{"addr1": "-"}] * 6
    )
    rows += [{"addr1": "2 Elm St"}] * 4 + [{"addr1": "2 Elm St", "case_id": "same"}] * 4
    assert_same_rows(
        contacts.address_clusters()(cases(spark, *rows)), [("1ELMST", None, 6)]
    )


def test_address_rings_count_distinct_surnames_and_sort_descending(spark):
    rows = [{"addr1": "1 Elm St", "lname": name} for name in ["A", "B", "C", ""]]
    rows += [{"addr1": "?", "lname": name} for name in "ABCDE"]
    rows += [
        {"addr1": "2 Elm St", "lname": name} for name in ["A", " a", "B", "C", None] * 2
    ]
    rings = contacts.address_rings()(cases(spark, *rows)).collect()
    assert [(ring.addr_norm, ring.distinct_surnames) for ring in rings] == [
        ("", 5),
        ("1ELMST", 4),
    ]


def test_facility_keywords_match_literally(spark):
    detector = contacts.facility_keyword_match(["d.o.c", "jail"])
    assert_hits(
        spark,
        detector,
        [{"addr1": "Jailhouse Rd"}, {"addr1": "D.O.C. 4"}],
        [{"addr1": "DxOxC"}, {}],
    )


def test_degenerate_and_sequential_phones(spark):
    def phone_rows(*numbers):
        return [{"phone_preferred": number} for number in numbers]

    both_blank = {"phone_preferred": "n/a", "phone_alternate": "-"}
    assert_hits(
        spark,
        contacts.degenerate_phones(),
        [*phone_rows("777-777-7777"), both_blank],
        phone_rows("7" * 11, "n/a"),
    )
    assert_hits(
        spark,
        contacts.sequential_phones(),
        phone_rows("123-456-7890", "1098765432"),
        phone_rows("123456789", None),
    )


def test_income_divergence_uses_exclusive_thresholds_and_requires_both_fpl_values(
    spark,
):
    def make_incomes(validated):
        return {
            "patient_income_reported": Decimal(100),
            "patient_income_validated": Decimal(validated),
        }

    inflated_household = {
        "patient_household_size_reported": 3,
        "patient_household_size_validated": 2,
    }
    flagged = [
        fpl(100, "150.01"),
        fpl(100, 100, **make_incomes("125.01")),
        fpl(100, 100, **inflated_household),
    ]
    unflagged = [
        fpl(100, 150),
        fpl(100, 100, **make_incomes(125)),
        fpl(100, None, **inflated_household),
    ]
    assert_hits(spark, income.income_divergence(), flagged, unflagged)


def test_net_worth_conflict_requires_qualifying_income_and_either_asset_condition(
    spark,
):
    flagged = [
        fpl(400, patient_net_worth_reported=Decimal(250001)),
        fpl(400, overnetworth=True),
    ]
    unflagged = [
        fpl(400, patient_net_worth_reported=Decimal(250000)),
        fpl("400.01", overnetworth=True),
    ]
    assert_hits(spark, income.net_worth_conflict(), flagged, unflagged)


def test_fpl_bunching_includes_cutoff_in_lower_band(spark):
    balanced_df = cases(spark, *map(fpl, [389, 390, 400, 401, 410, 411]))
    assert_same_rows(
        income.fpl_bunching(balanced_df, [400, 100]),
        [(400, 2, 2, 1.0), (100, 0, 0, None)],
    )
    assert income.fpl_bunching_cases(balanced_df).isEmpty()
    assert_hits(
        spark, income.fpl_bunching_cases, [fpl(390), fpl(400)], [fpl(389), fpl(410)]
    )


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [
        ([1, 1, 2], [("2", 1.0)]),
        ([1, 2, 2], []),
        ([50, 50], [("0", 0.0), ("1", 0.0)]),
        ([50], [("0", 0.0)]),
    ],
)
def test_prescribers_are_ranked_before_filtering(spark, volumes, expected):
    rows = [
        {"md_npi": str(npi)}
        for npi, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    assert_same_rows(
        prescribers.prescriber_outliers(cases(spark, *rows)).select("md_npi", "pctl"),
        expected,
    )


def test_address_collision_optionally_compares_zips(spark):
    same_zip = {
        "addr1": "1 Elm",
        "md_address_1": "1 ELM.",
        "addr_zip": "1",
        "md_zip": "1",
    }
    blank = {"addr1": "-", "md_address_1": "?"}
    assert_hits(
        spark,
        prescribers.prescriber_address_collision(),
        [same_zip, blank],
        [{"addr1": "-"}],
    )
    assert_hits(
        spark,
        prescribers.prescriber_address_collision(match_zip=True),
        [same_zip],
        [blank],
    )


def test_zip_state_mismatch_allows_multi_state_zips(spark):
    lookup_df = create_local_df(
        spark, [("1", "AA"), ("1", "AA"), ("1", "BB"), ("2", None)], ZIP_STATES
    )
    addresses = [
        {"addr_zip": code, "addr_state": state}
        for code, state in [("1", "aa"), ("1", "BB"), ("2", "AA")]
    ]
    unflagged = [*addresses[1:], {"addr_zip": "1"}, {"addr_state": "AA"}]
    assert_hits(
        spark,
        lambda df: geography.zip_state_mismatch(df, lookup_df),
        addresses[:1],
        unflagged,
    )


def test_timeline_detectors_ignore_time_of_day(spark):
    def make_row(**days):
        return {
            "file_receipt_date_time": datetime(2026, 1, 1, 23, 59),
            **{name: day(n) for name, n in days.items()},
        }

    shipped = [make_row(last_ship_date=offset) for offset in (-3, 0, 1, 2)]
    assert_hits(spark, timelines.rapid_ship(), shipped[:3], [shipped[3], make_row()])
    early = make_row(case_determination_date=-1)
    same_day = make_row(case_determination_date=0)
    assert_hits(spark, timelines.determined_before_receipt(), [early], [same_day])


def test_overlaps_compare_only_previous_window_unless_running_max_is_set(spark):
    df = cases(
        spark,
        *[
            eligibility_window(*days, patient_id="P")
            for days in [(0, 300), (30, 40), (60, 70), (70, 80)]
        ],
    )
    assert sorted_column_values(timelines.eligibility_overlaps(df)) == ["C1", "C3"]
    assert sorted_column_values(
        timelines.eligibility_overlaps(df, running_max=True)
    ) == ["C1", "C2", "C3"]


def test_overlaps_flag_duplicate_rows_and_group_null_patient_ids(spark):
    rows = [eligibility_window(0, 5, case_id="A", patient_id=None)] * 3 + [
        eligibility_window(0, 5, case_id=None, patient_id=None)
    ]
    assert sorted_column_values(
        timelines.eligibility_overlaps(cases(spark, *rows))
    ) == ["A", "A", None]


def test_spans_merge_overlapping_but_not_adjacent_windows(spark):
    df = cases(
        spark,
        *[
            eligibility_window(*days, patient_id="P")
            for days in [(0, 9), (2, 3), (9, 20), (21, 30), (25, 22)]
        ],
    )
    assert_same_rows(timelines.eligibility_spans(df), [("P", day(0), day(20), 3)])


def test_insurance_overlap_includes_boundary_dates_and_open_ended_coverage(spark):
    def make_insured_row(status, end):
        dates = {
            "primary_medical_insurance_start_date": day(-9),
            "primary_medical_insurance_end_date": end,
        }
        return eligibility_window(
            0, 9, medical_insurance_primary_status=status, **dates
        )

    flagged = [make_insured_row("Active", day(0)), make_insured_row("ACTIVE", None)]
    unflagged = [make_insured_row("Active", day(-1)), make_insured_row("active", None)]
    assert_hits(spark, insurance.insurance_overlap(), flagged, unflagged)


@pytest.mark.parametrize(
    ("first", "second", "distance"),
    [
        ("Smith", " smyth", 1),
        ("Smith", "SMITH", 0),
        ("Müller", "Muller", 1),
        ("Smith", "Schmidt", None),
        ("Karl", "Carl", None),
    ],
)
def test_identity_pairs_require_phonetic_match_and_small_edit_distance(
    spark, first, second, distance
):
    df = cases(spark, {"dob": BIRTH, "lname": first}, {"dob": BIRTH, "lname": second})
    assert sorted_column_values(identity.identity_pairs(df), "lname_dist") == (
        [] if distance is None else [distance]
    )


def test_lookalike_names_excludes_same_patient_matches(spark):
    df = cases(
        spark,
        *[
            {"dob": BIRTH, "lname": name, "patient_id": "P"}
            for name in ("Smith", "Smith", "Smyth")
        ],
    )
    assert identity.lookalike_names(df).isEmpty()


def test_identity_clusters_include_transitive_matches(spark):
    df = cases(
        spark,
        *[
            {"dob": BIRTH, "lname": name}
            for name in ("Le", "Leee", "Leeeee", "Leeeeeeeee")
        ],
    )
    assert_same_rows(
        identity.identity_clusters(df), [(f"P{i}", "P0", 3) for i in range(3)]
    )


def test_enrollment_rings_link_across_identifiers_and_ignore_placeholders(spark):
    rows = [
        {"lname": "A", "phone_preferred": "555-0101"},
        {"lname": "B", "phone_preferred": "5550101", "email_addr": "b@example.org"},
        {
            "lname": "C",
            "email_addr": "B@example.org",
            "addr1": "1 Elm",
            "addr_zip": "1",
        },
        {
            "lname": "D",
            "addr1": "1 ELM",
            "addr_zip": "1",
            "phone_preferred": "0000000000",
        },
        {"lname": "E", "addr1": "1 Elm", "phone_preferred": "0000000000"},
    ]
    assert_same_rows(
        identity.enrollment_rings(cases(spark, *rows)),
        [(f"P{i}", "P0", 4, 4) for i in range(4)],
    )


def test_prescriber_velocity_counts_distinct_cases_in_thirty_day_window(spark):
    def make_row(npi, offset, **more):
        return {
            "md_npi": npi,
            "file_receipt_date_time": datetime(2026, 1, 1, 23) + timedelta(offset),
            **more,
        }

    burst = [make_row("burst", offset) for offset in (0, 10, 29, 30)]
    steady = [make_row("steady", offset) for offset in (0, 10, 30)]
    resent = [make_row("resent", offset, case_id="same") for offset in (0, 1, 2)]
    flagged_df = prescribers.prescriber_velocity(
        cases(spark, *burst, *steady, *resent), min_cases=3
    )
    assert_same_rows(flagged_df, [("burst", 3, day(29), 4)])
