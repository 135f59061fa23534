"""Query tests on small synthetic inputs with hand-computed results: each covers a match, a boundary miss and a null."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from casemart.cli import QUERIES
from casemart.schemas import INPUT_TABLES
from tests.messy_tables import write_tables
from tests.support import assert_same_rows, sorted_column_values

SHIP_TO = "rx_facility_to_address"
DAY = date(2026, 3, 10)
NEXT_DAY = date(2026, 3, 11)
WEEK_1 = {"vendor": "A", "load_date": DAY, "batch_id": "9"}
WEEK_2 = {"vendor": "A", "load_date": NEXT_DAY, "batch_id": "1"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on case rows (default IDs C0, P0, etc.) and any other given tables. Omitted tables are empty."""

    def run_query(name, *rows, **tables):
        case_rows = [
            {"case_id": f"C{i}", "patient_id": f"P{i}", **row}
            for i, row in enumerate(rows)
        ]
        data_dir = write_tables(
            tmp_path,
            dict.fromkeys(INPUT_TABLES, []) | tables | {"case_extract": case_rows},
        )
        return QUERIES[name](spark, data_dir)

    return run_query


def rows_for_values(column, values, **common_fields):
    return [{column: value, **common_fields} for value in values]


def make_flags(*rows):
    return [
        dict(zip(["case_id", "rule_id", "points", "evidence"], row, strict=False))
        for row in rows
    ]


def make_outcomes(*rows):
    return [{"case_id": case_id, "confirmed": confirmed} for case_id, confirmed in rows]


def fpl(reported, validated):
    return {
        "patient_fpl_reported": Decimal(reported),
        "patient_fpl_validated": validated and Decimal(validated),
    }


def test_corroborated_identities(run):
    def make_pair(birth_year, **contact):
        return rows_for_values(
            "lname", ["Smith", "Smyth"], dob=date(birth_year, 1, 1), **contact
        )

    rows = [
        *make_pair(1950, addr1="1 Elm St"),
        *make_pair(1951, phone_preferred="555-0100", email_addr="a@example.org"),
        *make_pair(1952, phone_preferred="000-000-0000", email_addr="n/a", addr1="N/A"),
        *make_pair(1953),
        *rows_for_values(
            "addr_zip",
            ["00001", None],
            dob=date(1954, 1, 1),
            lname="Smith",
            addr1="1 Elm St",
        ),
    ]
    expected = [
        (f"C{i}", f"P{i}", ["home_address"] if i < 2 else ["email", "phone"])
        for i in range(4)
    ]
    assert_same_rows(run("corroborated_identities", *rows), expected)


def test_identity_match_evidence_counts_same_case_patients_only_if_they_match_each_other(
    run,
):
    patients = [
        ("X", "P1", "Lee"),
        ("X", "P2", "Lee"),
        ("X", "P3", "Kim"),
        (None, "P4", "Kim"),
        ("Y", "P5", "Orr"),
    ]
    rows = [
        {"case_id": case, "patient_id": patient, "lname": name, "dob": DAY}
        for case, patient, name in patients
    ]
    result_df = run(
        "identity_match_evidence",
        *rows,
        {"case_id": "Z", "patient_id": "P5", "lname": "Or", "dob": DAY},
    )
    assert_same_rows(result_df, [("X", "P2", DAY, "LEE", "P1", "X", "LEE", 0, 3)])


def test_phone_clusters(run):
    at_threshold = ["555-0100", "(555) 0100"] * 3
    below_threshold = ["1 555 0100"] * 5
    rows = rows_for_values(
        "phone_preferred", at_threshold + below_threshold + [None, "n/a"] * 6
    ) + [{"case_id": None, "phone_preferred": below_threshold[0]}]
    assert_same_rows(run("phone_clusters", *rows), [("5550100", 6)])


def test_shared_emails(run):
    rows = rows_for_values(
        "email_addr", ["a@x", " A@X ", "a@x", "b@x", "b@x", "b@x\t", *[None, " "] * 3]
    )
    assert_same_rows(
        run("shared_emails", *rows, {"patient_id": None, "email_addr": "b@x"}),
        [("a@x", 3, 3)],
    )


def test_shared_phones(run):
    rows = rows_for_values("lname", ["Pena", "Peña"], phone_preferred="1")
    rows += rows_for_values("lname", ["Li", " LI", None], phone_preferred="2")
    assert_same_rows(
        run("shared_phones", *rows, *rows_for_values("lname", "AB")), [("1", 2, 2, 2)]
    )


def test_contact_rings(run):
    ring = rows_for_values(
        "lname", ["A", "B", "C", ""], phone_preferred="1", email_addr="R@x"
    )
    family = rows_for_values(
        "lname", ["A", "B", "C", "c", None], phone_preferred="2", email_addr="f@x"
    )
    result_df = run("contact_rings", *ring, *family, *rows_for_values("lname", "ABCD"))
    assert_same_rows(result_df, [("phone", "1", 4, 4, 4), ("email", "r@x", 4, 4, 4)])


def test_standardize_addresses(run):
    variant_address_ring = rows_for_values(
        "lname", "ABC", addr1="1 Elm Street"
    ) + rows_for_values("lname", "CD", addr1="1 ELM ST.")
    exact_address_ring = rows_for_values(
        "lname", "ABCD", addr1="2 Court Road", addr_zip="1"
    )
    result_df = run(
        "standardize_addresses",
        *variant_address_ring,
        *exact_address_ring,
        *rows_for_values("addr1", ["1 Elmstreet", "-", None]),
    )
    expected = [
        ("1ELMST", None, 2, 4, 5, 5, True, True),
        ("2CTRD", "1", 1, 4, 4, 4, True, False),
    ]
    assert_same_rows(
        result_df, [*expected, ("1ELMSTREET", None, 1, 0, 1, 1, False, False)]
    )


def test_office_contact_reuse(run):
    at_threshold = rows_for_values("md_npi", "12345", office_contact_last_name=" lee")
    below_threshold = rows_for_values(
        "md_npi",
        [*"12344", None],
        office_contact_first_name="Ann",
        office_contact_last_name="Lee",
    )
    result_df = run(
        "office_contact_reuse",
        *at_threshold,
        *below_threshold,
        *rows_for_values("md_npi", "12345", office_contact_first_name="Ann"),
    )
    assert_same_rows(result_df, [(None, "LEE", 5, 5)])


def test_prescriber_state_spread(run):
    rows = rows_for_values(
        "addr_state", [*"ABCDa", None], md_npi="wide"
    ) + rows_for_values("addr_state", [*"ABCD", None], md_npi="narrow")
    assert_same_rows(
        run("prescriber_state_spread", *rows, *rows_for_values("addr_state", "ABCDE")),
        [("wide", 5, 6)],
    )


@pytest.mark.parametrize("name", ["ship_to_clusters", "stream_ship_to_clusters"])
def test_ship_to_clusters(run, name):
    rows = rows_for_values(SHIP_TO, ["", None] * 5 + ["Depot"] * 4 + ["DEPOT"]) + [
        {SHIP_TO: "Depot", "is_latest": False}
    ]
    assert_same_rows(run(name, *rows), [("", 5, 5)])


def test_ship_to_mismatch(run):
    rows = rows_for_values(
        SHIP_TO, ["1 Elm Street", "1 ELM-ST.", "-", None], addr1="1 Elm St"
    ) + [{SHIP_TO: "Depot"}]
    assert_same_rows(
        run("ship_to_mismatch", *rows), [("C0", "P0", "1 Elm St", "1 Elm Street")]
    )


def test_prescriber_ship_to_collision(run):
    pairs = [
        ("9 Oak Rd", "9 OAK RD."),
        ("9 Oak Rd", "9 Oak Road"),
        ("n/a", "N/A"),
        ("-", "-"),
        (None, None),
    ]
    assert sorted_column_values(
        run(
            "prescriber_ship_to_collision",
            *[{"md_address_1": a, SHIP_TO: b} for a, b in pairs],
        )
    ) == ["C0"]


def test_ship_after_eligibility(run):
    rows = rows_for_values(
        "last_ship_date", [NEXT_DAY, DAY, None], eligibility_end_date=DAY
    ) + [{"last_ship_date": DAY}]
    assert_same_rows(
        run("ship_after_eligibility", *rows), [("C0", "P0", NEXT_DAY, DAY)]
    )


def test_inverted_eligibility(run):
    rows = rows_for_values(
        "eligibility_start_date", [NEXT_DAY, DAY, None], eligibility_end_date=DAY
    )
    assert_same_rows(run("inverted_eligibility", *rows), [("C0", "P0", NEXT_DAY, DAY)])


def test_timeline_checks(run):
    def make_timeline_row(*days):
        columns = [
            "case_determination_date",
            "last_ship_date",
            "eligibility_start_date",
            "eligibility_end_date",
        ]
        dates = {
            column: date(2026, 3, day)
            for column, day in zip(columns, days, strict=True)
        }
        return dates | {"file_receipt_date_time": datetime(2026, 3, 10, 23, 59)}

    result_df = run(
        "timeline_checks",
        make_timeline_row(9, 11, 11, 10),
        make_timeline_row(10, 12, 12, 12),
        {},
    )
    assert_same_rows(
        result_df,
        [(f"C{i}", f"P{i}", *[flag] * 4) for i, flag in enumerate([True, False, None])],
    )


def test_payer_flag_conflict(run):
    flag_col = "insurance_used_for_determination"
    payer_col = "primary_medical_insurance_payer_or_insurer"
    rows = [
        {flag_col: used, payer_col: name}
        for used in (True, False, None)
        for name in (None, "")
    ]
    assert_same_rows(
        run("payer_flag_conflict", *rows),
        [("C0", "P0", None, True), ("C3", "P3", "", False)],
    )


def test_qualifies_on_reported_only(run):
    rows = [
        fpl("400", "400.01"),
        fpl("400", "400"),
        fpl("400.01", "500"),
        fpl("100", None),
    ]
    assert sorted_column_values(run("qualifies_on_reported_only", *rows)) == ["C0"]


def test_subsidy_asset_conflict(run):
    net_worth_rows = rows_for_values(
        "patient_net_worth_reported",
        [Decimal("250000.01"), Decimal(250_000), None],
        lis_received=True,
    )
    flagged_rows = rows_for_values(
        "lis_received", [True, False, None], overnetworth=True
    )
    assert sorted_column_values(
        run("subsidy_asset_conflict", *net_worth_rows, *flagged_rows)
    ) == ["C0", "C3"]


def test_hits_to_cases(run):
    rows = rows_for_values("lname", "ABCD", addr1="no zip") + rows_for_values(
        "lname", "ABC", addr1="family"
    )
    larger_ring = rows_for_values("lname", "ABCD", addr1="larger", case_id=None) + [
        {"case_id": "C0", "lname": "E", "addr1": "larger"}
    ]
    assert_same_rows(
        run("hits_to_cases", *rows, *larger_ring),
        [(f"C{i}", "R-110", 4 if i else 5) for i in range(4)],
    )


def test_apply_rule_config(run):
    config = [
        {"config_name": "default", "rule_id": "R-120", "points": 25},
        {"config_name": "keen", "rule_id": "R-120", "threshold": Decimal(49)},
        {"config_name": "keen", "rule_id": "R-500", "points": 9},
    ]
    result_df = run(
        "apply_rule_config",
        fpl("100", "150.01"),
        fpl("100", "150"),
        fpl("100", None),
        rule_config=config,
    )
    assert_same_rows(
        result_df,
        [
            ("default", "R-120", "C0", 25),
            ("keen", "R-120", "C0", 0),
            ("keen", "R-120", "C1", 0),
        ],
    )


def test_false_positive_rate(run):
    past_flags = make_flags(
        ("a", "R", 20),
        ("a", "R", 20),
        ("b", "R", 59),
        ("c", "R", 40),
        ("d", "R", 39),
        (None, "R", 60),
    )
    outcomes = make_outcomes(
        ("a", False),
        ("a", True),
        ("b", False),
        ("b", False),
        ("c", None),
        ("unflagged", False),
    )
    result_df = run("false_positive_rate", past_flags=past_flags, outcomes=outcomes)
    assert_same_rows(result_df, [("HIGH", 3, 2, 1, 0.5), ("MEDIUM", 1, 0, 0, None)])


def test_flag_features(run):
    past_flags = make_flags(
        ("a", "R-120", 0), ("a", "R-120", 25), ("b", "r-120", 25), (None, "R-120", 25)
    )
    result_df = run(
        "flag_features",
        {},
        past_flags=past_flags,
        outcomes=make_outcomes(("a", True), ("closed", False), ("C0", True)),
    )
    summary = [
        (row.case_id, row.r_120, sum(row[1:-1]), row.label)
        for row in result_df.collect()
    ]
    assert_same_rows(
        summary, [("a", 1, 1, True), ("b", 0, 0, None), ("closed", 0, 0, False)]
    )


def test_tier_shift(run):
    config = rows_for_values("rule_id", ["right", "wrong"], config_name="v1", points=20)
    past_flags = make_flags(
        ("a", "right", 20),
        ("b", "wrong", 20),
        ("c", "retired", 19),
        (None, "right", 20),
    )
    result_df = run(
        "tier_shift",
        past_flags=past_flags,
        outcomes=make_outcomes(("a", True), ("b", False)),
        rule_config=config,
    )
    assert_same_rows(
        result_df,
        [("MEDIUM", "HIGH", 1, 1), ("MEDIUM", "LOW", 1, 0), ("LOW", "LOW", 1, 0)],
    )


def test_evidence_threshold_backtest(run):
    validated_fpl = {"a": 50.11, "b": 50.1}
    evidence = {
        case: json.dumps({"fpl_reported": 0.1, "fpl_validated": value})
        for case, value in validated_fpl.items()
    }
    evidence |= {"null": None, "invalid": "{", "partial": '{"fpl_validated": 900}'}
    past_flags = make_flags(
        *[(case, "R-120", 25, text) for case, text in evidence.items()],
        ("other", "R-122", 15, evidence["a"]),
    )
    result_df = run(
        "evidence_threshold_backtest",
        past_flags=past_flags,
        outcomes=make_outcomes(("a", True), ("b", False)),
    )
    expected = [(0, 2, 2, 1, 0.5), (25, 2, 2, 1, 0.5), (50, 1, 1, 1, 1.0)]
    assert_same_rows(
        result_df, expected + [(gap, 0, 0, 0, None) for gap in (75, 100, 150)]
    )


def test_qc_remediation(run):
    before = rows_for_values(
        "case_id", ["still", "still", "fixed", "gone", None], drug="X", **WEEK_1
    )
    after = rows_for_values("case_id", ["still", "fixed"], drug="X", dob=DAY, **WEEK_2)
    after += rows_for_values("case_id", ["still", None], **WEEK_2)
    zero_count_rows = [
        (*WEEK_2.values(), rule, 0, 0, 0, 0) for rule in ("2", "3", "3A")
    ]
    result_df = run("qc_remediation", staged_cases=before + after)
    assert_same_rows(result_df, [(*WEEK_2.values(), "1", 3, 1, 1, 1), *zero_count_rows])


def test_load_changes(run):
    before = rows_for_values("case_id", ["same", "changed", "dropped", None], **WEEK_1)
    after = rows_for_values(
        "case_id", ["same", "same", "added"], **WEEK_2
    ) + rows_for_values("case_id", ["changed", None], drug="", **WEEK_2)
    expected = [
        (*WEEK_2.values(), change_type, change_type)
        for change_type in ("added", "changed", "dropped")
    ]
    assert_same_rows(run("load_changes", staged_cases=before + after), expected)


def test_report_after_loads(run):
    january, february = (
        {"file_receipt_date_time": ts}
        for ts in (datetime(2026, 1, 31, 23), datetime(2026, 2, 1))
    )
    fact_rows = rows_for_values(
        "case_id", ["moved", "carried"], external_source="A", qc_passed="Y", **january
    )
    staged_rows = rows_for_values(
        "case_id", ["moved", None], **WEEK_1, **february
    ) + rows_for_values("case_id", ["undated"], **WEEK_1)
    expected = [
        (date(2026, 1, 1), "unknown", "A", 2, 1, 0, 0),
        (date(2026, 2, 1), "unknown", "A", 0, 1, 0, 0),
    ]
    assert_same_rows(
        run("report_after_loads", case_fact=fact_rows, staged_cases=staged_rows),
        expected,
    )


def test_forecast_accuracy(run):
    forecasts = [
        *rows_for_values(
            "forecasted_application",
            [1, 5, None],
            month="2026-12",
            published_quarter="2025Q4",
        ),
        {"month": "2026-01", "published_quarter": "2026Q2", "forecasted_enrollment": 3},
        *rows_for_values(
            "month",
            ["2027-01", "2026-13", None],
            published_quarter="2026Q1",
            forecasted_application=9,
        ),
        *rows_for_values(
            "published_quarter",
            ["2026Q5", "2026Q1 ", None],
            month="2026-12",
            forecasted_application=9,
        ),
    ]
    result_df = run(
        "forecast_accuracy",
        *[{"file_receipt_date_time": datetime(2026, 12, 31)}] * 2,
        forecasts=forecasts,
    )
    expected = [
        ("application", 4, 2, 6, 4, 4, 1.0, 0.5),
        ("enrollment", -1, 1, 3, 0, 3, None, None),
    ]
    assert_same_rows(result_df, [("unknown", "unknown", *row) for row in expected])


@pytest.mark.parametrize(("start", "reported"), [(DAY, 0), (None, None)])
def test_year_without_applications_sums_to_null_unless_report_has_row(
    run, start, reported
):
    assert_same_rows(
        run("application_totals_check", {"eligibility_start_date": start}),
        [(0, reported, None, 0)],
    )
