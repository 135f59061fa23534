"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import queries
from casemart.llm.corpus import read_corpus_table
from casemart.llm.pii import BootstrapSettings, find_personal_data, redact
from casemart.llm.pii_mentions import KINDS, find_mentions
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, table
from tests.support import assert_same_rows

FRAGMENTS = [
    *"@.-+ ()_a01é\n",
    "a@b.c",
    "255.",
    "256.",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) ",
    "0100",
]


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = digits(value)[::-1]
    return (
        16 <= len(reversed_digits) <= 19
        and (
            sum(reversed_digits[::2])
            + sum(2 * d - 9 * (d > 4) for d in reversed_digits[1::2])
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in formats
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def learnt(spark, texts, **options):
    rows_by_id = index_by_id(find_personal_data(documents(spark, texts), **options))
    return {
        (s.kind, texts[n][s.start : s.end])
        for n, row in rows_by_id.items()
        for s in row.spans
        if s not in row.base
    }


@settings(deadline=None, max_examples=1000, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_mentions_match_reference_regexes(text):
    mentions = find_mentions(text)
    assert sorted(mention[:3] for mention in mentions if mention.is_base) == sorted(
        reference_pii_spans(text)
    )
    for a, b in combinations(mentions, 2):
        assert (a.is_base and b.is_base) or a.end <= b.start or b.end <= a.start


def test_scans_long_repetitive_input_in_linear_time():
    for fragment in ("a", "7", "1 ", "1.", "a-", "@", "+1", "."):
        text = fragment * 200_000 + " ! x@y.test"
        assert ("email", len(text) - 8, len(text)) in [
            mention[:3] for mention in find_mentions(text)
        ]


def test_bootstrapping_finds_new_identifiers_across_iterations(spark):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts = [
        *(f"please ring +1 202 555 01{n:02}" for n in range(40)),
        *(f"please ring {number}" for number in local_numbers),
        *(f"fax: {number}" for number in local_numbers),
        "fax: (030) 555 0199",
        "please ring 2026-01-05",
        "order 7654321 has shipped",
    ]
    first_iteration_matches = {("phone", number) for number in local_numbers}
    assert (
        learnt(spark, texts, settings=BootstrapSettings(iterations=1))
        == first_iteration_matches
    )
    assert learnt(spark, texts) == first_iteration_matches | {
        ("phone", "(030) 555 0199")
    }


def test_ignores_ambiguous_or_duplicated_contexts(spark):
    ambiguous_texts = [
        text
        for n in range(20)
        for text in (f"the 192.0.2.{n}", f"the +1 202 555 01{n:02}")
    ]
    assert (
        learnt(
            spark,
            [
                *ambiguous_texts,
                "the 7654321",
                *["ring +1 202 555 0100"] * 30,
                "ring 1234567",
            ],
        )
        == set()
    )


def test_detects_card_number_adjacent_to_ip_address(spark):
    assert learnt(spark, ["192.0.2.1 4111111111111111"]) == {
        ("card", "4111111111111111")
    }


def test_custom_seeds_add_new_pii_kind(spark):
    seeds_df = table(
        spark,
        "kind string, value string",
        [("member", f"mx-{n:04}") for n in range(8)] + [("member", None)],
    )
    texts = [f"member id MX-{n:04}." for n in range(9)]
    assert learnt(spark, texts, seeds=seeds_df) == {
        ("member", f"MX-{n:04}") for n in range(9)
    }


def test_redaction_masks_pii_and_preserves_other_data(spark):
    raw_text = "😀 a@b.test, +1 192.0.2.111 or 4111-1111-1111-1111."
    redacted_text = "😀 [EMAIL], [PHONE] or [CARD]."
    unchanged_rows = [(1, text, -1, "x") for text in EDGE_CASE_TEXTS]
    rows = unchanged_rows + [(doc_id, raw_text, -1, "x") for doc_id in (1, 1, None)]
    docs_df = table(spark, "doc_id long, text string, n_chars long, spans string", rows)
    expected = unchanged_rows + [
        (doc_id, redacted_text, len(redacted_text), "x") for doc_id in (1, 1, None)
    ]
    assert_same_rows(redact(docs_df, find_personal_data(docs_df)), expected)


def test_pii_spans_match_reference_on_sample_data(spark, data_dir):
    expected = []
    for doc in read_corpus_table(spark, data_dir, "documents").collect():
        spans_str = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(doc.text)
        )
        expected.append(
            (
                doc.doc_id,
                *map(spans_str.count, KINDS),
                hashlib.sha256(spans_str.encode()).hexdigest(),
                spans_str,
            )
        )
    assert_same_rows(queries.personal_data(spark, data_dir), expected)
