"""Tests for the similarity joins against brute-force pairwise comparison."""

import random
from itertools import combinations, permutations

import pytest

from casemart.functions.similarity import trigrams, word_form
from casemart.operators import spelling_join, trigram_join
from casemart.operators.bounded import create_local_df
from casemart.operators.skew import salted_join
from casemart.operators.spelling_join import edit_distance_pairs
from casemart.operators.trigram_join import trigram_similar_pairs
from casemart.queries.detectors import similar_addresses, similar_ship_to_addresses
from casemart.schemas import TEXT, schema
from tests.messy_tables import write_tables
from tests.support import assert_same_rows, rows_per_task, work_done

TEXTS_SCHEMA = schema(block=TEXT, text=TEXT)


def trigram_set(normalized_text):
    return {
        f"  {word} "[i : i + 3]
        for word in normalized_text.split()
        for i in range(len(word) + 1)
    }


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, x in enumerate(source, start=1):
        previous_costs, costs = costs, [i]
        for j, y in enumerate(target):
            costs.append(
                min(
                    previous_costs[j] + (x != y),
                    previous_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def apply_random_edits(rng, text, alphabet, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def families(lengths, alphabet, get_max_edits):
    """Generate near-duplicates of random strings of the given lengths, each assigned to one of two blocks."""
    rng = random.Random(7)
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    variants = [
        apply_random_edits(rng, text, alphabet, rng.randint(0, get_max_edits(text)))
        for text in originals
        for _ in range(8)
    ]
    return {(rng.choice("xy"), text) for text in variants}


def pairs_in_blocks(rows):
    return [
        (block, x, y)
        for (block, x), (other_block, y) in combinations(sorted(rows), 2)
        if block == other_block
    ]


def test_normalization_and_trigrams_handle_unicode(spark):
    texts_df = create_local_df(spark, [("", " Élan--𝒜b\t7½ élan² ")], TEXTS_SCHEMA)
    normalized_text, actual_trigrams = (
        texts_df.select(word_form("text").alias("form"))
        .select("form", trigrams("form"))
        .first()
    )
    assert normalized_text == "élan 𝒜b 7 élan"
    assert sorted(actual_trigrams) == sorted(trigram_set(normalized_text))


def forms_and_similar_pairs(lengths, threshold):
    texts = families(lengths, "abcdefghé12  ", lambda text: 2 + len(text) // 7)
    rows = {
        (block, " ".join(text.split())) for block, text in texts if text.strip()
    } | {("x", "a b"), ("x", "b a")}
    trigram_sets = {text: trigram_set(text) for _, text in rows}
    scored_pairs = [
        (
            block,
            x,
            y,
            len(trigram_sets[x] & trigram_sets[y])
            / len(trigram_sets[x] | trigram_sets[y]),
        )
        for block, x, y in pairs_in_blocks(rows)
    ]
    return [*rows, *rows, ("x", ""), ("x", None)], [
        pair for pair in scored_pairs if pair[-1] >= threshold
    ]


@pytest.mark.parametrize(("small", "crowded"), [(0, 0), (0, 10_000), (10_000, 10_000)])
@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.6, 2 / 3, 0.8, 1.0])
def test_trigram_join_matches_brute_force_for_all_signature_schemes(
    spark, threshold, small, crowded
):
    lengths = [1, 2, 3, 4, 6, 9, 12, 16, 22, 30, 45, 55, 60, 65, 70, 80, 100, 1500]
    rows, expected = forms_and_similar_pairs(lengths, threshold)
    assert expected
    pairs_df = trigram_similar_pairs(
        create_local_df(spark, rows, TEXTS_SCHEMA),
        ["block"],
        threshold,
        small=small,
        crowded=crowded,
    )
    assert_same_rows(pairs_df, expected)


@pytest.mark.parametrize("small", [1, 2, 10_000])
def test_null_and_empty_blocking_keys_are_distinct_for_any_block_size(spark, small):
    rows, pairs = forms_and_similar_pairs([5, 20, 70], 0.6)
    block_mapping = {"x": None, "y": ""}
    rows = [(block_mapping[block], text) for block, text in rows] + [
        ("two", "a b"),
        ("two", "b a"),
        ("alone", "a b"),
    ]
    expected = [(block_mapping[block], *pair) for block, *pair in pairs] + [
        ("two", "a b", "b a", 1.0)
    ]
    assert_same_rows(
        trigram_similar_pairs(
            create_local_df(spark, rows, TEXTS_SCHEMA), ["block"], 0.6, small=small
        ),
        expected,
    )


def test_empty_input_returns_no_pairs(spark):
    for block_cols in ([], ["block"]):
        assert not trigram_similar_pairs(
            create_local_df(spark, [], TEXTS_SCHEMA), block_cols, 0.6
        ).collect()


def test_small_zip_blocks_shuffle_once_to_deduplicate_and_once_to_compare(
    spark, tmp_path
):
    rows, expected = forms_and_similar_pairs([*range(15, 45)] * 4, 0.6)
    extract_rows = [{"addr_zip": block, "addr1": text} for block, text in rows]
    tables_dir = write_tables(tmp_path / "tables", {"case_extract": extract_rows})
    with work_done(spark) as metrics:
        actual = similar_addresses(spark, tables_dir).collect()
    assert_same_rows(actual, expected)
    assert metrics.shuffled < 2.1 * len(set(rows))


def test_ship_to_matches_are_unaffected_by_unrelated_address_count(spark, tmp_path):
    rows, pairs = forms_and_similar_pairs(range(20, 300), 0.8)
    related = [text for block, text in rows if block == "x"]
    expected = [pair[1:] for pair in pairs if pair[0] == "x"]
    unrelated = [
        f"{chr(0x4E00 + i // 200)}{chr(0x5E00 + i % 200)}" for i in range(21_000)
    ]
    assert len(expected) > 100
    for name, texts in {"few": related, "many": related + unrelated}.items():
        tables_dir = write_tables(
            tmp_path / name,
            {"case_extract": [{"rx_facility_to_address": text} for text in texts]},
        )
        assert_same_rows(similar_ship_to_addresses(spark, tables_dir), expected)


def test_trigram_join_distributes_hot_signature_across_tasks(spark, monkeypatch):
    def salted_join_spy(*args):
        joined_dfs.append(salted_join(*args, slice_rows=10))
        return joined_dfs[-1]

    joined_dfs = []
    rows = [
        ("x", " ".join(words)) for words in permutations(["ab", "cd", "ef", "gh", "ij"])
    ]
    monkeypatch.setattr(trigram_join, "salted_join", salted_join_spy)
    pairs_df = trigram_similar_pairs(
        create_local_df(spark, rows, TEXTS_SCHEMA), ["block"], 1.0, small=0
    )
    assert_same_rows(pairs_df, [(*pair, 1.0) for pair in pairs_in_blocks(rows)])
    assert max(rows_per_task(joined_dfs[0])) < joined_dfs[0].count() / 2


def test_edit_distance_join_is_distributed_when_distance_is_too_large_to_bucket(
    spark, monkeypatch
):
    def salted_join_spy(*args):
        joined_dfs.append(salted_join(*args, slice_rows=10))
        return joined_dfs[-1]

    joined_dfs = []
    rows = {("x", text) for _, text in families(range(8, 30), "ABCDE", lambda _: 9)}
    monkeypatch.setattr(spelling_join, "salted_join", salted_join_spy)
    pairs_df = edit_distance_pairs(
        create_local_df(spark, rows, TEXTS_SCHEMA), ["block"], 7
    ).filter("text < matched_text")
    scored_pairs = [
        (block, x, y, edit_distance(x, y)) for block, x, y in pairs_in_blocks(rows)
    ]
    assert_same_rows(pairs_df, [pair for pair in scored_pairs if pair[-1] <= 7])
    assert max(rows_per_task(joined_dfs[0])) < joined_dfs[0].count() / 2


@pytest.mark.parametrize(
    ("max_distance", "crowded"),
    [(0, 0), (1, 0), (2, 0), (3, 0), (5, 0), (40, 0), (2, 10_000)],
)
def test_edit_distance_join_matches_brute_force_including_long_names(
    spark, max_distance, crowded
):
    rows = families(
        [0, 1, 2, 3, 5, 8, 17, 18, 19, 20, 42, 43, 44, 45, 46, 60], "ABÉ", lambda _: 3
    )
    candidate_pairs = [
        pair
        for pair in pairs_in_blocks(rows)
        if abs(len(pair[1]) - len(pair[2])) <= max_distance
    ]
    scored_pairs = [
        (block, x, y, edit_distance(x, y)) for block, x, y in candidate_pairs
    ]
    pairs_df = edit_distance_pairs(
        create_local_df(spark, rows, TEXTS_SCHEMA), ["block"], max_distance, crowded
    )
    expected_pairs = [pair for pair in scored_pairs if pair[-1] <= max_distance]
    assert_same_rows(
        pairs_df,
        expected_pairs
        + [(block, y, x, distance) for block, x, y, distance in expected_pairs],
    )
