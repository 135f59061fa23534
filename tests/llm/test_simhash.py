import random
import re

import pytest
import xxhash

from casemart.llm import queries
from casemart.llm.corpus import read_corpus_table
from casemart.llm.simhash import drop_near_duplicates, near_duplicates
from casemart.llm.trie_join import hamming_links
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    reference_connected_components,
    random_text,
    table,
)
from tests.support import assert_same_rows


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def clustered_values(seed):
    """Generate random walks flipping up to five bits per step, so many pairs are at or just above the Hamming threshold."""
    rng, values = random.Random(seed), []
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(25))]:
        for _ in range(20):
            values.append(value - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
    return values


@pytest.mark.parametrize(
    ("max_distance", "capacity"), [(3, 1000), (3, 14), (0, 1000), (4, 1000)]
)
def test_trie_join_components_match_brute_force(spark, max_distance, capacity):
    values = clustered_values(max_distance)
    values_df = table(spark, "value long", [(value,) for value in values])
    edges = {
        frozenset(edge)
        for edge in hamming_links(values_df, max_distance, capacity).collect()
    }
    expected = reference_connected_components(
        values, lambda a, b: distance(a, b) <= max_distance
    )
    assert (
        reference_connected_components(values, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )


def test_dense_cluster_produces_linear_edge_count(spark):
    assert hamming_links(spark.range(2048).toDF("value"), 3).count() <= 2 * 2047


def test_sample_documents_with_near_duplicates_match_brute_force(
    spark, data_dir, tmp_path
):
    sample_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df = sample_df.union(
        sample_df.filter("doc_id < 300").selectExpr(
            "-1 - doc_id", "text || ' and more'"
        )
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in docs_df.collect()
    }
    component_ids = reference_connected_components(
        fingerprints, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 3
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    assert_same_rows(queries.simhash_groups(spark, str(tmp_path)), expected)


def test_handles_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "A\x0bB", "a b", "a b c d"]
    rows_by_id = index_by_id(near_duplicates(documents(spark, texts)))
    assert [
        rows_by_id[doc_id].fingerprint % 2**64 for doc_id in sorted(rows_by_id)
    ] == list(map(plain_fingerprint, texts))
    assert [rows_by_id[doc_id].component_id for doc_id in (0, 1, 2, 9, 10)] == [
        0,
        0,
        0,
        9,
        9,
    ]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = (random_text(seed, 50) for seed in range(4))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (2, b),
        (3, c),
        (4, c.upper()),
        (None, d),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id long, text string", rows)
    )
    assert_same_rows(deduplicated_df, [(1, a), (2, b), (3, c), (None, d)])
