import hashlib
import re
from collections import defaultdict

import pytest

from casemart.llm import queries
from casemart.llm.corpus import read_corpus_table
from casemart.llm.decontamination import contamination
from casemart.llm.phrase_index import PhraseIndex
from casemart.session import session_settings
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import assert_same_rows, work_done


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_contamination(docs, items, window=10):
    """Yield (doc_id, word count, matched word count, sorted item IDs) per document by brute-force n-gram lookup."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


def test_contamination_matches_reference_on_sample_data(spark, data_dir):
    docs = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination(
            docs, read_corpus_table(spark, data_dir, "benchmark").collect()
        )
    ]
    assert 0 < sum(row[-1] for row in expected) < len(docs)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_handles_edge_cases_across_segments_and_query_blocks(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        "three",
        *(random_text(seed, seed, "abc") for seed in range(40)),
    ]
    docs = [*enumerate(texts), (4, "a"), (4, "A_b-c"), (None, "b a")]
    items = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "two three",
                *(random_text(-seed, seed, "abc") for seed in range(3, 9)),
            ]
        ),
        (4, "a"),
    ]
    index = PhraseIndex.build(
        table(spark, "doc_id long, text string", docs), str(tmp_path / "index"), 200
    )
    benchmark_df = table(spark, "item_id long, text string", items)
    assert_same_rows(
        contamination(index, benchmark_df, window=4).drop("passages"),
        reference_contamination(docs, items, window=4),
    )

    queries_df = benchmark_df.toDF("query_id", "text")
    assert_same_rows(
        index.search(queries_df, window=4, block_bytes=120_000),
        index.search(queries_df, window=4),
    )
    assert contamination(index, benchmark_df.limit(0)).filter(
        "n_hit = 0"
    ).count() == len(docs)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_proximity_search_matches_brute_force(spark, tmp_path, slop):
    texts = [random_text(seed, 30, "aabcde") for seed in range(30)]
    phrases = ["a b c", "e e", "d a d a"]
    expected = []
    for doc_id, text in enumerate(texts):
        for phrase in phrases:
            passages = []
            for match in re.finditer(
                f"(?=({phrase.replace(' ', '.*?')}))", text.replace(" ", "")
            ):
                start, end = match.span(1)
                if end - start <= len(phrase.split()) + slop:
                    passages.append(
                        (
                            (
                                passages.pop()[0]
                                if passages and start < passages[-1][1]
                                else start
                            ),
                            end,
                        )
                    )
            expected += [(doc_id, phrase, *passage) for passage in passages]

    index = PhraseIndex.build(documents(spark, texts), str(tmp_path / "index"))
    matches_df = index.search(
        table(
            spark, "query_id string, text string", zip(phrases, phrases, strict=True)
        ),
        slop=slop,
    )
    assert_same_rows(matches_df.select("doc_id", "query_id", "start", "end"), expected)


def test_search_does_not_shuffle_postings_with_small_partitions_and_batches(
    spark, tmp_path
):
    texts = [random_text(seed, 300) for seed in range(40)]
    index = PhraseIndex.build(
        documents(spark, texts).coalesce(1), str(tmp_path / "index"), 4000
    )
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, spark_conf), work_done(spark) as metrics:
        matches_df = index.search(
            table(
                spark,
                "query_id long, text string",
                [(n, texts[n]) for n in (0, 17, 39)],
            )
        )
    assert_same_rows(
        matches_df.select("doc_id", "query_id", "start", "end"),
        [(n, str(n), 0, 300) for n in (0, 17, 39)],
    )
    assert metrics.shuffled < 20


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    index = PhraseIndex.build(documents(spark, []), str(tmp_path / "index"))
    assert (
        contamination(
            index, table(spark, "item_id long, text string", [(1, "a")])
        ).collect()
        == []
    )
