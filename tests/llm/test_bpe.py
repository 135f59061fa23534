import hashlib
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemart.llm import queries
from casemart.llm.bpe import decode, encode, encode_texts
from casemart.llm.corpus import read_corpus_table
from casemart.llm.vocabulary import Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support import assert_same_rows

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    "  ",
    "aaa",
    *" \n\x1c\x85\xa0!Σé",
]


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request):
    path = tokenizer_file(request.param)
    return Vocabulary(path), Tokenizer.from_file(str(path))


def round_trip_with_library(tokenizer, texts):
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return ids, tokenizer.decode_batch(ids, skip_special_tokens=False)


def assert_equals_library(tokenizer_pair, texts):
    vocabulary, reference_tokenizer = tokenizer_pair
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert (
        ids.to_pylist(),
        vocabulary.decode(ids).to_pylist(),
    ) == round_trip_with_library(reference_tokenizer, texts)


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_encoding_matches_library_for_arbitrary_text(both, texts):
    assert_equals_library(both, texts)


def test_encoding_matches_library_for_latin_characters_and_punctuation(both):
    characters = map(chr, [*range(0x400), *range(0x2000, 0x2070)])
    assert_equals_library(
        both, [f"a{char}b {char}{char} !{char}1{char} x" for char in characters]
    )


def test_merge_order_matches_library_for_concatenated_tokens(both):
    vocabulary, _ = both
    tokens = vocabulary.decode(
        pa.array([[token_id] for token_id in range(vocabulary.size)])
    ).to_pylist()
    subwords = [token.removesuffix("</w>").strip() for token in tokens]
    words = list(
        map(
            "".join,
            zip(
                subwords,
                random.Random(0).sample(subwords, len(subwords)),
                subwords,
                strict=True,
            ),
        )
    )
    assert_equals_library(both, [" ".join(words[start::100]) for start in range(100)])


def test_edge_case_documents_round_trip(spark, both):
    vocabulary, reference_tokenizer = both
    expected_ids, expected_texts = round_trip_with_library(
        reference_tokenizer, EDGE_CASE_TEXTS * 2
    )
    encoded_df = encode(documents(spark, EDGE_CASE_TEXTS * 2), vocabulary)
    assert_same_rows(encoded_df, enumerate(expected_ids))
    assert_same_rows(decode(encoded_df, vocabulary), enumerate(expected_texts))
    assert encode(documents(spark, []), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, both):
    vocabulary, reference_tokenizer = both
    encoded_df = table(
        spark, "doc_id long, ids array<int>", [(0, None), (None, [-1, 64, None, 10**6])]
    )
    assert_same_rows(
        decode(encoded_df, vocabulary),
        [(0, ""), (None, reference_tokenizer.decode([64]))],
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer_config = json.loads(tokenizer_file("word_bpe_49k").read_text()) | {
        "normalizer": None
    }
    (tmp_path / "cased.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="split words"):
        Vocabulary(tmp_path / "cased.json")


def test_sample_documents_match_library(spark, data_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_corpus_table(spark, data_dir, "documents").collect()
    results = round_trip_with_library(
        Tokenizer.from_file(str(tokenizer_file("word_bpe_49k"))),
        [doc.text for doc in docs],
    )
    expected = [
        (doc.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc, ids, text in zip(docs, *results, strict=True)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)
