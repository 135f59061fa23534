"""Byte-pair encoding with a pair occurrence index.

Each task concatenates the distinct words of its texts and indexes the positions of every mergeable pair. Merges are
then applied in ascending rank order, each at all of its positions at once, and newly created pairs are indexed
under their own ranks. Consecutive ranks that cannot affect each other are applied in a single step, called a wave.
The token ids match those of the ``tokenizers`` library for the same tokenizer file.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import arrays
from casemart.llm.corpus import select_texts
from casemart.llm.vocabulary import Vocabulary

_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 18
_GAP = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id`` and token ``ids``. Null or empty text yields no ids.

    No special tokens are added, but those that appear literally in the text are recognised. ``with_decoded`` adds
    a ``decoded`` column with the ids converted back to text, which avoids a second pass through ``decode``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in arrays.split_text_batch(batch, _BATCH_BYTES):
                encoded = sub_batch.set_column(
                    1, "ids", encode_texts(sub_batch["text"], vocabulary)
                )
                yield from (
                    _append_decoded(encoded, vocabulary) if with_decoded else [encoded]
                )

    return select_texts(docs).mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``decoded``. Null and unknown ids are skipped."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                sub_batch.drop_columns("ids")
                for sub_batch in _append_decoded(batch, vocabulary)
            )

    valid_ids = F.filter(
        F.coalesce("ids", F.array()),
        lambda token: token.between(0, vocabulary.size - 1),
    )
    tokens_df = encoded.select(F.col("doc_id").cast("long"), valid_ids.alias("ids"))
    return tokens_df.mapInArrow(decode_batches, "doc_id long, decoded string")


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each text's token ids. Texts are chunked at word boundaries, and each distinct chunk is encoded once."""
    data, text_offsets = arrays.flatten_bytes(texts)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = (
        ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
        & (data[:-1] > ord(" "))
        & (data[:-1] < 0x7F)
    )
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    chunks, chunk_indices = arrays.dictionary_encode_slices(data, boundaries)
    chunk_tokens = _encode_chunks(chunks.cast(pa.string()), vocabulary).take(
        chunk_indices
    )
    return arrays.to_list_array(
        chunk_tokens.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        chunk_tokens.values,
    )


def _encode_chunks(chunks: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each chunk's token ids. Internally, chunks that need word splitting precede single-word chunks."""
    is_single_word, single_words = vocabulary.single_words(chunks)
    words, chunk_offsets, special_tokens = vocabulary.split(
        chunks.filter(~is_single_word).to_pylist()
    )
    symbols, word_starts = _symbols(pa.concat_arrays([words, single_words]), vocabulary)
    symbols[word_starts[list(special_tokens)]] = list(special_tokens.values())
    _PairIndex(symbols, vocabulary).merge_all()

    token_positions = np.flatnonzero(symbols != _GAP)
    chunk_starts = np.append(word_starts[chunk_offsets], word_starts[len(words) + 1 :])
    input_order = (
        np.where(
            is_single_word,
            len(chunk_offsets) - 1 + is_single_word.cumsum(),
            (~is_single_word).cumsum(),
        )
        - 1
    )
    return arrays.to_list_array(
        np.searchsorted(token_positions, chunk_starts), symbols[token_positions]
    ).take(input_order)


def _append_decoded(
    encoded: pa.RecordBatch, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for row_slice in arrays.batch_slices(
        encoded["ids"].value_lengths().to_numpy(), _BATCH_TOKENS
    ):
        yield encoded[row_slice].append_column(
            "decoded", vocabulary.decode(encoded["ids"][row_slice])
        )


def _symbols(words: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte-level ids of all words, with a ``_GAP`` sentinel around each word, and the word offsets."""
    data, offsets = arrays.flatten_bytes(words)
    symbols = vocabulary.byte_ids[data]
    last_byte_indices = offsets[1:] - 1
    symbols[last_byte_indices] = vocabulary.final_byte_ids[data[last_byte_indices]]
    return np.insert(symbols, offsets, _GAP), offsets + np.arange(len(offsets)) + 1


class _PairIndex:
    """A doubly linked list of symbols, plus the (rank, start position) entries of the pairs in each pending wave.

    A merge overwrites the left symbol with the merged one and the right symbol with ``_GAP``. Stale entries are
    deleted lazily: they stay in the index until their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary):
        self._symbols = symbols
        self._vocabulary = vocabulary
        self._following = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._preceding = self._following - 2
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols) - 1, _BATCH_TOKENS):
            self._add(
                np.arange(
                    start, min(start + _BATCH_TOKENS, len(symbols) - 1), dtype=np.int32
                )
            )

    def merge_all(self) -> None:
        while self._active:
            entries = np.sort(
                np.concatenate(self._occurrences.pop(heapq.heappop(self._active)))
            )
            positions, (left, right, merged) = (
                entries.astype(np.int32),
                self._vocabulary.merges[entries >> 32].T,
            )
            can_merge = (self._symbols[positions] == left) & (
                self._symbols[self._following[positions]] == right
            )
            can_merge[1:] &= entries[1:] != entries[:-1]
            if (is_repeat := can_merge & (left == right)).any():
                can_merge[is_repeat] = self._disjoint(positions[is_repeat])
            if can_merge.any():
                self._merge(positions[can_merge], merged[can_merge])

    def _disjoint(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of non-overlapping pairs: every other pair in each run of equal symbols, from the left."""
        index = np.arange(len(positions))
        is_run_start = np.append(True, self._following[positions[:-1]] != positions[1:])
        return (index - np.maximum.accumulate(index * is_run_start)) % 2 == 0

    def _merge(self, positions: np.ndarray, merged: np.ndarray) -> None:
        right_positions = self._following[positions]
        next_positions = self._following[right_positions]
        self._symbols[positions], self._symbols[right_positions] = merged, _GAP
        self._following[positions], self._preceding[next_positions] = (
            next_positions,
            positions,
        )
        self._add(np.concatenate([self._preceding[positions], positions]))

    def _add(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(
            self._symbols[positions], self._symbols[self._following[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks >= 0])
        waves = self._vocabulary.waves[entries >> 32]
        starts = np.flatnonzero(np.diff(waves, prepend=-1)).tolist()
        for wave, start, end in zip(
            waves[starts].tolist(), starts, [*starts[1:], len(entries)], strict=False
        ):
            if wave not in self._occurrences:
                heapq.heappush(self._active, wave)
            self._occurrences.setdefault(wave, []).append(entries[start:end])
