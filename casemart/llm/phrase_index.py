"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each segment of a few megabytes of text has its own posting lists, which bounds
their size regardless of term frequency. A segment is stored as one row, so a single task reads it however the files
are split, and neither building nor searching shuffles any postings.
Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import arrays
from casemart.llm.corpus import readable, select_texts
from casemart.sources.scratch import materialize_as_table

SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 4 << 20

# One row per segment: its documents in order, and each term's word positions relative to the segment start.
_SCHEMA = (
    "segment long, documents array<struct<doc_id: long, n_words: long>>, "
    "postings array<struct<term: string, positions: array<int>>>"
)
_PASSAGE_SCHEMA = (
    "segment long, ordinal int, doc_id long, query_id string, start long, end long"
)
# Parquet v2 stores increasing integers as bit-packed deltas. Readers decode one row group at a time, so the
# writer checks the row group size after every segment.
_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_CASE_FOLD_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b"\0", bytes(range(256)).lower()), np.uint8
)
_CANDIDATES_PER_BATCH = 1 << 20
_SENTINEL_POSITION = 1 << 31


class PhraseIndex:
    """A Parquet-backed index. ``segment`` and ``ordinal`` uniquely identify each indexed row, even if ids repeat."""

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = spark.read.schema(_SCHEMA).parquet(folder)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PhraseIndex":
        """Index every word of every row's ``text`` into a new ``folder``. A null text has no words."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segments = (
                chunk
                for batch in batches
                for chunk in arrays.split_text_batch(batch, segment_bytes)
            )
            for segment_id, segment in enumerate(
                segments, TaskContext.get().partitionId() << 32
            ):
                yield _build_inverted_index(segment, segment_id)

        select_texts(docs).mapInArrow(index_partition, _SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return the ``segment``, ``ordinal``, ``doc_id`` and ``n_words`` of each indexed row."""
        exploded = self._rows.select(
            "segment", F.posexplode("documents").alias("ordinal", "document")
        )
        return exploded.select("segment", "ordinal", "document.*")

    def search(
        self,
        queries: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return the document passages that match ``queries`` (``query_id``, ``text``).

        A phrase is any ``window`` consecutive words of a query, or the whole query if it is shorter or no window is
        given. It matches where its words appear in order with at most ``slop`` intervening words in total; only the
        shortest match at each start position counts. Overlapping matches of a query are merged into one passage,
        from word offset ``start`` to ``end`` (exclusive). Queries are deduplicated, and those without words match
        nothing. They are sent to the segments in blocks of about ``block_bytes``.
        """
        distinct = queries.select(
            F.col("query_id").cast("string"), readable("text").alias("text")
        ).distinct()
        n_blocks = (
            distinct.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
        ) // block_bytes + 1
        block_id = F.pmod(F.xxhash64("query_id", "text"), F.lit(n_blocks))
        results = (
            self._search_block(distinct.filter(block_id == n).toArrow(), window, slop)
            for n in range(n_blocks)
        )
        return reduce(DataFrame.union, map(materialize_as_table, results))

    def _search_block(
        self, queries: pa.Table, window: int | None, slop: int
    ) -> DataFrame:
        terms, term_ids, lengths = _tokenize(queries["text"].combine_chunks())
        phrases = _extract_phrases(term_ids, lengths, window)
        query_ids = queries["query_id"]
        term_count = len(terms)

        def search_segment(rows: pa.Table) -> pa.Table:
            segment = _Segment(rows, term_count)
            matches = [
                passages
                for group in phrases
                for passages in segment.passages(*group, slop)
            ]
            query_idx, start, end = _merged(
                *np.hstack([np.empty((3, 0), np.int64), *matches])
            )
            ordinal = np.searchsorted(segment.bounds, start, "right") - 1
            return pa.table(
                {
                    "segment": pa.repeat(rows["segment"][0], len(query_idx)),
                    "ordinal": ordinal.astype(np.int32),
                    "doc_id": segment.doc_ids.take(ordinal),
                    "query_id": query_ids.take(query_idx),
                    "start": start - segment.bounds[ordinal],
                    "end": end - segment.bounds[ordinal],
                }
            )

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in _group_by_segment(batches):
                yield from search_segment(rows).to_batches()

        # Explode each segment into one row per posting list. Only the first row carries the segment's documents.
        inline_expr = (
            "inline(arrays_zip(postings, array(documents))) AS (posting, documents)"
        )
        exploded = self._rows.selectExpr("segment", inline_expr).select(
            "segment", "documents", "posting.*"
        )
        term_lookup = self._rows.sparkSession.createDataFrame(
            pa.table({"term": terms, "number": np.arange(term_count)})
        )
        filtered = exploded.join(F.broadcast(term_lookup), "term", "left").dropna(
            "all", subset=["number", "documents"]
        )
        return filtered.drop("term").mapInArrow(search_segments, _PASSAGE_SCHEMA)


def _group_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per segment. A segment's rows are contiguous because they are exploded from one stored row."""

    def split_by_segment(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bounds = np.flatnonzero(
            np.diff(batch["segment"].to_numpy(), prepend=-1, append=-1)
        )
        return (batch[start:end] for start, end in pairwise(bounds))

    for _, chunks in groupby(
        chain.from_iterable(map(split_by_segment, batches)),
        key=lambda chunk: chunk["segment"][0].as_py(),
    ):
        yield pa.Table.from_batches(chunks)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms in ``texts``, the term id of each word in order, and each text's word count."""
    data, bounds = arrays.flatten_bytes(texts)
    case_folded = _CASE_FOLD_TABLE[data]
    in_word = case_folded != 0
    starts, ends = arrays.find_runs(in_word, bounds)
    terms, term_ids = arrays.dictionary_encode_slices(
        case_folded[in_word], arrays.lengths_to_offsets(ends - starts)
    )
    return terms.cast(pa.string()), term_ids, np.diff(np.searchsorted(starts, bounds))


def _build_inverted_index(docs: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    terms, term_ids, lengths = _tokenize(docs["text"])
    by_term = np.sort(term_ids.astype(np.int64) << 32 | np.arange(len(term_ids)))
    positions = arrays.to_list_array(
        arrays.lengths_to_offsets(np.bincount(term_ids)), by_term.astype(np.int32)
    )
    documents = arrays.to_list_array(
        np.array([0, len(docs)]), arrays.structs(doc_id=docs["doc_id"], n_words=lengths)
    )
    postings = arrays.to_list_array(
        np.array([0, len(terms)]), arrays.structs(term=terms, positions=positions)
    )
    return pa.record_batch(
        {"segment": [segment_id], "documents": documents, "postings": postings}
    )


def _extract_phrases(
    term_ids: np.ndarray, lengths: np.ndarray, window: int | None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each query's distinct phrases, as one (query indices, term id matrix) pair per phrase length."""
    starts = arrays.lengths_to_offsets(lengths)
    widths = lengths.clip(max=window)
    groups = []
    for width in np.unique(widths[widths > 0]):
        query_idx = np.flatnonzero(widths == width)
        counts = lengths[query_idx] - width + 1
        terms = np.lib.stride_tricks.sliding_window_view(term_ids, width)[
            arrays.concat_ranges(starts[query_idx], counts)
        ]
        distinct = np.unique(
            np.column_stack([np.repeat(query_idx, counts).astype(np.int32), terms]),
            axis=0,
        )
        groups.append((distinct[:, 0], distinct[:, 1:]))
    return groups


def _merged(query_idx: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge each query's overlapping matches into passages, returned as three rows: query index, start and end."""
    key_prefix = query_idx.astype(np.int64) << 32
    starts = np.sort(key_prefix | start)
    ends = np.sort(key_prefix | end)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


class _Segment:
    """One segment's documents and its posting lists for the terms in a query block."""

    def __init__(self, rows: pa.Table, term_count: int):
        documents = rows["documents"].drop_null()[0].values
        self.doc_ids = documents.field("doc_id")
        self.bounds = arrays.lengths_to_offsets(documents.field("n_words").to_numpy())

        postings = rows.select(["number", "positions"]).drop_null().sort_by("number")
        positions = postings["positions"].combine_chunks()
        self._frequency = np.zeros(term_count, np.int64)
        self._frequency[postings["number"].to_numpy()] = (
            positions.value_lengths().to_numpy()
        )
        self._first = arrays.lengths_to_offsets(self._frequency)
        self._positions = positions.flatten().to_numpy()
        self._postings = np.append(
            arrays.parent_indices(self._frequency) << 32 | self._positions,
            term_count << 32,
        )

    def passages(
        self, query_idx: np.ndarray, terms: np.ndarray, slop: int
    ) -> Iterator[np.ndarray]:
        """Yield merged matches for phrases of equal length, processing candidates in bounded batches."""
        has_all_terms = (self._frequency > 0)[terms].all(1)
        query_idx = query_idx[has_all_terms]
        terms = terms[has_all_terms]
        for chunk in arrays.batch_slices(
            self._frequency[terms].min(1) * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase_idx, start = self._intersect(terms[chunk], slop)
            end = (
                self._complete(terms[chunk], phrase_idx, start)
                if slop
                else start + terms.shape[1]
            )
            document_end = self.bounds[np.searchsorted(self.bounds, start, "right")]
            is_match = end <= np.minimum(document_end, start + terms.shape[1] + slop)
            yield _merged(
                query_idx[chunk][phrase_idx[is_match]], start[is_match], end[is_match]
            )

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, each shifted back by its term's offset, to get candidate phrases and starts.

        A phrase's rarest term generates the candidates, and the other terms filter them in ascending frequency.
        """
        anchor_offsets, *other_offsets = np.argsort(self._frequency[terms], axis=1).T
        anchors = terms[np.arange(len(terms)), anchor_offsets]
        phrase_idx = arrays.parent_indices(self._frequency[anchors])
        start = (
            self._positions[
                arrays.concat_ranges(self._first[anchors], self._frequency[anchors])
            ]
            - anchor_offsets[phrase_idx]
        )
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for offsets in other_offsets:
            expected_positions = start + offsets[phrase_idx]
            within_slop = (
                self._next(terms[phrase_idx, offsets[phrase_idx]], expected_positions)
                <= expected_positions + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _complete(
        self, terms: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return each candidate's earliest end, requiring its first term at ``start`` and the rest in order."""
        positions = np.where(
            self._next(terms[phrase_idx, 0], start) == start, start, _SENTINEL_POSITION
        )
        for column in terms.T[1:]:
            positions = self._next(column[phrase_idx], positions + 1)
        return positions + 1

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position."""
        key_prefix = terms.astype(np.int64) << 32
        return np.minimum(
            self._postings[np.searchsorted(self._postings, key_prefix | positions)]
            - key_prefix,
            _SENTINEL_POSITION,
        )
