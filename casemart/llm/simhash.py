"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) over word shingles."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm.corpus import readable, select_texts, exclude_documents
from casemart.llm.groups import with_component
from casemart.llm.trie_join import hamming_links
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import lookup_join
from casemart.sources.scratch import materialize_as_table

_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the lowest id in its group).

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``, and each
    connected component is a duplicate group. Null and blank texts have fingerprint 0 and are matched as usual.
    Duplicate input rows are preserved. ``component_id`` is null only if every id in the group is null.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                1, "fingerprint", _compute_fingerprints(batch["text"], shingle_words)
            )

    fingerprints = materialize_as_table(
        select_texts(docs).mapInArrow(
            fingerprint_batches, "doc_id long, fingerprint long"
        )
    )
    edges = hamming_links(
        fingerprints.select(F.col("fingerprint").alias("value")), max_distance
    )
    return with_component(fingerprints, edges, "fingerprint", "doc_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest id in each ``near_duplicates`` group.

    If several rows in a group share that id, keep the one whose JSON representation sorts first.
    """
    groups = materialize_as_table(near_duplicates(docs, shingle_words, max_distance))
    is_representative = F.expr("doc_id <=> component_id")
    duplicate_ids = materialize_as_table(
        groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    deduplicated = exclude_documents(
        docs, groups.filter(~is_representative).select("doc_id").union(duplicate_ids)
    )
    if duplicate_ids.isEmpty():
        return deduplicated

    # A non-unique id cannot identify a group's representative, so add the fingerprint to the join key.
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return _compute_fingerprints(texts, shingle_words)

    rows = lookup_join(
        docs.select("doc_id", F.struct("*").alias("row")),
        broadcast_if_small(duplicate_ids),
        ["doc_id"],
    )
    rows = rows.withColumn(
        "fingerprint", F.arrow_udf(fingerprint_texts, "long")(readable("row.text"))
    )
    candidates = lookup_join(
        rows, groups.filter(is_representative).distinct(), ["doc_id", "fingerprint"]
    )
    representatives = candidates.groupBy("component_id").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return deduplicated.union(representatives.select("row.*"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text.as_py(), shingle_words)
        for text in texts.cast(pa.large_binary())
    )
    return pa.array(np.frombuffer(packed, np.int64))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. Words are split on ASCII whitespace, and
    only A to Z are lowercased.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
