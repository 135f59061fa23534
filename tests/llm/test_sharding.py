import random
import zlib
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from casemart.llm import queries
from casemart.llm.sharding import assign_shards, shard_documents
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, table
from tests.support import assert_same_rows


def min_shard_capacity(sizes, n_shards):
    @cache
    def min_capacity_from(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), min_capacity_from(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    return min_capacity_from(0, n_shards)


def loads(assignments):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    sizes, counts = Counter(), Counter()
    for row in sorted(assignments, key=lambda row: row.slot):
        assert row.slot == counts[row.shard]
        sizes[row.shard] += row.size
        counts[row.shard] += 1
    return sizes


def collect_shard_assignments(df, n_shards):
    return sorted(
        assign_shards(df, n_shards, F.col("key"), F.col("size"), F.col("id")).collect()
    )


@pytest.mark.parametrize(("shards", "hot_rows"), [(1, 0), (7, 0), (12, 100), (90, 0)])
def test_minimizes_max_shard_size(spark, shards, hot_rows):
    rng = random.Random(shards)
    keys = [rng.randrange(60) for _ in range(200)] + [30] * hot_rows
    rows = [
        (key, row_id, int(rng.paretovariate(1.1) * 10))
        for row_id, key in enumerate(keys)
    ]
    group_sizes = [
        sum(size for row_key, _, size in rows if row_key == key)
        for key in sorted(set(keys))
    ]

    assignments = collect_shard_assignments(
        table(spark, "key long, id long, size long", rows), shards
    )
    assert max(loads(assignments).values()) == min_shard_capacity(group_sizes, shards)
    assert sorted(loads(assignments)) == list(range(min(shards, len(group_sizes))))
    assert assignments == sorted(assignments, key=lambda row: (row.shard, row.slot))
    assert len({(row.key, row.shard) for row in assignments}) == len(group_sizes)


def test_sharding_many_groups_is_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id AS key", "id", "IF(id % 997 = 0, 9000, 1 + pmod(hash(id), 9)) AS size"
    )
    assignments = collect_shard_assignments(df, 9)
    assert assignments == collect_shard_assignments(df.repartition(3), 9)

    reduced_capacity = max(loads(assignments).values()) - 1
    n_shards = 1
    load = 0
    for row in assignments:
        n_shards, load = (
            (n_shards, load + row.size)
            if load + row.size <= reduced_capacity
            else (n_shards + 1, row.size)
        )
    assert n_shards > 9


def test_handles_edge_case_documents(spark):
    texts = EDGE_CASE_TEXTS * 2
    assignments = index_by_id(shard_documents(documents(spark, texts), 4))
    payloads = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(payload) + 16, zlib.crc32(payload))
        for doc_id, payload in enumerate(payloads)
    ]
    assert_same_rows((row[:3] for row in assignments.values()), expected)
    assert len(
        {(payloads[doc_id], row.shard) for doc_id, row in assignments.items()}
    ) == len(set(payloads))
    assert len(loads(assignments.values())) == 4


def test_handles_duplicate_rows_and_empty_input(spark):
    docs_df = table(
        spark, "doc_id long, text string", [(1, "a"), (1, "a"), (None, "a")]
    )
    assert_same_rows(
        shard_documents(docs_df, 2).select("doc_id", "shard", "slot"),
        [(None, 0, 0), (1, 0, 1), (1, 0, 2)],
    )
    assert shard_documents(docs_df.limit(0), 2).collect() == []


def test_scans_input_once(spark):
    docs_df = documents(spark, map(str, range(50)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        len(
            shard_documents(docs_df.mapInArrow(count_rows, docs_df.schema), 4).collect()
        )
        == rows_read.value
        == 50
    )


def test_sample_documents_populate_all_shards(spark, data_dir):
    assert sorted(loads(queries.document_shards(spark, data_dir).collect())) == list(
        range(queries.SHARDS)
    )
