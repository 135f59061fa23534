"""Test helpers and small inputs for the corpus operators. All texts are synthetic."""

import random

from pyspark.sql.types import StructType

from casemart.operators.bounded import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!! 42",
    "a",
    "İstanbul ΟΔΟΣ \u00a0x\x1fy\x00z",
    "😀 e\u0301 中文",
]
EDGE_CASE_TEXTS += ["ab " * 70_000, "z" * 99_999]


def table(spark, ddl, rows):
    return create_local_df(spark, rows, StructType.fromDDL(ddl))


def documents(spark, texts):
    """Create documents with ids from 0, plus extra columns that collide with the operators' internal column names."""
    rows = [(doc_id, text, "x", "x", "x", "x") for doc_id, text in enumerate(texts)]
    return table(
        spark,
        "doc_id long, text string, size string, row string, spans string, fingerprint string",
        rows,
    )


def index_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def random_text(
    seed,
    num_words,
    vocabulary=tuple(
        f"w{chr(97 + a)}{chr(97 + b)}" for a in range(20) for b in range(20)
    ),
):
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def reference_connected_components(ids, has_edge):
    """Map each id to the lowest id in its connected component, with edges defined by ``has_edge``."""
    component_by_id = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_id:
                component_by_id[node] = root
                stack += [
                    other
                    for other in ids
                    if other not in component_by_id and has_edge(node, other)
                ]
    return component_by_id
