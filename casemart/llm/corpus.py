"""Corpus table reader and helpers shared by all operators."""

import sys
from functools import cache

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators.bounded import broadcast_if_small

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``embeddings``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def readable(text: Column | str) -> Column:
    """Sanitize text for tasks: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the user has already configured it.

    Tasks process a few megabytes at a time. A larger batch would only be buffered in several off-heap copies.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid name collisions with an operator's own columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), readable("text").alias("text"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in ``excluded_docs``, using a null-safe anti join."""
    ids = broadcast_if_small(excluded_docs.select("doc_id").distinct())
    return docs.alias("docs").join(
        ids.alias("ids"), F.expr("docs.doc_id <=> ids.doc_id"), "left_anti"
    )


@cache
def character_table(*classes: str) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of its first matching regex class, or 0 if none."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in reversed(list(enumerate(classes, 1))):
        for run in regex.finditer(f"(?V1){pattern}+", all_chars):
            table[run.start() : run.end()] = class_id
    return table
