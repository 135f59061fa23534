"""Predefined corpus queries. Each applies one operator to a full table using its production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.llm import (
    bpe,
    decontamination,
    embeddings,
    language,
    pii,
    quality,
    sharding,
    simhash,
    urls,
    warc,
)
from casemart.llm.corpus import in_fold, read_corpus_table
from casemart.llm.phrase_index import PhraseIndex
from casemart.llm.pii_mentions import KINDS
from casemart.llm.vocabulary import Vocabulary
from casemart.sources.scratch import materialize_as_table, scratch_folder

URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)
SHARDS = 40
MIN_QUALITY = 0.3


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase word vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A third of the documents are held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    prediction = language.identify_language(
        "text", language.fit_language_model(docs.filter(~held_out))
    )
    labelled = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return labelled.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    archive_dir = scratch_folder(spark, "warc")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    pages = warc.read_pages(spark, archive_dir, payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the junk rate of its path template."""
    return urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        urls.is_junk_page("html"),
        URL_RULES,
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is the representative."""
    return embeddings.near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark and a digest of the matched items."""
    index = PhraseIndex.build(
        read_corpus_table(spark, data_dir, "documents"),
        scratch_folder(spark, "phrase-index"),
    )
    return decontamination.contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of ``SHARDS`` shards of near-equal byte size.

    ``grown_shard`` is always null, because adding a size-balanced shard recomputes every shard boundary.
    """
    assignments = sharding.shard_documents(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"),
        load_word_vocabulary(),
        with_decoded=True,
    )
    return with_token_digests(encoded).drop("ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``ids`` for auditing an encoding."""
    return encoded.select(
        "doc_id",
        _array_size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Labels for a fifth of the documents are held out."""
    held_out = in_fold(0, 5)
    statistics = materialize_as_table(
        quality.document_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    model = quality.fit_quality_model(
        statistics, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    scores = quality.score_quality(statistics, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest of standard-format matches, plus a list of all spans."""

    def format_spans(column_name: str) -> Column:
        return F.expr(
            f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    counts = [
        _array_size(F.expr(f"filter(base, span -> span.kind = '{kind}')")).alias(
            f"n_{kind}"
        )
        for kind in KINDS
    ]
    detections = pii.find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2(format_spans("base"), 256)
    return detections.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")
