"""Turn raw documents into token ids: language filtering, deduplication, decontamination, redaction and encoding.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns.
Run it as ``python corpus_pipeline.py --data TABLES --save FOLDER``, or with the same arguments via ``spark-submit``.
With ``--stages STORE``, each stage's output is persisted so that an interrupted run can resume.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casemart.llm import bpe, decontamination, language, pii, simhash
from casemart.llm.corpus import read_corpus_table
from casemart.llm.queries import with_token_digests, load_word_vocabulary
from casemart.session import start_session
from casemart.sources.store import TableStore


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents, and drop documents that match none of its languages."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return pii.redact(docs, pii.find_personal_data(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, its token count, and digests of the ids and of the decoded text."""
    return with_token_digests(
        bpe.encode(docs, load_word_vocabulary(), with_decoded=True)
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, writing each output to the shared scratch space."""
    return run_stages(TableStore.temporary(spark), sf_dir)


def run_stages(store: TableStore, data_dir: str) -> DataFrame:
    """Commit each stage's output to ``store`` as a Parquet table named after the stage, and return the final output.

    Stages that are already committed are skipped. Raises ``ValueError`` if the store belongs to a different corpus.
    """
    docs = read_corpus_table(store.spark, data_dir, "documents")
    for name, stage in STAGES:
        with store.change() as txn:
            if (
                stored_corpus_dir := txn.notes.setdefault("corpus", data_dir)
            ) != data_dir:
                raise ValueError(
                    f"the store holds the stages of {stored_corpus_dir}, not of {data_dir}"
                )
            if name not in txn.tables:
                txn.replace(name, stage(store.spark, docs, data_dir))
            docs = txn.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--save", required=True, help="new folder for the token ids, as Parquet"
    )
    parser.add_argument(
        "--stages",
        help="store for each stage's result, from which a stopped run resumes",
    )
    args, spark = parser.parse_args(), start_session()
    store = (
        TableStore(spark, args.stages) if args.stages else TableStore.temporary(spark)
    )
    run_stages(store, args.data).write.parquet(args.save)
    for name, _ in STAGES:
        print(f"{name}: {store.read(name).count():,} documents")


if __name__ == "__main__":
    main()
