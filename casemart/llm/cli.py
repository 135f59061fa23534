"""Command line entry point: ``python -m casemart.llm <query> --data TABLES [--save FOLDER]``."""

import argparse
from collections.abc import Sequence

from casemart.llm import queries
from casemart.session import start_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.warc_round_trip,
        queries.simhash_groups,
        queries.url_verdicts,
        queries.embedding_groups,
        queries.benchmark_contamination,
        queries.document_shards,
        queries.bpe_round_trip,
        queries.quality_scores,
        queries.personal_data,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="casemart.llm", description="Run a ready-made corpus query."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--save", help="new folder for the whole result, as Parquet")
    options = parser.parse_args(argv)
    result_df = QUERIES[options.query](start_session(), options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
