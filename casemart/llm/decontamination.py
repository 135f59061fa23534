"""Detect and remove training documents that contain benchmark text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm.corpus import exclude_documents
from casemart.llm.phrase_index import PhraseIndex
from casemart.sources.scratch import scratch_folder

WINDOW_WORDS = 10


def contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return each indexed row's ``doc_id``, ``n_words``, ``n_hit``, matched benchmark ``items`` and ``passages``.

    ``n_hit`` counts the words covered by a match of ``window`` consecutive words of an item (``item_id``, ``text``),
    or of the whole item if it is shorter. ``items`` holds distinct ids, sorted as strings; a null id becomes the
    empty string. Null texts have no words, and duplicate documents each get a row.
    """
    grouped_matches = _find_benchmark_matches(index, benchmark, window, slop).groupBy(
        "segment", "ordinal"
    )
    matches_per_doc = grouped_matches.agg(
        F.sort_array(F.collect_set("query_id")).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("passages"),
    )
    joined = index.documents().join(matches_per_doc, ["segment", "ordinal"], "left")
    filled = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("items", "passages")}
    )
    return filled.select(
        "doc_id",
        "n_words",
        _count_covered_words(F.col("passages")).alias("n_hit"),
        "items",
        "passages",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that match the benchmark. Rows that share a ``doc_id``, including null, are dropped together."""
    index = PhraseIndex.build(docs, scratch_folder(docs.sparkSession, "phrase-index"))
    return exclude_documents(
        docs, _find_benchmark_matches(index, benchmark, window, slop)
    )


def _find_benchmark_matches(
    index: PhraseIndex, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    return index.search(
        benchmark.selectExpr("coalesce(string(item_id), '') AS query_id", "text"),
        window,
        slop,
    )


def _count_covered_words(passages: Column) -> Column:
    """Count the words in the union of ``passages``, which must be sorted by start position."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(word_count.alias("words"), max_end.alias("reached"))

    def merge_passage(acc: Column, passage: Column) -> Column:
        start, end = (
            F.greatest(acc["reached"], passage[bound]) for bound in ("start", "end")
        )
        return make_state(acc["words"] + end - start, end)

    zero = F.lit(0).cast("long")
    return F.aggregate(passages, make_state(zero, zero), merge_passage)["words"]
