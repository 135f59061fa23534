"""Fuzzy matching primitives: word normalization, trigrams, deletion variants and segments."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.functions.literals import typed_literal

# SQL templates with `{0}` as the input, shared with the SQL interface. The trigram pattern captures three
# characters at every position, except where they would span two padded words.
DEFINITIONS = {
    "word_form": r"lower(trim(regexp_replace({0}, r'[^\pL\p{{Nd}}]+', ' ')))",
    "trigrams": "array_distinct(regexp_extract_all('  ' || replace({0}, ' ', '  ') || ' ', '(?=(.(?!  )..)).', 1))",
}


def word_form(text_expr: str) -> Column:
    """Normalize a SQL string expression to lowercase words (runs of letters and digits) separated by single spaces."""
    return F.expr(DEFINITIONS["word_form"].format(text_expr))


def trigrams(column: str) -> Column:
    """Return the distinct character trigrams of a column normalized with ``word_form``.

    Each word is padded with two spaces before and one after, so word order does not matter.
    """
    return F.expr(DEFINITIONS["trigrams"].format(column))


def deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return every distinct string obtained by deleting at most ``max_deletions`` characters.

    Two strings within that edit distance always share a variant.
    """

    def single_deletions(variant: Column) -> Column:
        # The position past the end deletes nothing, which keeps the variant itself.
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions,
            lambda position: F.overlay(variant, F.lit(""), position, F.lit(1)),
        )

    variants = F.array(text)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, single_deletions)))
    return variants


def shifted_segments(text: Column, max_edits: int) -> Column:
    """Return segment-based blocking keys for an edit-distance join (Li et al., VLDB 2011).

    The number of keys depends on ``max_edits``, not on string length. Two strings within that edit distance always
    share a key: if the shorter is split into ``max_edits + 1`` segments, at least one appears unchanged in the
    other, shifted by at most ``max_edits`` positions.
    """

    def segment_key(spec: Column) -> Column:
        length = F.length(text) - spec["shorter_by"]
        start, end = (
            (length * (spec["segment"] + n) / (max_edits + 1)).cast("int")
            for n in (0, 1)
        )
        return F.struct(
            length,
            spec["segment"],
            F.substring(text, start + spec["shift"] + 1, end - start),
        )

    specs = [
        {"shorter_by": shorter_by, "segment": segment, "shift": shift}
        for shorter_by, segment, shift in product(
            range(max_edits + 1), range(max_edits + 1), range(-max_edits, max_edits + 1)
        )
    ]
    return F.array_distinct(
        F.transform(
            typed_literal(specs, "array<struct<shorter_by:int,segment:int,shift:int>>"),
            segment_key,
        )
    )
