"""URL filtering by hand-written rules and learnt path templates, in built-in functions only.

The paths of a host form a tree, which is generalised one level at a time. Numbers and ids in a segment become
placeholders. A branch then joins its parent's wildcard branch ``*`` if it is rare, or if its share of bad pages
cannot be told from that of its siblings. What lies below merged branches is pooled before the next level is judged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import lookup_join
from casemart.sources.scratch import materialize_as_table

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = r"(?i)(?<![0-9a-z])[0-9a-f][0-9a-f-]{15,}+"
_MARKUP = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w{1,32};"
)
_NOT_SYMBOLS = r"[^#$%&*+=@^_|~!]++"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """A branch is kept apart if it has ``min_pages`` and differs from its siblings by ``min_z`` standard errors.

    Purity is a template's share of bad pages after adding ``prior_pages`` imaginary ones at ``prior_purity``, and
    the template is rejected from ``reject_purity``. All segments below ``max_depth`` are one wildcard, ``**``.
    """

    min_pages: int = 5
    min_z: float = 2.58
    prior_pages: float = 4.0
    prior_purity: float = 0.2
    reject_purity: float = 0.7
    max_depth: int = 8


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Each row's ``page_id``, ``host``, ``path``, deciding ``rule``, ``verdict``, ``template`` and its ``purity``.

    ``is_bad`` labels the rows to learn from and is null on the others. The longest fitting rule decides, a
    blocking one on a tie; without one, the template does. A ``url`` that is null or lacks ``://`` has an empty
    host and path. Repeated rows all count, and a template without labels has the prior purity.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, part), F.lit(""))
        for part in (1, 2)
    )
    parsed = pages.select(
        "page_id", F.translate(host, ascii_uppercase, ascii_lowercase), path, is_bad
    )
    parsed = parsed.toDF("page_id", "host", "path", "is_bad")
    parsed = materialize_as_table(
        parsed.withColumn("segments", _path_segments(settings.max_depth))
    )

    templates = broadcast_if_small(_learn_templates(parsed, settings))
    learnt = F.when(F.col("purity") >= settings.reject_purity, "block").otherwise(
        "allow"
    )
    rule = _match_rule(rules)
    return lookup_join(parsed, templates, ["host", "segments"]).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], learnt).alias("verdict"),
        "template",
        "purity",
    )


def is_junk_page(html: Column | str, max_symbol_share: float = 0.05) -> Column:
    """A weak label for where no reviewed ones exist: the visible text is blank or full of symbols. Null for null."""
    visible = F.btrim(F.regexp_replace(html, _MARKUP, ""), F.lit(" \t\r\n"))

    def is_junk(text: Column) -> Column:
        return F.length(
            F.regexp_replace(text, _NOT_SYMBOLS, "")
        ) >= max_symbol_share * F.length(text)

    # Passing the text as a lambda's argument strips the markup once, not once for each use.
    return F.exists(F.array(visible), is_junk)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    fitting = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return F.coalesce(
        *fitting, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _path_segments(max_depth: int) -> Column:
    general = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.array_remove(F.split(general, "/"), "")
    folded = F.array_append(F.slice(segments, 1, max_depth), "**")
    return F.when(F.size(segments) > max_depth, folded).otherwise(segments)


def _learn_templates(parsed: DataFrame, settings: TemplateSettings) -> DataFrame:
    """The ``template`` and its ``purity`` for each distinct ``host`` and ``segments``."""
    counted = parsed.groupBy("host", "segments").agg(
        F.count("*"), F.count("is_bad"), F.count_if("is_bad")
    )
    paths = materialize_as_table(
        counted.toDF("host", "segments", *_COUNT_COLUMNS).withColumn(
            "template", F.lit("")
        )
    )
    (depth,) = paths.agg(F.max(F.size("segments"))).first()
    for level in range(depth or 0):
        paths = materialize_as_table(_extend_templates(paths, level, settings))

    prior_bad = settings.prior_pages * settings.prior_purity
    smoothed = (F.col("bad") + prior_bad) / (F.col("labelled") + settings.prior_pages)
    purities = _sum_counts(paths, "host", "template").select(
        "host", "template", smoothed.alias("purity")
    )
    judged = lookup_join(
        paths, broadcast_if_small(purities), ["host", "template"]
    ).replace("", "/", "template")
    return judged.drop(*_COUNT_COLUMNS)


def _extend_templates(
    paths: DataFrame, level: int, settings: TemplateSettings
) -> DataFrame:
    """``paths``, with the segment at ``level`` or a wildcard added to the template of those that reach it."""
    parent = ["host", "template"]
    branch = ["host", "template", "segment"]
    paths = paths.withColumn("segment", F.get("segments", level))
    branches = _sum_counts(paths.filter("segment IS NOT NULL"), *branch)
    parents = _sum_counts(branches, *parent).toDF(
        *parent, *(f"parent_{count}" for count in _COUNT_COLUMNS)
    )
    frequent = lookup_join(
        branches.filter(F.col("pages") >= settings.min_pages), parents, parent
    )
    apart = frequent.filter(~_is_similar_to_siblings(settings.min_z)).select(
        *branch, F.col("segment").alias("literal")
    )

    longer = F.concat("template", F.lit("/"), F.coalesce("literal", F.lit("*")))
    joined = lookup_join(paths, broadcast_if_small(apart), branch, "left")
    return joined.withColumn("template", F.nvl2("segment", longer, "template")).drop(
        "segment", "literal"
    )


def _is_similar_to_siblings(min_z: float) -> Column:
    """A two-proportion z-test of a branch against the rest of its parent. It takes labels on both sides to be alike."""
    own = F.col("labelled")
    others = F.col("parent_labelled") - F.col("labelled")
    pooled = F.col("parent_bad") / F.col("parent_labelled")
    gap = F.col("bad") / own - (F.col("parent_bad") - F.col("bad")) / others
    error = F.sqrt(pooled * (1 - pooled) * (1 / own + 1 / others))
    return F.when((own > 0) & (others > 0), F.abs(gap) <= min_z * error).otherwise(
        False
    )


def _sum_counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(count).alias(count) for count in _COUNT_COLUMNS)
    )
