"""PII detection and redaction using pattern bootstrapping (based on Agichtein and Gravano, DL 2000).

The seeds are emails, IP addresses, card numbers and phone numbers in standard formats. The words around each
identifier-like string form its context patterns, giving a bipartite graph of patterns and distinct instances. A
pattern is trusted if enough of its instances are known and of the same kind. Its other instances are then labelled
too, with lower confidence, so each iteration can discover patterns that never occur with a seed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from casemart.llm.corpus import readable, select_texts
from casemart.llm.pii_mentions import KINDS, find_mentions
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import lookup_join
from casemart.sources.scratch import materialize_as_table

_MENTION_TYPE = "struct<kind: string, start: long, end: long, is_base: boolean, instance: long, patterns: array<string>>"
_ROW_KEY = ["doc_id", "text_hash"]
_BATCH_ROWS = 512


@dataclass(frozen=True)
class BootstrapSettings:
    """Bootstrapping parameters. A trusted pattern needs ``min_support`` known instances of a kind and ``min_confidence``.

    Pattern confidence is the summed confidence of those instances divided by (total instances + 1), with each unknown
    instance weighted by ``unknown_weight``. ``damping`` caps a learnt instance's confidence relative to a seed's.
    """

    iterations: int = 3
    min_support: int = 5
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    damping: float = 0.95


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, standard-format ``base`` spans and all ``spans`` (base and learnt).

    A span has a ``kind``, ``start`` and exclusive ``end`` in code points. Spans are sorted by kind, in ``KINDS``
    order, then by start. Base spans of different kinds may overlap. Every occurrence of a learnt identifier is
    flagged unless it overlaps a base span. ``seeds`` (``kind``, ``value``) adds known identifiers of any kind. A
    null text has no spans, and duplicate texts do not increase pattern support.
    """
    scanned = materialize_as_table(_scan_mentions(docs))
    mentions = scanned.select(*_ROW_KEY, F.inline("mentions"))
    known = mentions.select("instance", "kind")
    if seeds is not None:
        known = known.union(
            seeds.dropna(subset="value").select(F.xxhash64(F.lower("value")), "kind")
        )
    known = (
        known.dropna()
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"), F.lit(1.0).alias("confidence"))
    )
    graph = mentions.select(
        "instance", F.explode("patterns").alias("pattern")
    ).distinct()
    identifiers = bootstrap(
        materialize_as_table(graph), materialize_as_table(known), settings
    )

    matched = lookup_join(
        mentions.where("NOT is_base").drop("kind"),
        broadcast_if_small(identifiers),
        ["instance"],
    )
    learnt_spans = matched.groupBy(*_ROW_KEY).agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("learnt")
    )
    base_spans = F.expr(
        "transform(filter(mentions, m -> m.is_base), m -> struct(m.kind, m.start, m.end))"
    )
    spans = F.concat(base_spans, F.coalesce("learnt", F.array()))
    joined = lookup_join(scanned, learnt_spans, _ROW_KEY, "left")
    return joined.select(
        *_ROW_KEY,
        _sort_spans(base_spans).alias("base"),
        _sort_spans(spans).alias("spans"),
    )


def bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Expand ``seeds`` (``instance``, ``kind``, ``confidence``) with instances inferred from trusted patterns.

    ``graph`` has one row per ``instance`` and ``pattern``. Confidences from multiple trusted patterns are combined
    with noisy-OR. Each instance gets the highest-confidence kind; ties go to the kind that sorts last.
    """
    pattern_counts = (
        graph.groupBy("pattern")
        .agg(F.count("*").alias("instances"))
        .where(f"instances > {settings.min_support}")
    )
    graph = materialize_as_table(
        lookup_join(graph, broadcast_if_small(pattern_counts), ["pattern"])
    )
    known = seeds
    for _ in range(settings.iterations):
        trusted_patterns = broadcast_if_small(
            _find_trusted_patterns(graph, known, settings)
        )
        candidates = lookup_join(graph, trusted_patterns, ["pattern"]).join(
            known, "instance", "left_anti"
        )
        confidence = settings.damping * (1 - F.product(1 - F.col("confidence")))
        by_kind = candidates.groupBy("instance", "kind").agg(
            F.round(confidence, 9).alias("confidence")
        )
        top_kinds = by_kind.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("surest")
        )
        new_instances = materialize_as_table(top_kinds.select("instance", "surest.*"))
        if new_instances.isEmpty():
            break
        known = known.unionByName(new_instances)
    return known


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Replace each ``findings`` span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. ``n_chars``, if present, is recomputed for
    redacted rows. All other rows and columns are unchanged, including null texts.
    """

    def replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans, strict=True)
        return pa.array(
            (
                _redact_text(text.as_py(), text_spans.as_py())
                for text, text_spans in pairs
            ),
            pa.string(),
        )

    affected = broadcast_if_small(
        findings.where(F.size("spans") > 0).select(*_ROW_KEY, "spans").distinct()
    )
    keyed_docs = docs.select(
        "doc_id",
        F.xxhash64(readable("text")).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    text_to_redact = F.when(F.col("spans").isNotNull(), readable("row.text"))
    joined = lookup_join(keyed_docs, affected, _ROW_KEY, "left")
    redacted = joined.withColumn(
        "clean", F.arrow_udf(replace_spans, "string")(text_to_redact, "spans")
    )
    updated_row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("clean").cast(docs.schema["n_chars"].dataType)
        )
    return redacted.select(F.nvl2("clean", updated_row, "row").alias("row")).select(
        "row.*"
    )


def _scan_mentions(docs: DataFrame) -> DataFrame:
    arrow_type = pa.list_(to_arrow_type(DataType.fromDDL(_MENTION_TYPE)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS)
                mentions = pa.array(
                    map(find_mentions, chunk["text"].to_pylist()), arrow_type
                )
                yield chunk.select(_ROW_KEY).append_column("mentions", mentions)

    hashed = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(
        scan, f"doc_id long, text_hash long, mentions array<{_MENTION_TYPE}>"
    )


def _find_trusted_patterns(
    graph: DataFrame, known: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    by_kind = lookup_join(graph, known, ["instance"]).groupBy(
        "pattern", "instances", "kind"
    )
    votes = by_kind.agg(
        F.round(F.sum("confidence"), 9).alias("weight"), F.count("*").alias("support")
    )
    top_kinds = votes.groupBy("pattern", "instances").agg(
        F.max(F.struct("weight", "support", "kind")).alias("best"),
        F.sum("support").alias("known"),
    )
    smoothed_count = (
        F.col("known")
        + settings.unknown_weight * (F.col("instances") - F.col("known"))
        + 1
    )
    supported = top_kinds.where(F.col("best.support") >= settings.min_support)
    scored = supported.select(
        "pattern",
        "best.kind",
        (F.col("best.weight") / smoothed_count).alias("confidence"),
    )
    return scored.where(F.col("confidence") >= settings.min_confidence)


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        kind_rank = F.array_position(
            F.array(*map(F.lit, KINDS), span["kind"]), span["kind"]
        )
        return F.struct(kind_rank.alias("place"), span.alias("span"))

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
