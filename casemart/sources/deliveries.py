"""Delivery sources: an inbox of vendor files and an archive of their raw records."""

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart.functions.delimited import (
    ends_quoted_field,
    has_open_quote,
    count_unquoted_tabs,
)
from casemart.functions.literals import typed_literal
from casemart.operators.bounded import (
    broadcast_if_small,
    collect_small,
    create_local_df,
    exclude_rows,
)
from casemart.schemas import (
    BYTES,
    DELIVERIES,
    DELIVERY_RECORDS,
    LONG,
    MANIFEST,
    TEXT,
    schema,
)
from casemart.session import run_concurrently
from casemart.sources.extracts import source_record_counts
from casemart.sources.filesystem import Folder
from casemart.sources.scratch import materialize

# Spark rows must be under 2 GiB, and decoding can double a record's size. A longer record fails the job rather than
# just rejecting the file.
MAX_RECORD_BYTES = 1 << 30

_BATCH = schema(batch_id=TEXT)
_SPLIT = schema(_BATCH, file=TEXT, offset=LONG)


class Manifest(NamedTuple):
    """Metadata for a delivery, which is one full extract from one vendor."""

    batch_id: str
    vendor: str
    file_name: str
    received_at: datetime
    file_encoding: str


class RejectedManifest(NamedTuple):
    """An invalid manifest file. ``problem`` is ``unreadable``, ``incomplete`` or ``duplicate_batch_id``."""

    manifest_file: str
    problem: str


class PendingDeliveries(NamedTuple):
    """Unprocessed deliveries in arrival order, and any rejected manifests."""

    waiting: list[Manifest]
    rejected: Sequence[RejectedManifest] = ()


class DeliveryContents(NamedTuple):
    """Delivery data in the format ``extracts`` expects, with each delivery's line count excluding the header."""

    deliveries: DataFrame
    records: DataFrame
    source_counts: dict[str, int]


class DeliverySource(Protocol):
    def announced(self, finished: Collection[str] = ()) -> PendingDeliveries:
        """List the deliveries whose batch ID is not in ``finished``."""

    def read(self, manifests: Sequence[Manifest]) -> DeliveryContents:
        """Read the contents of the given deliveries."""


class DeliveryArchive:
    """A delivery source backed by two tables: one fully populated row per file, and one row per undecoded record."""

    def __init__(self, deliveries: DataFrame, records: DataFrame):
        self._deliveries = deliveries
        self._records = records

    def announced(self, finished: Collection[str] = ()) -> PendingDeliveries:
        pending_df = (
            exclude_rows(self._deliveries, zip(finished), _BATCH)
            .select(*MANIFEST.names)
            .distinct()
        )
        pending = [
            Manifest(*row) for row in collect_small(pending_df, "waiting deliveries")
        ]
        if len(
            {manifest.batch_id for manifest in pending if None not in manifest}
        ) < len(pending):
            raise ValueError(
                "every archived delivery needs all its fields, and a batch id of its own"
            )
        return PendingDeliveries(_sort_by_arrival(pending))

    def read(self, manifests: Sequence[Manifest]) -> DeliveryContents:
        batch_filter = F.col("batch_id").isin(
            [manifest.batch_id for manifest in manifests]
        )
        deliveries_df = self._deliveries.filter(batch_filter)
        records_df = self._records.filter(batch_filter)
        counts_df = source_record_counts(deliveries_df, records_df).select(
            "batch_id", "src_count"
        )
        return DeliveryContents(
            deliveries_df, records_df, dict(collect_small(counts_df, "deliveries"))
        )


class Inbox:
    """A landing directory for vendor deliveries.

    A delivery is a single file, or a directory of part files concatenated in name order. Once the upload is
    complete, the sender adds a JSON ``Manifest`` under ``manifests/``, with ``file_name`` relative to the inbox.
    Records use the same line ending as the header: LF or CRLF.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        if not self.folder.exists("."):
            raise FileNotFoundError(f"no inbox at {root}")

    def announced(self, finished: Collection[str] = ()) -> PendingDeliveries:
        """List pending deliveries and rejected manifests.

        The oldest complete manifest is used for each batch ID. Exact duplicates are ignored; conflicts are rejected.
        """
        file_sizes = {
            name: size
            for name, size in self.folder.sizes("manifests").items()
            if name.endswith(".json")
        }
        if not file_sizes:
            return PendingDeliveries([])
        manifests_df = self._manifest_files(self.spark.read).select(
            F.col("_metadata.file_name").alias("manifest_file"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.from_json("value", MANIFEST).alias("manifest"),
            F.isnotnull(F.json_object_keys("value")).alias("readable"),
        )
        field_checks = [
            *(f"manifest.{name} IS NOT NULL" for name in MANIFEST.names),
            "manifest.file_name <> ''",
        ]
        is_complete = F.expr(" AND ".join(field_checks))
        batch_window = Window.partitionBy("batch_id").orderBy(
            ~is_complete, "written_at", "manifest_file"
        )
        rejection_reason = (
            F.when(~F.col("readable"), "unreadable")
            .when(~is_complete, "incomplete")
            .when(
                F.col("manifest") != F.first("manifest").over(batch_window),
                "duplicate_batch_id",
            )
        )
        validated_df = manifests_df.withColumn(
            "batch_id", F.col("manifest.batch_id")
        ).withColumn("problem", rejection_reason)
        masked_ids_df = validated_df.withColumn(
            "batch_id", F.expr("if(problem IS NULL, batch_id, NULL)")
        )
        rows = collect_small(
            exclude_rows(masked_ids_df, zip(finished), _BATCH), "waiting deliveries"
        )
        pending = _sort_by_arrival(
            {Manifest(*row.manifest) for row in rows if not row.problem}
        )
        rejected = [
            RejectedManifest(row.manifest_file, row.problem)
            for row in rows
            if row.problem
        ]
        # Spark skips empty files, so reject them explicitly.
        rejected += [
            RejectedManifest(name, "unreadable")
            for name, size in file_sizes.items()
            if not size
        ]
        return PendingDeliveries(pending, rejected)

    def manifest_stream(self) -> DataFrame:
        """Return a streaming DataFrame with one row per new manifest file, without validating its contents."""
        return self._manifest_files(self.spark.readStream)

    def read(self, manifests: Sequence[Manifest]) -> DeliveryContents:
        """Read files of any size in parallel, with support for multiline quoted fields.

        A split's starting line number and quote state depend on the preceding splits. Lines and quote toggles
        are therefore counted per split first, and the running totals are joined back to the lines. Each record
        is numbered by its first line. A missing file is treated as empty, so it has no valid header.
        """
        lines_df = materialize(self._lines(manifests))
        splits_df = materialize(_compute_split_offsets(lines_df))
        file_stats_df = splits_df.groupBy("batch_id").agg(
            F.max("header"), F.sum("lines") - 1, F.sum("toggles")
        )
        file_stats, offsets_df = run_concurrently(
            self.spark,
            file_stats_df.toDF("batch_id", "header", "records", "toggles").collect,
            lambda: broadcast_if_small(
                splits_df.select(*_SPLIT.names, "line_shift", "toggle_shift")
            ),
        )
        headers = {row.batch_id: bytes(row.header) for row in file_stats}
        numbered_df = (
            lines_df.join(offsets_df, _SPLIT.names)
            .withColumns(
                {
                    "record_no": F.expr("position + line_shift"),
                    "toggled": F.expr("toggled + toggle_shift"),
                }
            )
            .filter("record_no > 0")
        )
        if any(row.toggles for row in file_stats):
            numbered_df = _join_quoted_lines(
                numbered_df,
                {batch_id: header.count(b"\t") for batch_id, header in headers.items()},
            )
        records_df = numbered_df.select(*DELIVERY_RECORDS.names)
        if crlf_batch_ids := [
            batch_id for batch_id, header in headers.items() if header.endswith(b"\r")
        ]:
            records_df = _drop_carriage_returns(records_df, crlf_batch_ids)
        delivery_rows = [
            (*manifest, headers.get(manifest.batch_id, b"")) for manifest in manifests
        ]
        counts = {manifest.batch_id: 0 for manifest in manifests} | {
            row.batch_id: row.records for row in file_stats
        }
        return DeliveryContents(
            create_local_df(self.spark, delivery_rows, DELIVERIES), records_df, counts
        )

    def _manifest_files(self, reader) -> DataFrame:
        return reader.text(self.folder.path("manifests/*.json"), wholetext=True)

    def _lines(self, manifests: Sequence[Manifest]) -> DataFrame:
        """Read undecoded lines with their split metadata and the columns added by ``_add_running_counts``."""
        file_dfs = [create_local_df(self.spark, [], schema(_SPLIT, record_bytes=BYTES))]
        for manifest in manifests:
            if self.folder.exists(manifest.file_name):
                escaped_name = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", manifest.file_name)
                text_df = self.spark.read.text(
                    self.folder.path(escaped_name), lineSep="\n"
                )
                split_cols = ["_metadata.file_name", "_metadata.file_block_start"]
                file_dfs.append(
                    text_df.select(
                        F.lit(manifest.batch_id), *split_cols, F.expr("binary(value)")
                    )
                )
        return _add_running_counts(reduce(DataFrame.union, file_dfs))


def _sort_by_arrival(manifests: Collection[Manifest]) -> list[Manifest]:
    return sorted(
        manifests, key=lambda manifest: (manifest.received_at, manifest.batch_id)
    )


def _add_running_counts(lines_df: DataFrame) -> DataFrame:
    """Flag lines that open or close a quote (``toggles``), and add per-partition running counts of all lines
    (``position``) and of flagged lines (``toggled``).

    A window function would shuffle the whole file. Instead, rows are numbered twice, the second time with a dummy
    row inserted before each toggle, so the difference between the two IDs is the running toggle count.
    """
    spacer_flags = F.when(F.col("toggles"), F.lit([True, False])).otherwise(
        F.lit([False])
    )
    return (
        lines_df.withColumns(
            {
                "toggles": has_open_quote("record_bytes"),
                "position": F.monotonically_increasing_id(),
            }
        )
        .withColumn("is_spacer", F.explode(spacer_flags))
        .withColumn("toggled", F.monotonically_increasing_id() - F.col("position"))
        .filter("NOT is_spacer")
        .drop("is_spacer")
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Count ``lines`` and ``toggles`` per split, and compute offsets from per-partition to file-level running counts.

    A delivery's first split also includes the ``header``, whose quotes are excluded from the running toggle count.
    """
    splits_df = lines_df.groupBy(*_SPLIT.names).agg(
        F.count("*").alias("lines"),
        F.count_if("toggles").alias("toggles"),
        F.min("position").alias("position"),
        F.expr("min(toggled - int(toggles)) AS toggled_before"),
        F.expr(
            "min_by(struct(record_bytes, toggles), position) FILTER (WHERE offset = 0) AS first_line"
        ),
    )
    over_clause = "OVER (PARTITION BY batch_id ORDER BY file, offset)"
    header_toggles = f"int(first(first_line.toggles) {over_clause})"
    return splits_df.selectExpr(
        *_SPLIT.names,
        "lines",
        "toggles",
        f"sum(lines) {over_clause} - lines - position AS line_shift",
        f"sum(toggles) {over_clause} - toggles - toggled_before - {header_toggles} AS toggle_shift",
        f"if(row_number() {over_clause} = 1, first_line.record_bytes, NULL) AS header",
    )


def _join_quoted_lines(
    lines_df: DataFrame, header_tab_counts: Mapping[str, int]
) -> DataFrame:
    """Reassemble multiline records by concatenating the lines from an opening quote to its closing quote.

    A quote is valid only if it closes at the end of a field and the resulting record has as many fields as the
    header. Both checks use aggregates, so the lines of a malformed quote are never collected into one row. They
    remain separate records, and the parser reports the error.
    """
    tagged_df = lines_df.selectExpr(
        *DELIVERY_RECORDS.names,
        "if(toggles OR toggled % 2 = 1, (toggled + 1) div 2, NULL) AS quote_no",
        "toggles AND toggled % 2 = 0 AS is_last",
        "NOT toggles OR toggled % 2 = 0 AS starts_inside",
    )
    fragments_df = materialize(tagged_df.filter("quote_no IS NOT NULL"))
    expected_tabs = F.element_at(
        typed_literal(header_tab_counts, "map<string,int>"), F.col("batch_id")
    )
    is_valid = F.bool_or(F.col("is_last") & ends_quoted_field("record_bytes")) & (
        F.sum(count_unquoted_tabs("record_bytes", "starts_inside")) == expected_tabs
    )
    error_msg = F.format_string(
        "delivery %s: the record on line %d is too long to hold",
        "batch_id",
        F.min("record_no"),
    )
    size_check = F.when(
        is_valid & (F.sum(F.length("record_bytes") + 1) > MAX_RECORD_BYTES),
        F.raise_error(error_msg),
    )
    quotes_df = fragments_df.groupBy("batch_id", "quote_no").agg(
        size_check.otherwise(is_valid).alias("closes")
    )
    sorted_lines = "sort_array(collect_list(struct(record_no, decode(record_bytes, 'ISO-8859-1') AS line))).line"
    reassembled_df = (
        fragments_df.join(quotes_df, ["batch_id", "quote_no"])
        .groupBy("batch_id", "quote_no", F.expr("if(closes, NULL, record_no)"))
        .agg(
            F.min("record_no").alias("first"),
            F.expr(rf"encode(array_join({sorted_lines}, '\n'), 'ISO-8859-1') AS bytes"),
        )
    )
    single_line_df = tagged_df.filter("quote_no IS NULL").select(
        *DELIVERY_RECORDS.names
    )
    return single_line_df.union(reassembled_df.select("batch_id", "first", "bytes"))


def _drop_carriage_returns(records: DataFrame, batch_ids: Sequence[str]) -> DataFrame:
    has_trailing_cr = F.col("batch_id").isin(batch_ids) & F.expr(
        "endswith(record_bytes, X'0D')"
    )
    stripped_bytes = F.expr("substring(record_bytes, 1, length(record_bytes) - 1)")
    return records.withColumn(
        "record_bytes",
        F.when(has_trailing_cr, stripped_bytes).otherwise(F.col("record_bytes")),
    )
