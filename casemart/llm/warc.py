"""Deterministic, sharded WARC writer and a reader with integrity checks.

Records are sorted by URL and sharded by exact cumulative size, so the output files do not depend on input
partitioning. Tasks write each file under a temporary name and rename it to include its checksum, which makes
retries idempotent. An archive is committed once its commit marker points to a complete manifest.
"""

import gzip
import hashlib
import io
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from casemart.llm.corpus import limit_arrow_batch_size, readable
from casemart.llm.totals import with_running_total
from casemart.llm.warc_records import (
    Capture,
    Record,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from casemart.operators.bounded import broadcast_if_small
from casemart.operators.skew import lookup_join, spread
from casemart.sources.filesystem import Folder
from casemart.sources.scratch import materialize_as_table

MAX_SHARDS = 65_536

_COMMIT_MARKER = "COMMIT"
_MANIFEST_SCHEMA = (
    "file string, shard long, part long, records long, bytes long, sha256 string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)
_SORT_COLUMNS = ["sort_url", "sort_id"]
_SORT_URL_LENGTH = 128
_HEADER_BYTES = 512
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive settings. Shards target ``shard_bytes`` uncompressed, but grow to stay within ``MAX_SHARDS``.

    Files roll over before exceeding ``file_bytes`` compressed; an oversized record gets its own file. Payloads of
    at least ``min_revisit_bytes`` are deduplicated. All records use ``captured_at`` as their timestamp.
    """

    shard_bytes: int = 128 << 20
    file_bytes: int = 32 << 20
    min_revisit_bytes: int = 0
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to ``folder`` and return the manifest.

    Among pages with identical payloads, the one with the highest id is written as a response and the rest as
    revisits. Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort first.
    Duplicate rows produce duplicate records, and empty input produces an archive with no data files. A failed run
    can be retried in the same folder. Raises ``FileExistsError`` if the folder already has a committed archive.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists(_COMMIT_MARKER):
        raise FileExistsError(target.path(_COMMIT_MARKER))
    uri = target.uri
    date = f"{layout.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["member"], strict=True)
        )
        for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
            entries = _write_shard(
                uri,
                shard,
                (member.as_py() for _, member in shard_rows),
                layout.file_bytes,
                date,
            )
            yield pa.RecordBatch.from_pylist(list(entries))

    manifest_name = f"manifest-{uuid.uuid4().hex}"
    _build_sorted_members(pages, layout, date).mapInArrow(
        write_shards, _MANIFEST_SCHEMA
    ).write.json(target.path(manifest_name))
    target.create_text(_COMMIT_MARKER, manifest_name)
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: ``file``, ``shard``, ``part``, ``records``, ``bytes`` and ``sha256``."""
    archive = Folder(spark, folder)
    if not archive.exists(_COMMIT_MARKER):
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        archive.path(archive.read_text(_COMMIT_MARKER)), mode="FAILFAST"
    )


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Stream the ``Record``s from the files in the manifest. A digest or record count mismatch fails the job.

    If ``payloads`` is false, payloads are still read and verified but are returned as null.
    """
    uri = Folder(spark, folder).uri
    arrow_type = to_arrow_type(StructType.fromDDL(_RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for records in _batch_records(_read_file(uri, entry)):
                output_records = (
                    records
                    if payloads
                    else [record._replace(payload=None) for record in records]
                )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(output_records, arrow_type)
                )

    return spread(read_manifest(spark, folder), "file").mapInArrow(
        read_files, _RECORD_SCHEMA
    )


def read_pages(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Like ``read_records``, but resolve each revisit to its response's payload and page id (``refers_to``)."""
    records = materialize_as_table(read_records(spark, folder, payloads))
    responses = records.where("refers_to IS NULL")
    revisits = records.where("refers_to IS NOT NULL")
    referenced = responses.join(
        revisits.selectExpr("refers_to AS record_id").distinct(),
        "record_id",
        "left_semi",
    )
    originals = referenced.selectExpr(
        "record_id AS refers_to", "page_id AS original", "payload_bytes", "payload"
    )
    resolved = lookup_join(
        revisits.drop("payload_bytes", "payload"),
        broadcast_if_small(originals.distinct()),
        ["refers_to"],
        "left",
    )
    pages = responses.unionByName(resolved, allowMissingColumns=True)
    return pages.withColumn("refers_to", F.col("original")).drop("original")


def _build_sorted_members(
    pages: DataFrame, layout: ArchiveLayout, date: str
) -> DataFrame:
    """Return each page's ``shard`` and gzip ``member`` in write order. Compressing first reduces shuffle size."""
    limit_arrow_batch_size(pages.sparkSession)
    df = pages.select(
        F.col("page_id").cast("long"),
        readable("url"),
        F.coalesce("html", F.lit("")).cast("binary"),
    )
    df = df.toDF("page_id", "url", "payload").withColumns(
        {
            "sort_url": F.substring("url", 1, _SORT_URL_LENGTH),
            "sort_id": F.coalesce("page_id", F.lit(-(1 << 63))),
            "content": F.unhex(F.sha2("payload", 256)),
        }
    )
    metadata = materialize_as_table(
        df.withColumn("size", F.length("payload").cast("long")).drop("payload")
    )
    boundaries = _compute_shard_boundaries(metadata, layout.shard_bytes)

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, members = [], []
            for page in (row.as_py() for row in batch.to_struct_array()):
                original = page["original"] and Capture(**page["original"])
                shards.append(
                    bisect_right(boundaries, (page["sort_url"], page["sort_id"]))
                )
                members.append(
                    build_page_record(
                        Capture(page["page_id"], page["url"]),
                        page["payload"],
                        date,
                        original,
                    )
                )
            with_shard = batch.select(_SORT_COLUMNS).append_column(
                "shard", pa.array(shards, pa.int32())
            )
            yield with_shard.append_column("member", pa.array(members, pa.binary()))

    joined = lookup_join(
        df,
        broadcast_if_small(_find_original_pages(metadata, layout.min_revisit_bytes)),
        ["content"],
        "left",
    )
    with_original = joined.withColumn(
        "original", F.expr("IF(page_id <=> original.page_id, NULL, original)")
    )
    members = with_original.drop("content").mapInArrow(
        serialize_pages, "sort_url string, sort_id long, shard int, member binary"
    )
    by_shard = members.repartitionById(len(boundaries) + 1, "shard")
    return by_shard.sortWithinPartitions("shard", *_SORT_COLUMNS, "member").select(
        "shard", "member"
    )


def _find_original_pages(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``original`` page that stores the payload for each duplicated ``content`` hash."""
    by_content = metadata.where(F.col("size") >= min_bytes).groupBy("content")
    originals = by_content.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    return originals.where("pages > 1").drop("pages")


def _compute_shard_boundaries(
    metadata: DataFrame, shard_bytes: int
) -> list[tuple[str, int]]:
    """Return the starting sort key of each shard after the first, splitting evenly by cumulative size."""
    sizes = metadata.select(
        *_SORT_COLUMNS, (F.col("size") + _HEADER_BYTES).alias("size")
    )
    offsets, total_bytes = with_running_total(sizes, _SORT_COLUMNS)
    target_bytes = total_bytes // min(total_bytes // shard_bytes + 1, MAX_SHARDS) + 1
    boundaries = offsets.where(
        f"offset DIV {target_bytes} < (offset + size) DIV {target_bytes}"
    ).select(*_SORT_COLUMNS)
    return sorted(set(map(tuple, boundaries.collect())))


def _write_shard(
    uri: str, shard: int, members: Iterator[bytes], max_file_bytes: int, date: str
) -> Iterator[dict]:
    """Write one shard's files and yield their manifest entries."""
    filesystem, folder = _resolve_filesystem(uri)
    filesystem.create_dir(folder)
    member, part = next(members, None), 0
    while member is not None:
        stem = f"pages-{shard:05}-{part:05}"
        temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
        warcinfo = build_warcinfo_record(
            f"{stem} {hashlib.sha256(member).hexdigest()}", date
        )
        checksum = hashlib.sha256(warcinfo)
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            size = file.write(warcinfo)
            while member is not None and (
                not record_count or size + len(member) <= max_file_bytes
            ):
                checksum.update(member)
                size, record_count, member = (
                    size + file.write(member),
                    record_count + 1,
                    next(members, None),
                )

        sha256 = checksum.hexdigest()
        name = f"{stem}-{sha256[:16]}.warc.gz"
        if filesystem.get_file_info(f"{folder}/{name}").type == FileType.NotFound:
            filesystem.move(temp_path, f"{folder}/{name}")
        else:
            filesystem.delete_file(temp_path)
        yield {
            "file": name,
            "shard": shard,
            "part": part,
            "records": record_count,
            "bytes": size,
            "sha256": sha256,
        }
        part += 1


def _read_file(uri: str, entry: dict) -> Iterator[Record]:
    filesystem, folder = _resolve_filesystem(uri)
    record_count = 0
    with filesystem.open_input_stream(
        f"{folder}/{entry['file']}", None, _BATCH_BYTES
    ) as file:
        for record in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=file))):
            record_count += 1
            yield record
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {record_count} records, but the manifest lists {entry['records']}"
        )


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += _HEADER_BYTES + (record.payload_bytes or 0)
        if size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``. Tasks use Arrow because Spark cannot write raw binary files."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
