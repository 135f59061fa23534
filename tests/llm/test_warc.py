import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from casemart.llm import queries
from casemart.llm.corpus import read_corpus_table
from casemart.llm.warc import ArchiveLayout, read_pages, read_records, write_archive
from casemart.sources.filesystem import Folder
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table
from tests.support import assert_same_rows

SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(shard_bytes=40_000, file_bytes=6_000)


@pytest.fixture
def pages(spark):
    return table(
        spark,
        SCHEMA,
        [
            (n, f"http://h{n * 7 % 11:02}.test/", random_text(n % 90, 100))
            for n in range(120)
        ],
    )


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic injection attempts against the WARC record framing, in a URL and in a payload.
    texts = [*EDGE_CASE_TEXTS[2:], "\r\n\r\nWARC/1.1\r\n"]
    rows = [(n, "http://é.test/\r\nWARC-Type: x", html) for n, html in enumerate(texts)]
    rows += [
        (20, None, None),
        (21, "", ""),
        (None, None, ""),
        (22, "u", "same"),
        (23, "v", "same"),
        (23, "v", "same"),
    ]
    write_archive(
        table(spark, SCHEMA, rows).selectExpr("*", "1 AS payload", "2 AS shard"),
        str(tmp_path / "a b"),
    )

    expected = [(n, "response", None, html.encode()) for n, html in enumerate(texts)]
    expected += [
        (20, "revisit", 21, b""),
        (21, "response", None, b""),
        (None, "revisit", 21, b""),
    ]
    expected += [(22, "revisit", 23, b"same"), *[(23, "response", None, b"same")] * 2]
    result_df = read_pages(spark, str(tmp_path / "a b"))
    assert_same_rows(
        result_df.select("page_id", "record_type", "refers_to", "payload"), expected
    )


def test_skips_deduplication_below_min_revisit_bytes(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    write_archive(
        table(spark, SCHEMA, rows), str(tmp_path), ArchiveLayout(min_revisit_bytes=3)
    )
    assert_same_rows(
        read_records(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .select("page_id"),
        [(3,)],
    )


def test_files_are_sorted_size_limited_deterministic_and_match_manifest(
    pages, tmp_path
):
    manifest = write_archive(pages, str(tmp_path / "one"), SMALL_LAYOUT).collect()
    write_archive(pages.repartition(3), str(tmp_path / "two"), SMALL_LAYOUT)
    written_files = files(tmp_path / "one")
    assert written_files == files(tmp_path / "two")

    manifest_by_file = {entry.file: (entry.bytes, entry.sha256) for entry in manifest}
    assert manifest_by_file == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in written_files.items()
    }
    assert (
        max(entry.shard for entry in manifest) > 1
        and max(entry.part for entry in manifest) > 1
    )
    assert (
        SMALL_LAYOUT.file_bytes / 2
        < max(map(len, written_files.values()))
        <= SMALL_LAYOUT.file_bytes
    )
    urls = re.findall(
        rb"\nWARC-Target-URI: (\S+)", gzip.decompress(b"".join(written_files.values()))
    )
    assert len(urls) == 120 and urls == sorted(urls)


def test_archive_is_readable_only_after_commit(spark, pages, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("crashed before the commit")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="crashed"):
        patch.setattr(Folder, "create_text", fail_commit)
        write_archive(pages, str(tmp_path), SMALL_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path))

    uncommitted_files = files(tmp_path)
    write_archive(pages, str(tmp_path), SMALL_LAYOUT)
    assert files(tmp_path) == uncommitted_files and not list(tmp_path.glob(".*.open"))
    assert read_records(spark, str(tmp_path)).count() == 120
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path), SMALL_LAYOUT)


def test_detects_corrupted_file(spark, tmp_path):
    write_archive(table(spark, SCHEMA, [(1, "u", "intact")]), str(tmp_path))
    ((name, data),) = files(tmp_path).items()
    # Deliberately corrupt the payload.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"intact", b"broken"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, SCHEMA, []), str(tmp_path)).collect() == []
    assert read_pages(spark, str(tmp_path)).collect() == []


def test_sample_pages_round_trip(spark, data_dir):
    pages = read_corpus_table(spark, data_dir, "pages").collect()
    expected = [
        (page.page_id, len(page.html.encode()), digest(page.html)) for page in pages
    ]
    assert_same_rows(
        queries.warc_round_trip(spark, data_dir).drop("record_type", "refers_to"),
        expected,
    )
