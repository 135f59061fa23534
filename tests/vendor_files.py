"""Test helpers for writing vendor extract files and their manifests."""

import json
from pathlib import Path

from casemart.schemas import STAGING

HEADER = "\t".join(name.replace("_", " ").title() for name in STAGING.names).encode()


def encode_record(record, encoding="utf-8", names=tuple(STAGING.names)):
    """Encode a record as tab-delimited bytes. Columns missing from ``record`` are null."""
    return "\t".join(_format_field(record.get(name)) for name in names).encode(encoding)


def deliver(
    inbox,
    batch_id,
    records,
    vendor="A",
    received_at="2026-01-06T08:00:00",
    encoding="UTF-8",
    header=HEADER,
):
    """Write a vendor file and its manifest to the inbox. If ``records`` is None, write only the manifest."""
    file_name = f"extract [{batch_id}].txt"
    Path(inbox, "manifests").mkdir(parents=True, exist_ok=True)
    if records is not None:
        Path(inbox, file_name).write_bytes(b"\n".join([header, *records]))
    manifest = dict(
        batch_id=batch_id,
        vendor=vendor,
        file_name=file_name,
        received_at=received_at,
        file_encoding=encoding,
    )
    Path(inbox, "manifests", f"{batch_id}.json").write_text(
        json.dumps(manifest, indent=1)
    )


def _format_field(value):
    if value is None:
        return ""
    text = str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if not text or set(text) & set('\t\n"')
        else text
    )
