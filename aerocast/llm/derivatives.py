"""Metadata and plain-text records derived from archived web responses.

Each response record of a web archive gives a ``metadata`` record, with its source's HTTP status, headers and digest, and,
if it holds text, a ``conversion`` record with the visible text. Both name the response they refer to, and the
metadata record names the conversion. Record ids follow from the source's id, so a repeated run gives the same records.

Null bodies, headers and addresses count as empty or are left out; a response without a record id gives records
that refer to nothing. Repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.markup import read

RESPONSE_COLUMNS = ["record_id", "target_uri", "warc_date", "http_header", "body"]
_RECORD = pa.schema([(n, pa.string()) for n in (
    "record_id", "warc_type", "refers_to", "target_uri", "warc_date", "content_type", "source_digest", "block_digest")]
    + [("content_length", pa.int64()), ("header", pa.string()), ("block", pa.string())])
_RECORD_SQL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in _RECORD)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def visible_text(html: str) -> str:
    """All text of a page, a line for each block, without scripts, styles and markup."""
    lines: dict[int, str] = {}
    for _, block, source in read(html).texts:
        lines[block] = lines.get(block, "") + source
    return "\n".join(t for t in (" ".join(unescape(x).split()) for x in lines.values()) if t)


def http_fields(header: str) -> tuple[str, list[tuple[str, str]]]:
    """Status line and fields of an HTTP header; folded lines belong to the field before."""
    lines = header.replace("\r\n", "\n").strip("\n").split("\n")
    fields: list[tuple[str, str]] = []
    for line in lines[1:]:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return lines[0], fields


def _record(source: dict, kind: str, content_type: str, block: str, source_digest: str, record_id: str) -> dict:
    data = block.encode("utf-8", "replace")
    row = {"record_id": record_id, "warc_type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
           "warc_date": source["warc_date"], "content_type": content_type, "source_digest": source_digest,
           "block_digest": digest(data), "content_length": len(data), "block": block}
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source["record_id"]),
              ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["warc_date"]), ("Content-Type", content_type),
              ("WARC-Block-Digest", row["block_digest"]), ("Content-Length", str(len(data)))]
    row["header"] = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields if v is not None)])
    return row


def derive(source: dict) -> list[dict]:
    """The records that one response gives."""
    body = source["body"] or ""
    status, fields = http_fields(source["http_header"] or "")
    kind = next((v.split(";")[0].strip().lower() for k, v in fields if k.lower() == "content-type"), "text/html")
    whole = digest(body.encode("utf-8", "replace"))
    # Without a record id, only date and content tell the responses of one address apart.
    origin = " ".join(str(v) for v in (source["record_id"], source["target_uri"], source["warc_date"], whole))
    own_id = lambda of: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{of} {origin}')}>"
    records = []
    if kind in ("text/html", "application/xhtml+xml", "text/plain"):
        text = body if kind == "text/plain" else visible_text(body)
        records.append(_record(source, "conversion", "text/plain; charset=utf-8", text, whole, own_id("conversion")))
    about = [("source-status", status), ("source-payload-digest", whole), *((f"source-{k.lower()}", v) for k, v in fields),
             *(("conversion", r["record_id"]) for r in records)]
    block = "".join(f"{k}: {v}\r\n" for k, v in about if v)
    return [_record(source, "metadata", "application/warc-fields", block, whole, own_id("metadata")), *records]


def derivatives(responses: DataFrame) -> DataFrame:
    """The metadata and conversion records of ``responses`` (RESPONSE_COLUMNS, all text), made where they are read."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [r for source in batch.slice(at, 256).to_pylist() for r in derive(source)]
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return responses.select(*[F.col(c).cast("string") for c in RESPONSE_COLUMNS]).mapInArrow(records, _RECORD_SQL)


def save_records(records: DataFrame, folder: str) -> None:
    """Write records as WARC files below ``folder``, one for each partition."""
    records.select(F.concat("header", F.lit("\r\n\r\n"), "block").alias("value")).write.option(
        "lineSep", "\r\n\r\n").text(folder)
