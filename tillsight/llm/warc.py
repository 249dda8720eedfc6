"""Derive metadata and plain-text records from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tillsight.llm.html_text import main_text

SCHEMA = """record_type string, record_id string, refers_to string, concurrent_to string, target_uri string,
    date string, source_digest string, digest string, text string, record binary"""
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
_CHARSET = re.compile(rb"charset=[\"']?([\w.:-]+)", re.IGNORECASE)


def parse_headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and (name, value) pairs of a header block; a folded line continues the value before it."""
    first, *lines = block.decode("utf-8", "replace").replace("\r\n", "\n").split("\n")
    fields: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return first, fields


def field(fields: list[tuple[str, str]], name: str) -> str | None:
    return next((value for key, value in fields if key.lower() == name.lower()), None)


def split_head(data: bytes) -> tuple[bytes, bytes]:
    """Header block and what follows the empty line after it."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    return (head, rest) if gap else (data, b"")


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC/1.1 record with its digest, length and closing empty lines."""
    fields = [*fields, ("WARC-Block-Digest", sha1(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def decoded(payload: bytes, content_type: str | None) -> str:
    """The payload as text, in the character set that the header or the start of the page names, or UTF-8."""
    named = _CHARSET.search((content_type or "").encode()) or _CHARSET.search(payload[:1024])
    try:
        return payload.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def unpacked(payload: bytes, sent: list[tuple[str, str]]) -> bytes | None:
    """The payload without the chunks and the compression it was sent in; None if it cannot be read.

    A body that is already plain, whatever its headers say, stays as it is.
    """
    if "chunked" in (field(sent, "Transfer-Encoding") or "").lower():
        chunks, rest = [], payload
        while match := _CHUNK.match(rest):
            size = int(match[1], 16)
            if not size:
                break
            chunks.append(rest[match.end():match.end() + size])
            rest = rest[match.end() + size:].removeprefix(b"\r\n")
        payload = b"".join(chunks) if chunks else payload
    for coding in reversed((field(sent, "Content-Encoding") or "").lower().replace(" ", "").split(",")):
        if coding in ("gzip", "x-gzip") and payload[:2] == b"\x1f\x8b" or coding == "deflate":
            for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a header of either kind, or without
                try:
                    payload = zlib.decompressobj(window).decompress(payload)
                    break
                except zlib.error:
                    continue
        elif coding not in ("", "identity", "gzip", "x-gzip"):
            return None
    return payload


def plain_text(payload: bytes, sent: list[tuple[str, str]]) -> str | None:
    """The main text of a page, or a plain text as it is; None for anything else, such as images and data."""
    content_type = field(sent, "Content-Type")
    kind = (content_type or "text/html").split(";")[0].strip().lower()
    if kind not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    body = unpacked(payload, sent)
    if body is None:
        return None
    text = decoded(body, content_type)
    return text if kind == "text/plain" else main_text(text)


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of a response record; none for anything else.

    Both refer to the response by its id and keep its address and date. Their
    own ids follow from that id, so deriving twice gives the same records. The
    metadata block lists the HTTP status and headers as the server sent them and
    the response's digests; the conversion block is the page's main text. A
    response without text, such as an image, has a metadata record only.
    """
    head, block = split_head(record or b"")
    version, fields = parse_headers(head)
    source = field(fields, "WARC-Record-ID")
    if not version.startswith("WARC/") or field(fields, "WARC-Type") != "response" or not source:
        return []
    length = field(fields, "Content-Length")
    if length and length.isdigit():
        block = block[:int(length)]
    http, payload = split_head(block)
    status, sent = parse_headers(http)
    digest = field(fields, "WARC-Payload-Digest") or sha1(payload)
    text = plain_text(payload, sent)
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>" for kind in ("metadata", "conversion")}
    told = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in sent),
            ("source-payload-digest", digest), ("source-block-digest", field(fields, "WARC-Block-Digest") or sha1(block)),
            *([] if text is None else [("text-digest", sha1(text.encode()))])]
    blocks = {"metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in told).encode()),
              "conversion": ("text/plain; charset=UTF-8", (text or "").encode())}
    if text is None:
        del blocks["conversion"], ids["conversion"]
    rows = []
    for kind, (content_type, body) in blocks.items():
        other = ids.get("conversion") if kind == "metadata" else ids["metadata"]
        shared = [("WARC-Target-URI", field(fields, "WARC-Target-URI")), ("WARC-Date", field(fields, "WARC-Date"))]
        rows.append({
            "record_type": kind, "record_id": ids[kind], "refers_to": source, "concurrent_to": other,
            "target_uri": shared[0][1], "date": shared[1][1], "source_digest": digest, "digest": sha1(body),
            "text": text if kind == "conversion" else None,
            "record": serialize([("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", source),
                                 ("WARC-Concurrent-To", other), *shared, ("Content-Type", content_type)], body)})
    return rows


def derivatives(responses: DataFrame) -> DataFrame:
    """Two linked records for each response in the binary column ``record``, or one where it has no text.

    ``record`` in the result holds the finished bytes; written one after the
    other they are a WARC file. Rows that are missing, damaged or of another
    type give nothing, an empty page an empty conversion, repeated rows repeated
    records, and no rows none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for record in batch.column("record") for row in derive(record.as_py())]
            yield pa.RecordBatch.from_pylist(found, layout)

    layout = pa.schema([(name, pa.binary() if kind == "binary" else pa.string()) for name, kind in (
        column.split() for column in SCHEMA.split(","))])
    return responses.select("record").mapInArrow(run, SCHEMA)
