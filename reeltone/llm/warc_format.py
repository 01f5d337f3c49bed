"""Streaming, chunked serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
PAGE_ID_FIELD = "X-Page-ID"
RECORD_END = b"\r\n\r\n"

# Cap the header size so that a corrupt archive cannot exhaust a task's memory.
MAX_HEADER_BYTES = 2**24
COMPRESSION_LEVEL = 6
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


class DamagedArchive(ValueError):
    """Raised when WARC data is malformed, truncated or fails digest verification."""


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def write_record(out: BinaryIO, record: dict, chunks: Iterable[bytes]) -> None:
    """Write a response or revisit record as a single gzip member, so readers can seek to it.

    ``chunks`` are compressed incrementally, and their combined SHA-1 must match the digest in
    ``record``. They are not consumed for a revisit record.
    """
    is_revisit = record["refers_to"] is not None
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": record["content_type"],
            "Content-Length": record["payload_bytes"],
        },
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Target-URI": quote(record["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base32(record['sha1'])}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{record['refers_to']}>" if is_revisit else None,
        PAGE_ID_FIELD: record["page_id"],
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": len(http_header)
        + (0 if is_revisit else record["payload_bytes"]),
    }
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
    out.write(compressor.compress(_format_header(VERSION, fields) + http_header))
    if not is_revisit:
        digest = hashlib.sha1()
        for chunk in chunks:
            digest.update(chunk)
            out.write(compressor.compress(chunk))
        if digest.digest() != record["sha1"]:
            raise DamagedArchive(
                f"the chunks of {record['record_id']} do not match its digest"
            )
    out.write(compressor.compress(RECORD_END) + compressor.flush())


def copy_record(out: BinaryIO, chunks: Iterable[dict]) -> None:
    """Write one record's chunks unchanged, verifying each against its running digest."""
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_FORMAT)
    digest = hashlib.sha1()
    for chunk_no, chunk in enumerate(chunks):
        data = chunk["data"] or b""
        digest.update(data)
        if (chunk["chunk_no"], chunk["digest_so_far"]) != (
            chunk_no,
            base32(digest.digest()),
        ):
            raise DamagedArchive(
                f"chunk {chunk_no} of {chunk['record_id']} is missing or changed"
            )
        out.write(compressor.compress((chunk["header"] or b"") + data))
    if not chunk["is_last"]:
        raise DamagedArchive(f"{chunk['record_id']} is cut off")
    out.write(compressor.compress(RECORD_END) + compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield payload chunks from an uncompressed WARC stream, at least one per record."""
    lines = iter(partial(stream.readline, MAX_HEADER_BYTES), b"")
    for record_no, line in enumerate(line for line in lines if not line.isspace()):
        if not line.startswith(b"WARC/"):
            raise DamagedArchive(f"a record begins with {line[:40]!r}")
        fields, header = _read_fields(stream, MAX_HEADER_BYTES)
        if not fields.get("content-length", "").isdecimal():
            raise DamagedArchive("a record has no length")
        n_bytes = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            _, http_header = _read_fields(stream, min(n_bytes, MAX_HEADER_BYTES))
            header = header + http_header
            n_bytes = n_bytes - len(http_header)
        record = _parse_record_metadata(fields) | {"record_no": record_no}
        for chunk in _read_payload_chunks(stream, record, n_bytes, chunk_bytes):
            chunk["header"] = None if chunk["chunk_no"] else line + header
            yield chunk


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + RECORD_END


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], bytes]:
    """Read up to a blank line; return the fields keyed by lowercase name, and the raw bytes."""
    fields, raw = {}, bytearray()
    while line := stream.readline(max_bytes - len(raw)):
        raw += line
        if line.isspace():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes(raw)


def _parse_record_metadata(fields: dict[str, str]) -> dict:
    page_id = fields.get(PAGE_ID_FIELD.lower())
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": None if page_id is None else int(page_id),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "declared_digest": digest.upper() if algorithm.lower() == "sha1" else None,
    }


def _read_payload_chunks(
    stream: BinaryIO, record: dict, n_bytes: int, chunk_bytes: int
) -> Iterator[dict]:
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(n_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, n_bytes)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise DamagedArchive(f"{record['record_id']} is cut off")
        digest.update(data)
        yield record | {
            "chunk_no": chunk_no,
            "data": data,
            "bytes_so_far": end,
            "digest_so_far": base32(digest.digest()),
            "is_last": end == n_bytes,
        }
