"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP responses inside them."""

from __future__ import annotations

import base64
import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP message cannot be parsed."""


def labelled_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as the ``sha1:<base32>`` value used in WARC headers."""
    return "sha1:" + base64.b32encode(sha1).decode()


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for ``payload`` with chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(
        [
            _HTTP_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def parse_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, without chunk framing, chunk extensions or trailers."""
    head, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        raise MalformedRecordError("unfinished HTTP header")
    if not _CHUNKED_ENCODING_PATTERN.search(head):
        return body
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        offset = size_match.end() + size + 2
        if body[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(body[size_match.end() : offset - 2])
    raise MalformedRecordError("broken chunk framing")


def serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one WARC record, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers


def iter_archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**16)
    try:
        for line in stream:
            if not line.strip():
                continue
            headers = _read_headers(stream) if line.startswith(b"WARC/") else {}
            if not re.fullmatch(
                "[0-9]{1,10}", length := headers.get("content-length", "")
            ):
                raise MalformedRecordError("unreadable record header")
            if len(block := stream.read(int(length))) < int(length):
                raise MalformedRecordError("archive ends within a record")
            yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise MalformedRecordError("broken compression") from error
