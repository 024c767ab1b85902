"""Serialization and parsing helpers for WARC 1.1 records (ISO 28500) and their HTTP responses."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping

CRLF = b"\r\n"

# The status line and header fields of a chunked HTML response.
HTTP_RESPONSE_HEADER = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r?\n")
_LINE_END = re.compile(rb"\r?\n")

Fields = dict[str, str]


class FormatError(ValueError):
    """Raised for malformed WARC, HTTP or gzip data."""


def compute_payload_digest(payload: bytes) -> str:
    """Return the ``WARC-Payload-Digest`` value: a Base32 SHA-1 hash prefixed with ``sha1:``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailer fields."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        stop = min(size_line.end() + size, len(body))
        if not (line_end := _LINE_END.match(body, stop)):
            break
        chunks.append(body[size_line.end() : stop])
        position = line_end.end()
    raise FormatError("broken chunked framing")


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding it if it is chunked."""
    if not (blank_line := HEADER_TERMINATOR.search(message)):
        raise FormatError("no end of the HTTP header")
    fields = parse_fields(message[: blank_line.start()].splitlines()[1:])
    body = message[blank_line.end() :]
    return (
        decode_chunked(body)
        if "chunked" in fields.get("transfer-encoding", "").lower()
        else body
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + 2 * CRLF + block + 2 * CRLF


def parse_long(value: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning ``None`` if missing, invalid or out of range."""
    is_integer = value is not None and re.fullmatch(r"-?[0-9]{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def parse_fields(lines: list[bytes]) -> Fields:
    """Parse header lines, unfolding continuation lines that start with whitespace."""
    unfolded = re.sub(r"\n[ \t]+", " ", b"\n".join(lines).decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.strip().lower(): value.strip() for name, _, value in pairs}
