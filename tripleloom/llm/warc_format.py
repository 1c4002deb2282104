"""WARC record framing (ISO 28500): a version line, header fields, a content block, and two CRLFs."""

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

RESPONSE = "response"
REVISIT = "revisit"

# Profile for revisit records that reference a previously stored payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 64 * 2**20
_READ_CHUNK_BYTES = 2**20


class MalformedRecordError(ValueError):
    """Raised when a WARC record is invalid or truncated."""


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedRecordError("a record does not start with its version")

    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(header))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line.endswith(b"\n"):
            raise MalformedRecordError("a header has no end")
        header += line
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise MalformedRecordError("a record does not state its length")
    return bytes(header + line), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of bounded size."""
    remaining = int(fields["content-length"])
    while remaining:
        if not (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
            raise MalformedRecordError("a block is cut short")
        remaining -= len(chunk)
        yield chunk


def extract_payload(block: bytes, fields: Mapping[str, str]) -> bytes:
    """Strip the HTTP header from a content block, if it has one."""
    if fields.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block
