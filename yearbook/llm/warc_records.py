"""Serialise and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
RECORD_END = b"\r\n\r\n"

# Standard profile URI for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 2**20
_MAX_HEADER_BYTES = 2**26


def record_id(page_id: int | None) -> str:
    """Return the WARC record id for a page."""
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record or, if `refers_to` is set, a revisit with the HTTP header and digest but no payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        **(
            {}
            if refers_to is None
            else {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": record_id(refers_to),
            }
        ),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, RECORD_END])


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at EOF."""
    while (line := stream.readline(_READ_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"A record starts with {line[:20]!r}")
    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(header))) not in (
        b"\r\n",
        b"\n",
    ):
        if not line.endswith(b"\n"):
            raise ValueError("A record's header does not end")
        header += line
        text = line.decode(errors="replace").rstrip("\r\n")
        if text.startswith((" ", "\t")) and name:
            fields[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length")
    return bytes(header + line), fields


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header, in chunks of bounded size."""
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _READ_BYTES))
        if not chunk:
            raise ValueError("A record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk


def extract_payload(block: bytes, fields: dict[str, str]) -> bytes:
    """Return a record's content block with any HTTP header removed."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
