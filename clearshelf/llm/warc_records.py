"""Serialise individual WARC 1.1 (ISO 28500) records with generated headers, and parse them from a stream."""

import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The fields that identify a record: page id, URL and payload SHA-256."""

    page_id: int | None
    url: str | None
    digest: str

    def target_uri(self) -> str:
        """Return the URL, percent-encoding any characters that could break a header line."""
        return quote(self.url, safe=_URI_PUNCTUATION) if self.url else "about:blank"

    def record_id(self, record_type: str, date: str) -> str:
        """Return a deterministic record id that is stable across task retries."""
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((*self, record_type, date))).urn}>"
        )


class Record(NamedTuple):
    """A parsed record: header fields keyed by lower-case name, and the payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def response_record(capture: Capture, payload: bytes, date: str) -> bytes:
    """Build a response record containing the payload."""
    return _build_record(
        "response", capture, date, {}, _http_headers(len(payload)) + payload
    )


def revisit_record(
    capture: Capture, original: Capture, payload_bytes: int, date: str
) -> bytes:
    """Build a revisit record that references the response with the same payload."""
    fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id("response", date),
        "WARC-Refers-To-Target-URI": original.target_uri(),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_record("revisit", capture, date, fields, _http_headers(payload_bytes))


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ``ValueError`` on a malformed or truncated record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while header_line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if header_line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {header_line.strip()}".lstrip()
            else:
                raw_name, _, value = header_line.partition(":")
                fields[name := raw_name.lower()] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut short")
        is_http = fields.get("content-type", "").startswith("application/http")
        yield Record(fields, block.partition(_BLANK_LINE)[2] if is_http else block)


def _build_record(
    record_type: str,
    capture: Capture,
    date: str,
    extra_fields: dict[str, str],
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id(record_type, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri(),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        **extra_fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _http_headers(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )
