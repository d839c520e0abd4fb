"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class DamagedArchive(ValueError):
    """Raised when an indexed byte range does not contain the record the index describes."""


class WarcRecord(NamedTuple):
    """A decoded record. A revisit has no payload; ``refers_to`` identifies the page storing it."""

    page_id: int
    record_type: str
    refers_to: int | None
    digest: str
    payload: bytes


def encode_record(
    record: WarcRecord, url: str | None, payload_bytes: int, warc_date: str
) -> bytes:
    """Serialize and gzip a record. ``payload_bytes`` is the full page size, even for a revisit."""
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}"
    )
    block = http_header.encode() + _BLANK_LINE + record.payload
    target_uri = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{record.digest}",
        "Page-ID": record.page_id,
    }
    if record.refers_to is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.digest)
        fields["Refers-To-Page-ID"] = record.refers_to
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(block)
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP_WBITS
    )


def decode_record(encoded: bytes) -> WarcRecord:
    """Decompress and parse a record, validating its gzip checksum and declared length."""
    try:
        header, _, body = zlib.decompress(encoded, _GZIP_WBITS).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        content_length = int(fields["Content-Length"])
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError("wrong version or length")
        refers_to = fields.get("Refers-To-Page-ID")
        return WarcRecord(
            int(fields["Page-ID"]),
            fields["WARC-Type"],
            None if refers_to is None else int(refers_to),
            fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            body[:content_length].partition(_BLANK_LINE)[2],
        )
    except (zlib.error, KeyError, ValueError) as error:
        raise DamagedArchive(f"not a readable record: {error!r}") from error


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
