"""Serialize pages to WARC 1.1 records and parse them back."""

from __future__ import annotations

import re
from hashlib import sha256

from cupel.llm.seekable import DamagedArchiveError

_VERSION = "WARC/1.1"
# The WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder for a null URL, since every record requires a target URI.
_NO_URL = "urn:cupel:no-url"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def format_record(page: dict, captured_at: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record if it has an ``original``."""
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": _NO_URL if page["url"] is None else _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header(_VERSION, fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a WARC record, validating a response's payload against its length and digest."""
    version, fields, body = _split_header(record)
    if version != _VERSION or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
        raise DamagedArchiveError("the bytes are not one WARC record")
    _, http_headers, payload = _split_header(body.removesuffix(_BLANK_LINE))
    size = int(http_headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    is_response = fields["WARC-Type"] == "response"
    url = fields["WARC-Target-URI"]
    if is_response and (len(payload), sha256(payload).hexdigest()) != (size, digest):
        raise DamagedArchiveError(
            f"the payload of {fields['WARC-Record-ID']} has changed"
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "url": None if url == _NO_URL else url,
        "payload": payload if is_response else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
    }


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header.decode(errors="replace").split("\r\n")
    return start_line, dict(line.partition(": ")[::2] for line in lines), body


def _escape_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
