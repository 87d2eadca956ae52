"""Serialize and parse WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import base64
import hashlib
import json
import re
import uuid
from string import punctuation
from urllib.parse import quote

from staygrid.llm.zip_directory import CorruptArchiveError

# Placeholder for null URLs, since response records require a target URI.
_UNKNOWN_URL = "urn:unknown"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Serialize a page as a WARC record, returning its header fields and bytes.

    A page with an `original` becomes a revisit record for it, with HTTP headers but no payload.
    """
    payload = page["payload"]
    original = page["original"]
    digest = payload_digest(payload)

    def build_record_id(source_page: dict) -> str:
        name = json.dumps([date, source_page["page_id"], source_page["url"], digest])
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return fields, _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a record's fields and payload, validating its declared length and SHA-1 digest."""
    version, fields, body = _parse_headers(record)
    length = _number(fields.get("content-length"))
    if not version.startswith("WARC/") or length is None or len(body) < length:
        raise CorruptArchiveError("Not a whole WARC record")
    payload, http_headers = body[:length], {}
    if fields.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _parse_headers(payload)

    declared_digest = re.fullmatch(
        r"SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _number(http_headers.get("content-length"))
        digest = declared_digest and declared_digest[1]
    else:
        size = len(payload)
        digest = payload_digest(payload)
        # WARC writers disagree on whether the digest of a chunked body includes the chunk framing.
        if (
            declared_digest
            and declared_digest[1] != digest
            and "transfer-encoding" not in http_headers
        ):
            raise CorruptArchiveError("A payload does not have its stated digest")
    url = fields.get("warc-target-uri")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _number(fields.get("warc-page-id")),
        "url": None if url == _UNKNOWN_URL else url,
        "date": fields.get("warc-date"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _number(fields.get("warc-refers-to-page-id")),
    }


def format_index_line(fields: dict, archive: str, offset: int, length: int) -> str:
    """Format a CDXJ line: SURT key (reversed host), timestamp and JSON with the record location."""
    url = fields["WARC-Target-URI"]
    host, _, path = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    surt_key = ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path
    entry = {
        "url": url,
        "mime": "warc/revisit" if fields["WARC-Type"] == "revisit" else "text/html",
        "status": 200,
        "digest": fields["WARC-Payload-Digest"],
        "filename": archive,
        "offset": offset,
        "length": length,
    }
    return (
        f"{surt_key} {re.sub('[^0-9]', '', fields['WARC-Date'])} {json.dumps(entry)}\n"
    )


def parse_index_line(line: bytes) -> dict:
    _, timestamp, entry = line.decode().split(" ", 2)
    return {**json.loads(entry), "timestamp": timestamp}


def _format_target_uri(url: str | None) -> str:
    return _UNKNOWN_URL if url is None else quote(url, safe=punctuation)


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its first line, header fields keyed by lowercase name, and body."""
    header, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in pairs}, body
