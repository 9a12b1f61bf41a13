"""Serialises and parses individual WARC 1.1 records (ISO 28500)."""

import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation allowed in a URI. Percent-encoding other characters keeps line breaks out of the headers.
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
    }
    block = b"software: airshed\r\nformat: WARC File Format 1.1\r\n"
    return _record(headers | {"Content-Type": "application/warc-fields"}, block)


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None,
) -> bytes:
    """Build a response record, or a revisit without the payload if ``original`` (``page_id``, ``url``) is given."""
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _record(headers, http_headers + _BLANK_LINE + (b"" if original else payload))


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (with lowercased names) and block. Raises ``ValueError`` on a corrupt record."""
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/1."):
            raise ValueError(f"A record starts with {first_line[:40]!r}.")
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_headers(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut off.")
        _verify_digest(headers, "warc-block-digest", block)
        yield headers, block


def parse_page(headers: dict[str, str], block: bytes) -> dict:
    """Extract the page fields from a response or revisit record. A revisit has payload metadata but no payload."""
    http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers["warc-type"] == "response":
        _verify_digest(headers, "warc-payload-digest", payload)
        size = len(payload)
    else:
        payload = None
        size = _parse_optional_int(
            _parse_headers(http_headers.split(b"\r\n")[1:]).get("content-length")
        )
    return {
        "page_id": _parse_optional_int(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": size,
        "payload": payload,
    }


def _record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    if headers.get(header_name, "").startswith("sha256:") and headers[
        header_name
    ] != _digest(content):
        raise ValueError(
            f"Record {headers.get('warc-record-id')} does not match its {header_name}."
        )


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_PUNCTUATION)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
