"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed separately to allow random access by offset."""

import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 3

_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_PATTERN = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


class Capture(NamedTuple):
    """A single fetch of a page. ``date`` is in ISO 8601 format and ``digest`` is the payload's SHA-256 hex digest."""

    page_id: int
    url: str
    date: str
    digest: str

    @property
    def record_id(self) -> str:
        """A deterministic id derived from the capture, so a revisit can reference a record written by another task."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.url} {self.date} {self.digest}')}>"


class Record(NamedTuple):
    """A parsed WARC record. Revisits have no ``payload``, but carry the size and digest of the original payload."""

    page_id: int
    url: str
    date: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None


def escape_target_uri(url: str) -> str:
    """Percent-encode any characters in the URL that are not allowed in a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def url_key(url: str) -> str:
    """Return a canonical SURT-style sort key that groups equivalent URLs and keeps a site's pages adjacent.

    ``https://www.Example.com:443/a?y=1&x=2#top`` becomes ``com,example)/a?x=2&y=1``. Input that is not a URL is only
    escaped and lowercased.
    """
    uri = escape_target_uri(url).lower()
    if not (match := _URL_PATTERN.fullmatch(uri)):
        return uri
    host, port, path, query = match.groups("")
    port = "" if port in (":", ":80", ":443") else port
    query = query and "?" + "&".join(sorted(query.split("&")))
    return (
        f"{','.join(reversed(host.strip('.').split('.')))}{port}){path or '/'}{query}"
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, file_name)}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: quayline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_capture_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record without the payload if an ``original`` capture already stores it."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": escape_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha256:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": escape_target_uri(original.url),
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _serialize_record(
        headers, http_headers if original else http_headers + payload
    )


def parse_record(member: bytes | memoryview) -> Record:
    """Parse a gzip member from :func:`build_capture_record`, validating the payload size and digest of responses."""
    headers, block = _parse_headers(zlib.decompress(member, wbits=31))
    http_headers, payload = _parse_headers(block[: int(headers["Content-Length"])])
    expected = int(http_headers["Content-Length"]), headers[
        "WARC-Payload-Digest"
    ].removeprefix("sha256:")
    metadata = (
        int(headers["Page-ID"]),
        headers["WARC-Target-URI"],
        headers["WARC-Date"],
        headers["WARC-Type"],
    )
    if headers["WARC-Type"] == "revisit":
        return Record(*metadata, *expected, int(headers["Refers-To-Page-ID"]), None)
    if (actual := (len(payload), hashlib.sha256(payload).hexdigest())) != expected:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return Record(*metadata, *actual, None, payload)


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_bytes = _serialize_headers(
        "WARC/1.1", {**headers, "Content-Length": len(block)}
    )
    return gzip.compress(
        header_bytes + block + _HEADER_TERMINATOR, COMPRESSION_LEVEL, mtime=0
    )


def _serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _HEADER_TERMINATOR
    )


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = content.partition(_HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
