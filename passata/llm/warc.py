"""Encode and decode individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import json
import re
import zlib
from collections.abc import Mapping

from passata.llm.zip_directory import ArchiveError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = zlib.MAX_WBITS | 16

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def encode_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as its own gzip member, so it can be read independently. Null headers are omitted."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        GZIP_WBITS,
    )


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Decode a plain or gzipped record into its headers, keyed by lowercase name, and its payload.

    For an HTTP message the payload is the raw body; for other records it is the whole content block.
    """
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WBITS)
    header_bytes, _, remainder = data.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or len(remainder) < int(content_length)
    ):
        raise ArchiveError("the index points to something that is no whole WARC record")
    block = remainder[: int(content_length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def format_index_line(uri: str, timestamp: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line. The key reverses the host labels (SURT order), so a site's pages sort together."""
    host, _, path = uri.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path} {timestamp} {json.dumps({'url': uri, **fields})}\n"


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Parse the record's file name, offset and length from a CDXJ line."""
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        return fields["filename"], int(fields["offset"]), int(fields["length"])
    except (LookupError, TypeError, ValueError) as error:
        raise ArchiveError(f"unreadable index line {line[:200]!r}") from error
