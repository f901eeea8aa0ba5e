"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import zlib
from collections.abc import Mapping

from starmart.llm.archives.zip_directory import CorruptArchiveError

GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS
# MIME type that identifies a revisit record in an index.
REVISIT_MIME = "warc/revisit"

_GZIP_SIGNATURE = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip stream to allow random access, omitting ``headers`` set to None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        zlib.Z_BEST_SPEED,
        GZIP_WINDOW_BITS,
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its WARC headers (names lowercased) and payload (HTTP headers stripped)."""
    try:
        data = (
            zlib.decompress(data, GZIP_WINDOW_BITS)
            if data.startswith(_GZIP_SIGNATURE)
            else data
        )
    except zlib.error as error:
        raise CorruptArchiveError(
            f"A record cannot be decompressed: {error}"
        ) from error
    headers, remaining = _split_message(data)
    content_length = headers.get("content-length", "")
    if (
        not data.startswith(b"WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(remaining)
    ):
        raise CorruptArchiveError("The index does not point at a whole record.")
    block = remaining[: int(content_length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, block
    http_headers, body = _split_message(block)
    return headers, (
        _decode_chunked_body(body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else body
    )


def _split_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers and body, skipping the start line."""
    header_bytes, _, body = data.partition(_BLANK_LINE)
    lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines[1:])
    }, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    Some crawlers decode the body but keep the header, so a body that is not validly chunked is returned unchanged.
    """
    chunks, offset = [], 0
    while (line_end := body.find(b"\r\n", offset)) >= 0:
        size_hex = body[offset:line_end].partition(b";")[0].strip()
        if not size_hex or size_hex.strip(b"0123456789abcdefABCDEF"):
            break
        if not (chunk_size := int(size_hex, 16)):
            return b"".join(chunks)
        chunks.append(body[line_end + 2 : line_end + 2 + chunk_size])
        offset = line_end + chunk_size + 4
    return body
