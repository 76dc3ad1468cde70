"""Parse a stored HTTP response into its status, headers, page title, links and visible text."""

from __future__ import annotations

import codecs
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

from tabinsight.llm.page_text import IncrementalPageParser

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"
GZIP_MAGIC = b"\x1f\x8b"
RESPONSE_SCHEMA = (
    f"struct<status: int, headers: {HEADERS_SCHEMA}, payload_sha1: string, payload_length: bigint, "
    "title: string, links: array<string>, text: string, problem: string, part: int, parts: int>"
)
# Payloads are decompressed and parsed in parts of this size so that they cannot exhaust a worker's memory.
PART_BYTES = 2**24

# Number of leading bytes searched for a page's charset declaration.
_DECLARATION_BYTES = 1024
_STATUS = re.compile(rb"HTTP/\S+ +([0-9]{3})")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)


def read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields in order up to the next empty line, unfolding indented continuation lines."""
    fields: list[tuple[str, str]] = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if fields and line[0] in " \t":
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def read_response(block: bytes) -> dict:
    """Merge the output of ``read_response_parts`` into one record. Use only if the text fits in a single row."""
    parts = list(read_response_parts(block))
    if len(parts) == 1:
        return parts[0]
    title = next(
        (part["title"] for part in parts if part.get("title") is not None), None
    )
    links = (
        [link for part in parts for link in part["links"]]
        if "links" in parts[0]
        else None
    )
    text = "".join(part["text"] for part in parts)
    return {**parts[0], "title": title, "links": links, "text": text, "parts": 1}


def read_response_parts(block: bytes, part_bytes: int = PART_BYTES) -> Iterator[dict]:
    """Yield a ``RESPONSE_SCHEMA`` record per ``part``, numbered from 1. Their texts concatenate to the full text.

    Only HTML and plain text can have ``text`` or multiple parts. A block with no status line is treated as payload.
    """
    stream = io.BytesIO(block)
    status_match = _STATUS.match(block)
    headers = read_headers(stream)[1:] if status_match else []
    payload = stream.read()
    fields = {name.lower(): value.lower() for name, value in reversed(headers)}
    metadata = {
        "status": int(status_match[1]) if status_match else None,
        "headers": headers,
        "payload_sha1": hashlib.sha1(payload).hexdigest(),
        "payload_length": len(payload),
        "part": 1,
        "parts": 1,
    }
    content_type = fields.get(
        "content-type", "text/html" if payload.lstrip().startswith(b"<") else ""
    )
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        yield metadata
        return
    try:
        # Detect corruption before yielding any text. Only multi-part payloads need to be decompressed again.
        num_parts, last_chunk = deque(
            enumerate(_iter_content_parts(payload, fields, part_bytes), start=1), 1
        ).pop()
    except (ValueError, OverflowError, zlib.error) as error:
        yield {**metadata, "problem": f"unreadable payload: {error}"}
        return
    chunks = (
        [last_chunk]
        if num_parts == 1
        else _iter_content_parts(payload, fields, part_bytes)
    )
    parser = IncrementalPageParser()
    prefix = (
        last_chunk
        if num_parts == 1
        else next(_iter_content_parts(payload, fields, _DECLARATION_BYTES))
    )
    decoder = codecs.getincrementaldecoder(_detect_charset(prefix, content_type))(
        "replace"
    )
    for part, chunk in enumerate(chunks, start=1):
        content = _decode_text(decoder, chunk, part == num_parts)
        parsed = (
            {"text": content}
            if content_type.startswith("text/plain")
            else parser.read(content, part == num_parts)
        )
        yield {**metadata, **parsed, "part": part, "parts": num_parts}


def _iter_content_parts(
    payload: bytes, fields: dict[str, str], part_bytes: int
) -> Iterator[bytes]:
    """Yield the dechunked, decompressed content in one or more parts. All but the last are ``part_bytes`` long."""
    if "chunked" in fields.get("transfer-encoding", ""):
        stream, chunks = io.BytesIO(payload), []
        while (line := stream.readline()) and (
            size := int(line.partition(b";")[0], 16)
        ) > 0:
            chunks.append(stream.read(size))
            stream.readline()
        if payload and not line:
            raise ValueError("cut off")
        payload = b"".join(chunks)
    if fields.get("content-encoding", "identity") == "identity":
        yield from (
            payload[offset : offset + part_bytes]
            for offset in range(0, len(payload) or 1, part_bytes)
        )
        return
    buffer = bytearray()
    while payload:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        while not decompressor.eof:
            decompressed, payload = (
                decompressor.decompress(payload, part_bytes),
                decompressor.unconsumed_tail,
            )
            if not (decompressed or payload or decompressor.eof):
                raise ValueError("cut off")
            buffer += decompressed
            if len(buffer) > part_bytes:
                yield bytes(buffer[:part_bytes])
                del buffer[:part_bytes]
        payload = decompressor.unused_data.lstrip(b"\0\r\n")
    yield bytes(buffer)


def _decode_text(decoder: codecs.IncrementalDecoder, chunk: bytes, final: bool) -> str:
    try:
        text = decoder.decode(chunk, final)
    except UnicodeError:
        text = chunk.decode(errors="replace")
    # Some charsets can decode to lone surrogates, which are invalid in UTF-8.
    return text.encode(errors="replace").decode()


def _detect_charset(prefix: bytes, content_type: str) -> str:
    """Return the declared charset if supported, else UTF-8. UTF-16 and UTF-32 are little-endian without a BOM."""
    declared = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        prefix, 0, _DECLARATION_BYTES
    )
    try:
        charset = codecs.lookup(declared[1].decode() if declared else "utf-8").name
        b" ".decode(charset, "replace")
    except (LookupError, UnicodeError):
        return "utf-8"
    has_bom = prefix.startswith(
        (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE, codecs.BOM_UTF32_BE)
    )
    return (
        f"{charset}-le" if charset in ("utf-16", "utf-32") and not has_bom else charset
    )
