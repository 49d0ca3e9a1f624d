"""Parse an archived HTTP response and extract its headers and the page's title, text and links."""

import codecs
import html
import re
import zlib
from typing import NamedTuple

from barmart.llm.warc import parse_fields

# A body that reaches this size when decompressed is treated as a decompression bomb (an error).
_MAX_BODY_BYTES = 256 << 20

# These patterns avoid backtracking, so malformed markup is processed in linear time.
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG = re.compile(rf"<[a-zA-Z/!?]{_TAG_REST}>?")
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template)(?=[\s>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TITLE = re.compile(rf"<title(?=[\s>]){_TAG_REST}>?([^<]*+)", re.I)
_LINK = re.compile(rf"<a(\s{_TAG_REST})", re.I)
_HREF = re.compile(r"""\shref\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++))""", re.I)
# Block-level elements, which browsers render on separate lines.
_BLOCK_NAMES = """
    address article aside blockquote br dd div dl dt figcaption figure footer form h[1-6] header
    hr li main nav ol option p pre section table td th tr ul
"""
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(_BLOCK_NAMES.split())})(?=[\s/>]){_TAG_REST}>?", re.I
)
# Sentinel for block boundaries. NUL is invalid in HTML, and no character reference decodes to it.
_LINE_BREAK_MARKER = "\0"

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_STATUS = re.compile(r"HTTP/\S+ +(\d{3})")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\r\n]*\r?\n")


class Response(NamedTuple):
    """An HTTP response. `content` is the body text, or None for unsupported media or on `error`."""

    status: int | None
    headers: dict[str, str]
    media_type: str = ""
    content: str | None = None
    error: str | None = None


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[str]


def parse_response(block: bytes) -> Response:
    """Parse a response and dechunk, decompress and decode its body. Invalid bytes become U+FFFD."""
    header_bytes, body = [*_HEADER_END.split(block, maxsplit=1), b""][:2]
    status_line, *lines = header_bytes.decode("latin-1").split("\n")
    if not (status := _STATUS.match(status_line)):
        return Response(None, {}, error="not an HTTP response")
    headers = parse_fields(lines)
    lower_headers = {name.lower(): value.lower() for name, value in headers.items()}
    content_type = lower_headers.get(
        "content-type", "text/html" if b"<html" in body[:1024] else ""
    )
    response = Response(int(status[1]), headers, content_type.partition(";")[0].strip())
    if response.media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return response
    try:
        if "chunked" in lower_headers.get("transfer-encoding", ""):
            body = _decode_chunked(body)
        body = _decompress(body, lower_headers.get("content-encoding", "identity"))
    except (ValueError, zlib.error) as error:
        return response._replace(error=str(error))
    return response._replace(content=_decode(body, content_type))


def parse_page(markup: str) -> Page:
    """Extract the title, links and visible text (the title, then one line per block element)."""
    markup = _HIDDEN.sub("", markup.replace(_LINE_BREAK_MARKER, ""))
    href_matches = (_HREF.search(attributes) for attributes in _LINK.findall(markup))
    links = [html.unescape(match[match.lastindex]) for match in href_matches if match]
    title = None
    if match := _TITLE.search(markup):
        title, markup = (
            _strip_html(match[1]),
            markup[: match.start()] + markup[match.end() :],
        )
    lines = map(
        str.strip,
        _strip_html(_BLOCK_TAG.sub(_LINE_BREAK_MARKER, markup)).split(
            _LINE_BREAK_MARKER
        ),
    )
    return Page(title, "\n".join(filter(None, [title, *lines])), links)


def _strip_html(markup: str) -> str:
    return " ".join(html.unescape(_TAG.sub("", markup)).split())


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers store a dechunked body but keep the header; such bodies are returned unchanged.
    """
    chunks, position = [], 0
    while (header := _CHUNK_HEADER.match(body, position)) and (
        size := int(header[1], 16)
    ):
        position = min(header.end() + size, len(body))
        chunks.append(body[header.end() : position])
    return b"".join(chunks) if chunks or header else body


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    raw_deflate = encoding == "deflate" and not body.startswith(b"\x78")
    decompressed = zlib.decompressobj(-15 if raw_deflate else 47).decompress(
        body, _MAX_BODY_BYTES
    )
    if len(decompressed) == _MAX_BODY_BYTES:
        raise ValueError("the body is too large to unpack")
    return decompressed


def _decode(body: bytes, content_type: str) -> str:
    """Decode the body. Charset precedence is BOM, HTTP header, in-page declaration, then UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode() + b" " + body[:1024])
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return body.decode(charset_match[1].decode(), "replace")
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")
