"""Parse captured HTTP responses into status, headers, page text and links."""

import html
import re
import zlib

from bistrolake.llm.warc_files import HEADERS_SCHEMA, parse_headers

RESPONSE_SCHEMA = (
    f"status int, headers {HEADERS_SCHEMA}, payload_start int, title string, links array<string>, "
    "text string"
)

_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,8})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Guard against decompression bombs: a body that inflates past this limit is treated as unreadable.
_MAX_INFLATED_BYTES = 2**28

_MARKUP_TYPES = ("text/html", "application/xhtml+xml")
# Elements whose content is not rendered, and block elements that get their own line.
_HIDDEN_ELEMENTS = "script|style|noscript|template"
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|"
    "hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
# Failed matches never scan past the next `<`, which keeps the patterns fast on malformed markup.
_TAG_END = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
_HIDDEN = re.compile(
    rf"(?is)<(?:!--.*?(?:-->|\Z)|({_HIDDEN_ELEMENTS})(?=[\s>]).*?(?:</\1\s*>|\Z))"
)
_BLOCK_TAG = re.compile(rf"(?i)</?(?:{_BLOCK_ELEMENTS})(?=[\s/>]){_TAG_END}")
_OTHER_TAG = re.compile(rf"<[/!?]?[a-zA-Z]{_TAG_END}")
_TITLE = re.compile(rf"(?i)<title(?=[\s>]){_TAG_END}([^<]*)")
_LINK = re.compile(r"""(?i)<a\s(?:[^<>]*?\s)??href\s*=\s*("[^"<]*|'[^'<]*|[^\s<>]+)""")


def describe_response(block: bytes | None) -> dict | None:
    """Parse `block` into `RESPONSE_SCHEMA` fields, or return None if it is not an HTTP response.

    `text` is present only if the payload is HTML or plain text with a decodable content encoding.
    """
    status_match = _STATUS.match(block or b"")
    if not status_match:
        return None
    header_end = _HEAD_END.search(block)
    headers = parse_headers(
        block[: header_end.start()].decode("latin-1").split("\n")[1:]
    )
    response = {
        "status": int(status_match[1]),
        "headers": headers,
        "payload_start": header_end.end(),
    }

    header_values = {name.lower(): value.lower() for name, value in headers}
    content_type = header_values.get("content-type") or _MARKUP_TYPES[0]
    if not content_type.startswith((*_MARKUP_TYPES, "text/plain")):
        return response
    body = block[header_end.end() :]
    if "chunked" in header_values.get("transfer-encoding", ""):
        body = _decode_chunked(body)
    if header_values.get("content-encoding", "") not in ("", "identity"):
        body = _inflate(body)
    if body is None:
        return response
    text = _decode(body, content_type)
    is_markup = content_type.startswith(_MARKUP_TYPES)
    return response | (_parse_html(text) if is_markup else {"text": text})


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers decode it but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _inflate(body: bytes) -> bytes | None:
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, _MAX_INFLATED_BYTES)
        except zlib.error:
            continue
        return None if decompressor.unconsumed_tail else decompressed
    return None


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the Content-Type charset, falling back to the page's charset, then UTF-8."""
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    # Some codecs emit lone surrogates, which are invalid in UTF-8.
    return text.encode(errors="replace").decode("utf-8-sig")


def _parse_html(markup: str) -> dict:
    visible_html = _HIDDEN.sub("", markup)
    title_match = _TITLE.search(visible_html)
    with_line_breaks = _BLOCK_TAG.sub("\n", visible_html.replace("\n", " "))
    lines = html.unescape(_OTHER_TAG.sub("", with_line_breaks)).split("\n")
    return {
        "title": title_match and " ".join(html.unescape(title_match[1]).split()),
        "links": [
            _unescape_link(link.lstrip("\"'").strip())
            for link in _LINK.findall(visible_html)
        ],
        "text": "\n".join(" ".join(words) for words in map(str.split, lines) if words),
    }


def _unescape_link(link: str) -> str:
    """Unescape only semicolon-terminated HTML entities, so URL parameters like `&copy=1` are kept."""
    return (
        re.sub(r"&#?\w+;", lambda match: html.unescape(match[0]), link)
        if ";" in link
        else link
    )
