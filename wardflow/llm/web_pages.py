"""Extract the title, links and readable text of a web page from a raw HTTP response."""

import html
import re
import zlib
from dataclasses import dataclass, field

# Every pattern accepts end of input in place of its closing delimiter, so malformed markup parses in linear time.
_NON_CONTENT_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+')?)*+>?"""
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|"
    "nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_ELEMENTS})\b{_ATTRIBUTES}", re.I)
_TAG = re.compile(rf"<[a-zA-Z/!?]{_ATTRIBUTES}")
_TITLE = re.compile(rf"<title\b{_ATTRIBUTES}([^<]*)", re.I)
_LINK = re.compile(
    r"""<(a|area|iframe|img|link)\b[^<>]*?\s(?:href|src)\s*=\s*("[^"<]*|'[^'<]*|[^\s<>]+)""",
    re.I,
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})(?:[ ;][^\n]*)?\r?\n")

# The HTML spec requires the charset to be declared within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
_MAX_DECOMPRESSED_BYTES = 128 << 20


@dataclass(frozen=True)
class Page:
    text: str
    title: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)


def read_page(body: bytes, headers: dict[str, str]) -> Page | None:
    """Parse an HTTP response body, returning None for non-text content. Raises ValueError if decoding fails."""
    content_type = headers.get("content-type", "text/html").lower()
    if not content_type.startswith(("text/", "application/xhtml")):
        return None
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    body = _decompress_body(body, headers.get("content-encoding", "").lower())
    charset_match = _CHARSET.search(
        content_type.encode() + b" " + body[:_CHARSET_SNIFF_BYTES]
    )
    try:
        content = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        content = body.decode("utf-8", "replace")
    content = content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    return parse_html(content) if "html" in content_type else Page(content)


def parse_html(markup: str) -> Page:
    """Parse HTML into a page with one line of text per block element, stripping scripts, styles and comments."""
    visible = _NON_CONTENT_MARKUP.sub("", markup).replace("\n", " ")
    blocks = _TAG.sub("", _BLOCK_TAG.sub("\n", visible)).split("\n")
    title = _TITLE.search(visible)
    links = [
        {"tag": tag.lower(), "url": html.unescape(url.lstrip("\"'"))}
        for tag, url in _LINK.findall(visible)
    ]
    return Page(
        "\n".join(filter(None, map(_normalise_text, blocks))),
        title and _normalise_text(title[1]),
        links,
    )


def _normalise_text(markup: str) -> str:
    return " ".join(html.unescape(markup).split())


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers decode the body but keep the header, so a body that is not chunked is returned unchanged.
    """
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        position = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    decompressor = zlib.decompressobj(wbits=32 + zlib.MAX_WBITS)
    try:
        decompressed = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise ValueError(f"cannot decode the content encoding {encoding}") from error
    if decompressor.unconsumed_tail:
        raise ValueError("the body inflates beyond any page's size")
    return decompressed
