"""Derive metadata and plain-text conversion records from the response records of a web archive."""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.session import ship_package

#: Comments, declarations and tags. A ">" inside a quoted value ends no tag, and markup that never ends reaches to the end
#: of the page, so that no part of a page is looked at again for every tag before it.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?|/(?![a-zA-Z])[^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'][^\s=/]*+)\s*+(?:=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""")
_CLOSE = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "template", "noscript")}
_BLOCKS = set("p div h1 h2 h3 h4 h5 h6 li ul ol tr table article section header footer nav blockquote pre title head br hr".split())
_CELLS = {"td", "th"}
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})[ \t]*(?:;[^\n]*)?\r?\n")

SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, warc_date string, "
          "header string, block string, block_digest string, payload_digest string")


def digest(content: bytes) -> str:
    """A labelled digest as web archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_page(page: str) -> tuple[str, str, list[str]]:
    """Readable text, title and link targets of an HTML page, read once from start to end.

    The text has one line per block and no empty lines. Scripts, styles, templates and comments are left out.
    """
    pieces, links, title, titled, at = [], [], None, None, 0
    while markup := _MARKUP.search(page, at):
        pieces.append(page[at : markup.start()])
        at = markup.end()
        closing, name, attributes = markup[1], (markup[2] or "").lower(), markup[3]
        if name in _BLOCKS:
            pieces.append("\n")
        elif not name or name in _CELLS:
            pieces.append(" ")
        elif name in _CLOSE and not closing:
            end = _CLOSE[name].search(page, at)
            at = end.start() if end else len(page)
            pieces.append(" ")
        elif name == "a" and not closing:
            targets = (a[2] or a[3] or a[4] for a in _ATTRIBUTE.finditer(attributes) if a[1].lower() == "href")
            links.append(next(targets, None) or "")
        if name == "title" and title is None:
            if closing and titled is not None:
                title = page[titled : markup.start()]
            elif not closing and titled is None:
                titled = at
    pieces.append(page[at:])
    lines = (one_line(line) for line in html.unescape("".join(pieces)).split("\n"))
    return "\n".join(line for line in lines if line), one_line(html.unescape(title or "")), [one_line(html.unescape(u)) for u in links]


def one_line(text: str) -> str:
    return " ".join(text.split())


def split_response(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; without headers all is body.

    Headers are pairs of a lower-case name and a value, in their order, repeated ones included.
    """
    blank = _BLANK_LINE.search(message) if message.startswith(b"HTTP/") else None
    if not blank:
        return "", [], message
    status, *lines = re.sub(r"\r?\n[ \t]+", " ", message[: blank.start()].decode("latin-1")).split("\n")
    pairs = (line.partition(":") for line in lines)
    return status.strip(), [(name.strip().lower(), value.strip()) for name, _, value in pairs], message[blank.end() :]


def join_chunks(body: bytes) -> bytes:
    """A body sent in chunks as one; what does not follow that form stays as it is."""
    parts, at = [], 0
    while chunk := _CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        if at == chunk.end():
            return b"".join(parts)
        parts.append(body[chunk.end() : at])
    return b"".join([*parts, body[at:]])


def decompress(body: bytes, encoding: str) -> bytes | None:
    """A body without its content encoding, as far as it goes if it was cut off; None if the encoding cannot be undone.

    Some crawlers store bodies decompressed under their old headers; those are returned as they are.
    """
    if encoding in ("gzip", "x-gzip"):
        if not body.startswith(b"\x1f\x8b"):
            return body
        parts, stream = [], gzip.GzipFile(fileobj=io.BytesIO(body))
        try:
            while part := stream.read1(1 << 20):
                parts.append(part)
        except (EOFError, OSError, zlib.error):
            return b"".join(parts) or None
        return b"".join(parts)
    if encoding == "deflate":
        for window in (zlib.MAX_WBITS, -zlib.MAX_WBITS):
            try:
                return zlib.decompressobj(window).decompress(body)
            except zlib.error:
                continue
        return None
    if encoding == "zstd":
        try:
            return zstandard.ZstdDecompressor().stream_reader(body, read_across_frames=True).read()
        except zstandard.ZstdError:
            return None
    return body if encoding in ("", "identity") else None


def decode(body: bytes, content_type: str) -> str:
    """Text of a body in the character set that its type or its first kilobyte names; UTF-8 if neither does."""
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def derivatives(record_id: str | None, uri: str | None, date: str | None, message: bytes | None) -> Iterator[tuple]:
    """The records derived from one response, as rows of ``SCHEMA``.

    The metadata record keeps the status, the source's headers, its title and its links; the conversion record holds
    its text. Each names the response as the record it refers to, and the conversion also names the metadata record.
    The payload digest is that of the body without chunks, still compressed if it was.
    """
    status, headers, body = split_response(message or b"")
    named = dict(headers)
    content_type = named.get("content-type", "text/html")
    if "chunked" in named.get("transfer-encoding", "").lower():
        body = join_chunks(body)
    payload = digest(body)
    new_id = lambda kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id} {uri} {date} {payload}')}>"

    def record(kind: str, block_type: str, block: str, more: dict[str, str | None]) -> tuple:
        content = block.encode()
        fields = {
            "WARC-Type": kind, "WARC-Record-ID": new_id(kind), "WARC-Refers-To": record_id, "WARC-Target-URI": uri,
            "WARC-Date": date, **more, "WARC-Block-Digest": digest(content), "Content-Type": block_type,
            "Content-Length": str(len(content)),
        }
        written = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)])
        return kind, fields["WARC-Record-ID"], record_id, uri, date, written, block, fields["WARC-Block-Digest"], payload

    is_html = "html" in content_type.lower()
    facts = [("status", status), ("payload-digest", payload), *((f"http-{name}", value) for name, value in headers)]
    text = None
    if is_html or content_type.lower().startswith("text/"):
        for encoding in reversed(named.get("content-encoding", "").lower().split(",")):
            body = None if body is None else decompress(body, encoding.strip())
        text = None if body is None else decode(body, content_type)
    if text is not None and is_html:
        text, title, links = read_page(text)
        facts += [("title", title), *(("outlink", link) for link in links)]
    yield record("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts if v), {})
    if text is not None:
        yield record("conversion", "text/plain; charset=utf-8", text,
                     {"WARC-Concurrent-To": new_id("metadata"), "WARC-Source-Payload-Digest": payload})


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all ``responses``, one row each.

    Takes ``record_id, target_uri, warc_date, message``, the last being the HTTP response as bytes. Every response
    gives a metadata record; those of a text type, or of none, also give a conversion record, unless their body has an
    encoding other than gzip, deflate and zstd or is damaged from its start. Record ids follow from
    the source alone, so a repeated run gives the same ones, and repeated rows repeat theirs. Null fields are left
    out of the headers; a null message counts as an empty page. Other columns are ignored; an empty table gives an
    empty result. Responses are only read, never shuffled.
    """
    ship_package(responses.sparkSession)
    names = [column.split()[0] for column in SCHEMA.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for source in zip(*(column.to_pylist() for column in batch.columns)) for row in derivatives(*source)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names)

    return responses.select("record_id", "target_uri", F.col("warc_date").cast("string"), F.col("message").cast("binary")).mapInArrow(run, SCHEMA)
