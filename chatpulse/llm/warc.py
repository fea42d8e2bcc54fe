"""Derive metadata and plain-text records from the responses of a web archive (WARC).

Every response gets a ``metadata`` record with its HTTP headers, title and links, and, if it holds
text, a ``conversion`` record with the text alone. Both name the response they come from, its
address, date and payload digest, so they can be stored apart from it and still be traced back. A
body that can't be unpacked gets no ``conversion`` record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content isn't text of the page, and elements that end a line.
HIDDEN = "script style template noscript head".split()
BREAKS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tr ul".split()
)
TAG = re.compile(r"<(?:!--|(/?)([a-zA-Z][a-zA-Z0-9]*)\b|[/!?a-zA-Z])")
CLOSING = {name: re.compile(rf"</{name}\s*>", re.I) for name in [*HIDDEN, "title"]} | {"!--": re.compile("-->")}
TITLE = re.compile(r"<title\b[^>]*>", re.I)
ANCHOR = re.compile(r"<a\b", re.I)
ADDRESS = re.compile(r"\shref\s*=", re.I)
VALUE = re.compile(r"""\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
CHUNK = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")

#: Bytes that text doesn't hold, but packed data of any length does.
CONTROL = re.compile(rb"[\x00-\x08\x0E-\x1A\x1C-\x1F]")

DERIVED = "record_type string, record_id string, refers_to string, block_digest string, header string, block string"


def join_chunks(body: bytes) -> bytes:
    """The content of a body sent in chunks; ``ValueError`` if a chunk is broken or missing."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        end = size.end() + int(size[1], 16)
        if end == size.end():
            return b"".join(parts)
        parts.append(body[size.end() : end])
        if body[end : end + 2] != b"\r\n":
            break
        at = end + 2
    raise ValueError("not a whole chunked body")


def inflate(body: bytes) -> bytes:
    """Undo ``deflate``, which servers send with and without the zlib header."""
    try:
        return zlib.decompress(body)
    except zlib.error:
        return zlib.decompress(body, -zlib.MAX_WBITS)


UNPACK = {"chunked": join_chunks, "gzip": gzip.decompress, "x-gzip": gzip.decompress, "deflate": inflate}


def unpack(body: bytes, codings: list[str]) -> bytes | None:
    """Undo ``codings``, the last one first; None if that fails.

    Archives may keep the header of a coding that they have undone. So a body that doesn't fit its
    coding is taken as it is if it looks like text: no control bytes, and no size of a first chunk.
    """
    for coding in reversed(codings):
        if coding in ("", "identity"):
            continue
        try:
            body = UNPACK[coding](body)
        except (KeyError, ValueError, OSError, EOFError, zlib.error):
            if coding == "chunked" and not CHUNK.match(body):
                continue
            if coding == "chunked" or CONTROL.search(body):
                return None
    return body


def split_response(http: bytes) -> tuple[str, list[tuple[str, str]], bytes | None]:
    """Status line, header fields and unpacked body of an HTTP response.

    Without an empty line all of it is header; a body that can't be unpacked is None.
    """
    head, _, body = http.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [(k.strip(), v.strip()) for k, sep, v in (line.partition(":") for line in lines) if sep]
    named = lambda name: [c.strip().lower() for k, v in fields if k.lower() == name for c in v.split(",")]
    return status, fields, unpack(body, named("content-encoding") + named("transfer-encoding"))


def plain_text(page: str) -> str:
    """The visible text of a page: one line per block, white space joined, entities resolved.

    The page is read once from start to end, also if nothing in it is ever closed: what has no end
    after one place has none after later places either.
    """
    parts, at, last, unclosed = [], 0, page.rfind(">") + 1, set()
    while tag := TAG.search(page, at, last):
        parts.append(page[at : tag.start()].replace("\n", " "))
        name = "!--" if tag[0] == "<!--" else (tag[2] or "").lower()
        end = None
        if name in CLOSING and name != "title" and not tag[1] and name not in unclosed:
            end = CLOSING[name].search(page, tag.end())
            if end is None:
                unclosed.add(name)
        parts.append("\n" if name in BREAKS else " " if end else "")
        at = end.end() if end else page.index(">", tag.start()) + 1
    parts.append(page[at:].replace("\n", " "))
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str | None:
    start = TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and CLOSING["title"].search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else None


def page_links(page: str) -> Iterator[str]:
    """The addresses that the page's anchors name, in order. This too reads the page once."""
    at = 0
    while anchor := ANCHOR.search(page, at):
        at = anchor.end()
        end = page.find(">", at)
        end = len(page) if end < 0 else end
        while address := ADDRESS.search(page, at, end):
            at = address.end()
            if value := VALUE.match(page, at):
                yield html.unescape(next(filter(None, value.groups()), ""))
                end = value.end()
                break
        at = max(at, end)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _record(kind: str, content_type: str, block: str, source: dict) -> tuple[str, ...]:
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source['record_id']} {source['target_uri']} {kind}')}>"
    data = block.encode("utf-8", "replace")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "WARC-Date": source["date"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Refers-To": source["record_id"],
        "WARC-Refers-To-Payload-Digest": source["payload_digest"],
        "WARC-Block-Digest": digest(data),
        "Content-Type": content_type,
        "Content-Length": str(len(data)),
    }
    header = "WARC/1.1\r\n" + "".join(f"{k}: {_line(v)}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return kind, name, source["record_id"], fields["WARC-Block-Digest"], header, block


def _line(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def derive(source: dict) -> list[tuple[str, ...]]:
    """The derived records of one response, as values of ``DERIVED``."""
    status, fields, body = split_response(source["http"] or b"")
    kind = next((v for k, v in fields if k.lower() == "content-type"), "text/html").lower()
    about = [("status", status), *((f"http-{k}", v) for k, v in fields)]
    text = None
    if body is not None and (kind.startswith("text/") or "html" in kind or "xml" in kind):
        named = CHARSET.search(kind) or CHARSET.search(body[:1024].decode("latin-1"))
        try:
            text = body.decode(named[1] if named else "utf-8", "replace")
        except LookupError:
            text = body.decode("utf-8", "replace")
        if not kind.startswith("text/plain"):
            title = page_title(text)
            if title is not None:
                about.append(("title", title))
            for address in page_links(text):
                try:
                    about.append(("outlink", urljoin(source["target_uri"] or "", address)))
                except ValueError:
                    about.append(("outlink", address))
            text = plain_text(text)
    block = "".join(f"{k}: {_line(v)}\r\n" for k, v in about)
    records = [_record("metadata", "application/warc-fields", block, source)]
    if text is not None:
        records.append(_record("conversion", "text/plain; charset=utf-8", text, source))
    return records


def _derive(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            made = [(i, r) for i, source in enumerate(part["source"].to_pylist()) for r in derive(source)]
            columns = [part["row"].take(pa.array([i for i, _ in made], pa.int64()))]
            columns += [pa.array([r[k] for _, r in made], pa.string()) for k in range(6)]
            yield pa.RecordBatch.from_arrays(columns, ["row", *(c.split()[0] for c in DERIVED.split(", "))])


def derive_records(responses: DataFrame) -> DataFrame:
    """One row per derived record, beside the response's own columns other than ``http``.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``payload_digest`` (strings as in the
    archive) and ``http`` (the whole response as bytes). ``header``, ``block`` and an empty line make
    up the record as a file holds it. Fields that are null are left out of the header; a null
    response gives empty records. Columns named like those of the result are replaced. Record ids
    follow from the response, so that a task that runs twice gives the same records.
    """
    made = [c.split()[0] for c in DERIVED.split(", ")]
    source = ["record_id", "target_uri", "date", "payload_digest", "http"]
    kept = [F.col(f"`{c}`") for c in responses.columns if c not in (*made, "http")]
    rows = responses.select(F.struct(*kept).alias("row"), F.struct(*source).alias("source"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_derive, f"row {kind}, {DERIVED}").select("row.*", *made)
