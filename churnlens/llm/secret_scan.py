"""Secrets in texts, also where they are encoded, even several times over.

A work list starts with the text itself. Every layer taken from it is scanned and
searched for encoded parts: URL and Unicode escapes, base64 runs, and compressed
data inside those. Each decoded part becomes a new layer until none is left; a layer
whose content was seen before is not opened again, so data that unpacks to itself
ends the search too. Spans found in a layer are carried back to the original text:
to the exact characters through escapes, to the whole run for base64, which may be
wrapped over many lines."""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import column_bytes, map_batches

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = ("passw", "secret", "token", "api")
ESCAPED = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
SHORTEST_RUN = 16
CONTROLS = bytes(set(range(32)) - {9, 10, 13}) + b"\x7f"
PIECE = 1 << 22
TAIL = 1 << 16
# Between two plain words, or after a line that no longer run of characters ends.
GAP = re.compile(r"\s[a-z]{1,15}\x20(?=[a-z])|[^A-Za-z0-9+/_=\s-][A-Za-z0-9+/_-]{0,15}[\x20\t]*\r?\n")
MASK = "[secret]"

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """Secrets written in plain characters: ``(kind, start, end)``, leftmost and
    without overlap within a kind."""
    found: list[Span] = []
    lower = text.lower() if ":" in text or "=" in text else ""
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


class Layer:
    """Decoded text and, for each of its characters, where it stands in the original
    text. ``places`` is a single span if the whole layer comes from one run, and
    None for the original text itself."""

    def __init__(self, text: str, places: list[tuple[int, int]] | tuple[int, int] | None = None):
        self.text, self.places = text, places

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.places is None:
            return start, end
        if isinstance(self.places, tuple):
            return self.places
        return self.places[start][0], self.places[end - 1][1]


def unescape(match: re.Match) -> str:
    code = match[0]
    if code[0] == "%":
        return unquote_to_bytes(code).decode("utf-8", "replace")
    number = int(code[2:].strip("{}"), 16)
    return chr(number) if number < 0x110000 and not 0xD800 <= number < 0xE000 else "\ufffd"


def escaped_lines(layer: Layer) -> Iterator[Layer]:
    """The lines of a layer that hold escapes, with these decoded in place."""
    text = layer.text
    done = 0
    while first := ESCAPED.search(text, done):
        begin = text.rfind("\n", done, first.start()) + 1 or done
        done = text.find("\n", first.end())
        done = len(text) if done < 0 else done
        parts, places, at = [], [], begin
        for match in ESCAPED.finditer(text, begin, done):
            decoded = unescape(match)
            parts += [text[at:match.start()], decoded]
            places += [layer.origin(i, i + 1) for i in range(at, match.start())]
            places += [layer.origin(*match.span())] * len(decoded)
            at = match.end()
        parts.append(text[at:done])
        places += [layer.origin(i, i + 1) for i in range(at, done)]
        yield Layer("".join(parts), layer.places if isinstance(layer.places, tuple) else places)


def decompressor(data: bytes):
    """What opens gzip, zlib, bzip2 or xz data that starts like this, or None."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 2 and (data[0] << 8 | data[1]) % 31 == 0:
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    if data[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMADecompressor()
    return None


def unpack(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Content of compressed data in pieces of at most ``PIECE`` bytes, one member after
    the other. What cannot be opened is passed on as it is."""
    rest = next(chunks, b"")
    while rest:
        opener, opened = decompressor(rest), False
        try:
            while opener and not opener.eof:
                piece = opener.decompress(rest, PIECE)
                opened = True
                if piece:
                    yield piece
                rest = getattr(opener, "unconsumed_tail", b"")
                if not piece and not rest and not opener.eof and not (rest := next(chunks, b"")):
                    return
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            if opened:
                return
            opener = None
        if opener is None:
            yield rest
            yield from chunks
            return
        rest = opener.unused_data
        if len(rest) < 6:
            rest += next(chunks, b"")


def texts_of(chunks: Iterator[bytes]) -> Iterator[str]:
    """Text in pieces, cut only where no secret and no encoded run goes on; ends where the
    data are no text."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    held = ""
    for chunk in chunks:
        if len(chunk.translate(None, CONTROLS)) < len(chunk):
            break
        try:
            held += decoder.decode(chunk)
        except UnicodeDecodeError:
            break
        if len(held) >= PIECE:
            cut = max((match.end() for match in GAP.finditer(held, len(held) - TAIL)), default=0)
            if cut:
                yield held[:cut]
                held = held[cut:]
    if held:
        yield held


def decode_run(run: str) -> Iterator[str] | None:
    """Text that a base64 run holds, straight or through compression, piece by piece."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(run[:len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4 % 3))
    except binascii.Error:
        return None
    chunks, seen = iter([data]), set()
    # Data that unpack to themselves start as they did before.
    while decompressor(data) and data not in seen:
        seen.add(data)
        chunks = unpack(chunks)
        data = next(chunks, b"")
        chunks = chain([data], chunks)
    if not seen:
        try:
            data.decode()
        except UnicodeDecodeError:
            return None
    texts = texts_of(chunks)
    first = next(texts, None)
    return None if first is None else chain([first], texts)


def wrapped_run(lines: list[str], at: int) -> tuple[int, int, Iterator[str] | None]:
    """First line, end and text of the run wrapped over lines from ``at`` on: lines of
    equal length, perhaps a shorter last one, and a first one of any length, as other
    text may stand before it. Without a text, the lines belong to no common run."""
    full = at + 1
    while full < len(lines) and len(lines[full]) == len(lines[at + 1]):
        full += 1
    end = full + (full < len(lines) and len(lines[full]) < len(lines[full - 1]))
    for first, last in dict.fromkeys([(at, end), (at, full), (at + 1, end), (at + 1, full)]):
        if last - first > 1 and (text := decode_run("".join(lines[first:last]))) is not None:
            return first, last, text
    return at, full, None


def base64_runs(layer: Layer) -> Iterator[Layer]:
    """Base64 runs that decode to text. Lines of a wrapped run are also decoded alone,
    as they may be runs of their own; what they hold counts for the whole."""
    for match in BASE64.finditer(layer.text):
        spans = [m.span() for m in BASE64_LINE.finditer(layer.text, *match.span())]
        lines = [layer.text[start:end] for start, end in spans]
        at = 0
        while at < len(lines):
            first, last, whole = wrapped_run(lines, at)
            block = layer.origin(spans[first][0], spans[last - 1][1])
            for text in whole or ():
                yield Layer(text, block)
            for k in range(at, last):
                if len(lines[k].rstrip("=")) >= SHORTEST_RUN:
                    for text in decode_run(lines[k]) or ():
                        yield Layer(text, layer.origin(*spans[k]) if whole is None or k < first else block)
            at = last


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets written plainly, and those found in decoded layers, as spans of
    ``text`` in order of start and kind; the second list repeats none of the first."""
    def ordered(spans: set[Span]) -> list[Span]:
        return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))

    def encoded(layer: Layer) -> Iterator[Layer]:
        yield from base64_runs(layer)
        if "%" in layer.text or "\\" in layer.text:
            yield from escaped_lines(layer)

    def digest(text: str) -> bytes:
        return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()

    plain = set(scan(text))
    hidden: set[Span] = set()
    # Each layer is searched before the next piece is unpacked, so few are held at a time.
    work = [encoded(Layer(text))]
    seen = {digest(text)}
    while work:
        inner = next(work[-1], None)
        if inner is None:
            work.pop()
            continue
        hidden.update((kind, *inner.origin(start, end)) for kind, start, end in scan(inner.text))
        if (mark := digest(inner.text)) not in seen:
            seen.add(mark)
            work.append(encoded(inner))
    return ordered(plain), ordered(hidden - plain)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, plain, hidden`` for every row: arrays of ``kind, start, end`` in code
    points, the end exclusive. Missing and empty texts have none; repeated rows give
    equal rows; extra columns are left out."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.decode("utf-8", "replace")) for text in column_bytes(batch, "text")]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row[k]] for row in found], span)
                       for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "plain", "hidden"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), task,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, plain {spans}, hidden {spans}")


def mask(text: str) -> str:
    """``text`` with every secret, plain or hidden, replaced by a fixed mark;
    overlapping spans give one mark."""
    plain, hidden = find_spans(text)
    parts, at = [], 0
    for _, start, end in sorted([*plain, *hidden], key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with the secrets in ``text`` masked and, if
    there is such a column, ``n_chars`` set to the new length of a changed text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            masked = [text and mask(text) for text in texts]
            columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            columns["text"] = pa.array(masked, batch.schema.field(at).type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array(
                    [size if old == new else len(new) for old, new, size in
                     zip(texts, masked, columns["n_chars"].to_pylist())], batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=batch.schema.names)

    return map_batches(docs, task, docs.schema)
