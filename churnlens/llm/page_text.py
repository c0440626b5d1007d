"""Main text of web pages: differencing of near pages, and marked-up regions.

A page is read into lines, one per block element. Regions that the markup names as
something else than the article (menus, adverts, forms, comments and so on) are left
out. Every page is then compared with the page of the same host whose URL path is
nearest: both are aligned by their longest common subsequence of lines, and lines that
the two share are site furniture and are deleted. Last, the markup is a check on this:
articles of one site may share lines too, so an ``article`` or ``main`` element keeps all
its lines, and those that are shared are only counted."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import column_bytes, map_batches
from churnlens.session import materialize

BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = frozenset("head title script style noscript template iframe object svg math canvas audio video "
                     "nav footer aside form button select textarea dialog menu".split())
MAIN = frozenset(("article", "main"))
NOT_MAIN = frozenset("ad ads adbox advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
                     "complementary consent contentinfo cookie cookies disclaimer disqus footer menu modal nav navbar "
                     "navigation newsletter notice notices popup promo promotion related replies search share sidebar "
                     "signup skip social sponsor sponsored subscribe toolbar widget".split())
# Words that say where or how something stands, and not what it is.
PLACES = frozenset("area bar block bottom box container content inner left list main outer page panel right section site "
                   "slot top wrap wrapper".split())
TABLE_BITS = 1 << 26
# Pages in this order have their neighbours beside them.
ORDER = ["certain", "host", "path", "link", "page_id"]
# Pages that a task unpacks at once, and characters of text that it hands on at once.
BATCH_PAGES = 256
BATCH_CHARS = 1 << 22


class Lines(HTMLParser):
    """Collects ``lines`` of (text, inside an article) from one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.open: list[str] = []
        self.hidden = 0
        self.by_name = False
        self.around = 0
        self.main: list[int] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        self.open.append(tag)
        if self.hidden and self.by_name and tag in MAIN and not any(inside for _, inside in self.lines):
            # What holds the page's first article is no side matter, whatever its name.
            self.hidden, self.around = 0, self.hidden
        if not self.hidden and self.left_out(tag, attrs):
            self.hidden, self.by_name = len(self.open), tag not in NOT_TEXT and tag != "header"
        elif not self.hidden and tag in MAIN:
            self.main.append(len(self.open))

    def left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in NOT_TEXT or tag == "header" and not self.main:
            return True
        if tag in MAIN or tag in ("html", "body"):
            return False
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        return any(self.is_side_matter(name) for name in named.lower().split())

    @staticmethod
    def is_side_matter(name: str) -> bool:
        """Whether a whole class name, such as ``cookie-bar``, names nothing else: not
        ``has-sidebar`` or ``notice-period``."""
        parts = set(re.findall(r"[a-z]+", name)) - PLACES
        return bool(parts) and parts <= NOT_MAIN

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if tag not in self.open:
            return
        while self.open.pop() != tag:
            pass
        if self.hidden > len(self.open):
            self.hidden = 0
        while self.main and self.main[-1] > len(self.open):
            self.main.pop()
        if self.around and not self.main and not self.hidden:
            self.hidden, self.around = self.around if self.around <= len(self.open) else 0, 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((text, bool(self.main)))
            self.parts = []


def page_lines(html: str) -> tuple[list[str], bool]:
    """The lines of a page that may be its text, and whether they are certain: the
    content of its article elements, if it has any."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    article = [text for text, inside in parser.lines if inside]
    return (article, True) if article else ([text for text, _ in parser.lines], False)


def common_lines(left: list[str], right: list[str]) -> tuple[set[int], set[int]]:
    """Positions of a longest common subsequence in both lists. Lines that only one side
    has are skipped first."""
    both = set(left) & set(right)
    a, b = ([i for i, line in enumerate(lines) if line in both] for lines in (left, right))
    pairs = aligned([left[i] for i in a], [right[j] for j in b])
    return {a[i] for i, _ in pairs}, {b[j] for _, j in pairs}


def _rows(left: list[str], right: list[str]) -> Iterator[int]:
    """After each line of ``left``, a number whose zero bits among the lowest ``j`` count the
    longest common subsequence with the first ``j`` lines of ``right``."""
    places: dict[str, int] = {}
    for j, line in enumerate(right):
        places[line] = places.get(line, 0) | 1 << j
    row = full = (1 << len(right)) - 1
    yield row
    for line in left:
        met = row & places.get(line, 0)
        row = (row + met | row - met) & full
        yield row


def _lengths(left: list[str], right: list[str]) -> np.ndarray:
    """Length of the longest common subsequence with every start of ``right``."""
    *_, last = _rows(left, right)
    bits = np.frombuffer(last.to_bytes(len(right) // 8 + 1, "little"), np.uint8)
    return np.append(0, np.cumsum(np.unpackbits(bits, bitorder="little")[:len(right)] == 0))


def aligned(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence. Equal starts and ends are taken as they
    are; lists too long for one table are cut in two where both halves together give most."""
    first = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
    pairs = [(i, i) for i in range(first)]
    left, right = left[first:], right[first:]
    last = next((i for i, (a, b) in enumerate(zip(reversed(left), reversed(right))) if a != b), min(len(left), len(right)))
    ends = [(first + len(left) - i, first + len(right) - i) for i in range(last, 0, -1)]
    left, right = left[:len(left) - last], right[:len(right) - last]
    inner: list[tuple[int, int]] = []
    if len(left) > 1 and len(left) * len(right) > TABLE_BITS:
        half = len(left) // 2
        cut = int(np.argmax(_lengths(left[:half], right) + _lengths(left[:half - 1:-1], right[::-1])[::-1]))
        inner = aligned(left[:half], right[:cut]) + [(i + half, j + cut) for i, j in aligned(left[half:], right[cut:])]
    elif left and right:
        table, j = list(_rows(left, right)), len(right) - 1
        for i in range(len(left), 0, -1):
            while j >= 0 and table[i] >> j & 1:
                j -= 1
            if j >= 0 and table[i - 1] >> j & 1:
                inner.append((i - 1, j))
                j -= 1
        inner.reverse()
    return pairs + [(i + first, j + first) for i, j in inner] + ends


def without(lines: list[str], shared: set[int]) -> list[str]:
    """The lines that are not shared; all of them if the pages are copies."""
    return [line for i, line in enumerate(lines) if i not in shared] if len(shared) < len(lines) else lines


def nearness(one: str, other: str) -> int:
    """Length of the common start of two URLs."""
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few pages are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_PAGES):
            yield batch.slice(start, BATCH_PAGES)


def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of pages that arrive by range and in order. Each page is compared with the
    nearer of its two neighbours, so only three pages are compared at a time."""
    kind = None

    def pages() -> Iterator[dict]:
        nonlocal kind
        for batch in slices(batches):
            kind = batch.schema.field("page_id").type
            for page in batch.to_pylist():
                yield page | {"lines": page["lines"].split("\n") if page["lines"] else []}

    def text_of(before: dict | None, page: dict, after: dict | None) -> tuple[str, int]:
        near = [p for p in (before, after) if p and all(p[name] == page[name] for name in ("part", "certain", "host"))]
        if not near:
            return "\n".join(page["lines"]), 0
        partner = max(near, key=lambda p: nearness(p["url"] or "", page["url"] or ""))
        shared = common_lines(page["lines"], partner["lines"])[0]
        return "\n".join(page["lines"] if page["certain"] else without(page["lines"], shared)), len(shared)

    def packed() -> pa.RecordBatch:
        ids, urls, texts, shared = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(urls, pa.string()), pa.array(texts, pa.string()),
                                           pa.array(shared, pa.int64())], names=["page_id", "url", "text", "n_shared_lines"])

    before = page = None
    done, size = [], 0
    for after in chain(pages(), [None]):
        if page and page["own"]:
            done.append((page["page_id"], page["url"], *text_of(before, page, after)))
            size += len(done[-1][2])
        if done and (after is None or size > BATCH_CHARS):
            yield packed()
            done, size = [], 0
        before, page = page, after


def place(values: Iterable) -> tuple:
    """A key that sorts as Spark sorts the values, missing ones first."""
    return tuple((value is not None, value) for value in values)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_shared_lines`` for every page; the last is the number of its
    lines that the nearest page has too. Missing and empty pages have an empty text; pages
    without a URL are neighbours of each other; repeated rows are copies and keep their
    lines; very long pages are read whole; extra columns are left out.

    Pages are dealt out in ranges of host and path, so a host may hold any share of them;
    each range also gets the pages next to its ends, so that the ranges make no difference.
    Pages with an article are compared with each other, and so are those without. The ends
    of the ranges are found from the keys alone, so the texts move only once."""
    spark = pages.sparkSession
    kind = pages.schema["page_id"].dataType.simpleString()
    link = F.coalesce(F.col("url").cast("string"), F.lit(""))
    read = pages.select("page_id", F.col("url").cast("string").alias("url"), link.alias("link"),
                        F.lower(F.regexp_extract(link, r"://([^/?#]*)", 1)).alias("host"),
                        F.regexp_extract(link, r"://[^/?#]*([^?#]*)", 1).alias("path"),
                        F.col("html").cast("string").alias("html"))

    def parsed(batch: pa.RecordBatch) -> Iterator[tuple[str, bool]]:
        for html in column_bytes(batch, "html"):
            lines, certain = page_lines(html.decode("utf-8", "replace"))
            yield "\n".join(lines), certain or not lines

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([certain for _, certain in parsed(batch)], pa.bool_()),
                                              *(batch.column(name) for name in ORDER[1:])], names=ORDER)

    found = materialize(map_batches(read, keys, f"certain boolean, host string, path string, link string, page_id {kind}"),
                        "page-keys")
    key = F.struct(*ORDER)
    ranges = (found.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *ORDER)
              .groupBy(F.spark_partition_id().alias("part")).agg(F.min(key).alias("first"), F.max(key).alias("last"))
              .orderBy("part").collect())
    firsts, lasts = [place(r["first"]) for r in ranges], [place(r["last"]) for r in ranges]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, certain = zip(*parsed(batch))
            rows, parts, own = [], [], []
            for row, at in enumerate(zip(certain, *(batch.column(name).to_pylist() for name in ORDER[1:]))):
                at = place(at)
                part = bisect_left(lasts, at)
                beside = [part - 1] * (at == firsts[part] and part > 0) + [part + 1] * (at == lasts[part] and part + 1 < len(lasts))
                rows += [row] * (1 + len(beside))
                parts += [part, *beside]
                own += [True] + [False] * len(beside)
            page = pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("page_id", "url", "link", "host", "path")),
                                               pa.array(texts, pa.string()), pa.array(certain, pa.bool_())],
                                              names=["page_id", "url", "link", "host", "path", "lines", "certain"])
            page = page.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*page.columns, pa.array(parts, pa.int32()), pa.array(own, pa.bool_())],
                                             names=[*page.schema.names, "part", "own"])

    dealt = map_batches(read, deal, f"page_id {kind}, url string, link string, host string, path string, lines string, "
                                    "certain boolean, part int, own boolean")
    ordered = dealt.repartitionById(max(len(ranges), 1), "part").sortWithinPartitions("part", *ORDER).drop("path", "link")
    return map_batches(ordered, difference, f"page_id {kind}, url string, text string, n_shared_lines bigint")
