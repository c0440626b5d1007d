"""URL filter with host rules and a weighted vocabulary.

Rules for hosts and paths decide first. Any other URL is searched for the terms of
a vocabulary in one pass (Aho-Corasick): one strict term rejects it, and so do
several distinct soft terms. A term counts only between boundaries, so that
``sussex`` is no hit for ``sex``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import column_bytes, map_batches

STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "casino", "viagra", "cialis",
                "warez", "keygen", "malware", "phishing", "spam")
SOFT_TERMS = ("adult", "sex", "nude", "dating", "bet", "bets", "betting", "poker", "slots", "jackpot", "win",
              "pills", "pharmacy", "cheap", "free", "loan", "loans", "crack", "torrent", "ads", "track",
              "tracker", "click", "farm", "seo", "x")


def search_terms(urls: list[bytes], strict: Sequence[str], soft: Sequence[str]) -> list[tuple[int, int]]:
    """Distinct strict and soft terms in each URL, with percent signs decoded and
    letters lower-cased. A boundary is the start, the end or any character but a
    letter or a digit."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for weight, terms in ((1, soft), (0, strict)):
        for term in terms:
            automaton.add_word(term.lower(), (weight, term.lower()))
    if not len(automaton):
        return [(0, 0)] * len(urls)
    automaton.make_automaton()
    counts = []
    for url in urls:
        text = unquote(url.decode("utf-8", "replace")).lower()
        hits = set()
        for end, (weight, term) in automaton.iter(text):
            start = end - len(term) + 1
            if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
                hits.add((weight, term))
        counts.append((sum(w == 0 for w, _ in hits), sum(w == 1 for w, _ in hits)))
    return counts


def filter_urls(pages: DataFrame, rules: Mapping[str, str], strict: Sequence[str] = STRICT_TERMS,
                soft: Sequence[str] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """``page_id, url, host, path, rule, n_strict, n_soft, verdict`` for every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's; the longest wins. The
    host is what follows the first ``://``, its A-Z lower-cased. A missing URL, or
    one without ``://``, has an empty host and path, fits no rule and is judged by
    its terms alone; without terms it is allowed. Repeated rows are judged alike."""
    text = F.coalesce(F.col("url").cast("string"), F.lit(""))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    cut = F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    parts = pages.select("page_id", "url", F.translate(cut, letters, letters.lower()).alias("host"),
                         F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2).alias("path"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = search_terms(column_bytes(batch, "url"), strict, soft)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c[0] for c in counts], pa.int32()), pa.array([c[1] for c in counts], pa.int32())],
                names=[*batch.schema.names, "n_strict", "n_soft"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema) + ", n_strict int, n_soft int"
    found = map_batches(parts, task, schema)

    def fits(rule: str):
        host, slash, path = rule.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)

    ordered = sorted(rules, key=lambda rule: (len(rule), rule))
    rule = reduce(lambda rest, r: F.when(fits(r), F.lit(r)).otherwise(rest), ordered, F.lit(None).cast("string"))
    by_rule = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(rest), ordered,
                     F.lit(None).cast("string"))
    by_terms = F.when((F.col("n_strict") >= 1) | (F.col("n_soft") >= soft_limit), "block").otherwise("allow")
    return (found.withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, by_terms))
            .select("page_id", "url", "host", "path", "rule", "n_strict", "n_soft", "verdict"))
