"""Benchmark passages in training documents, found by spaced seeds.

A seed mask marks some positions of a short window of words. Two passages share a seed
where the marked words are equal, whatever stands between, so a copy with words
replaced still shares some. Two masks suffice: of 6 to 9 words with one replaced, and of
10 to 13 with two, at least one window under one of them is unchanged. The seeds of all
windows of the benchmark items are joined with those of all windows of the documents. Every hit fixes how the item lies over the document;
there both are compared word by word, and the document is contaminated if enough words
in a row of ``passage`` agree.

All of it is DataFrame expressions; words are compared by their 64-bit hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import materialize

MASKS = ((0, 1, 2, 3), (0, 1, 4, 5))
SHORTEST_ITEM = 6
BROADCAST_ROWS = 1 << 20


def words_of(text: Column) -> Column:
    """Hashes of the lower-cased words of a text; none for a missing text."""
    spaced = F.lower(text.cast("string"))
    for space in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def masked(mask: int, at: Column) -> Column:
    """Hash of the marked words of the window that begins at ``at``; missing if it runs
    past the end."""
    return F.when(at + MASKS[mask][-1] < F.size("words"),
                  F.xxhash64(*(F.get("words", at + step) for step in MASKS[mask]), F.lit(mask)))


def seeds_of(texts: DataFrame, key: str) -> DataFrame:
    """``key, place, seed`` for every window of ``words`` under both masks."""
    last = F.size("words") - len(MASKS[0])
    both = F.transform(F.sequence(F.lit(0), last), lambda at: F.array(masked(0, at), masked(1, at)))
    return (texts.select(key, F.posexplode(F.flatten(F.when(last >= 0, both))).alias("at", "seed"))
            .where("seed is not null").select(key, F.floor(F.col("at") / 2).cast("int").alias("place"), "seed"))


def item_seeds(items: DataFrame) -> DataFrame:
    """``item_id, item_place, seed`` of all items that are long enough."""
    return seeds_of(items.where(F.size("words") >= SHORTEST_ITEM), "item_id").withColumnRenamed("place", "item_place").distinct()


def small(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if a count shows that they are few; otherwise
    Spark shuffles them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, passage: int = 13, share: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start, matched, compared`` for each document and benchmark
    item that share a passage: ``passage`` words of which at least ``share`` agree, or
    the whole item if it is shorter. ``start`` is the word of the document at which the
    item would begin; of several places the best is given.

    Clean documents have no row. Missing and empty texts share nothing, and neither do
    items of fewer than ``SHORTEST_ITEM`` words, which occur by chance. Rows without a
    ``doc_id`` or ``item_id`` are left out; repeated rows count once. Extra columns are
    left out."""
    items = materialize(benchmark.where("item_id is not null")
                        .select("item_id", words_of(F.col("text")).alias("words")).distinct(), "benchmark")
    known = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    wanted = small(materialize(item_seeds(items), "benchmark-seeds"))
    hits = materialize(seeds_of(known.select("doc_id", words_of(F.col("text")).alias("words")), "doc_id").join(wanted, "seed")
                       .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("start")).distinct(), "hits")

    by_document = hits.groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "start")).alias("hits"))
    met = (known.join(small(by_document), "doc_id").select("doc_id", "hits", words_of(F.col("text")).alias("words"))
           .withColumn("hit", F.explode("hits")).select("doc_id", "hit.item_id", "hit.start", "words"))
    return compare(met, items, passage, share)


def compare(met: DataFrame, items: DataFrame, passage: int, share: float) -> DataFrame:
    """The placed items that agree with the document, the best place of each."""
    agree = F.transform("item_words", lambda word, at: F.when(
        (F.col("start") + at >= 0) & word.eqNullSafe(F.get("words", F.col("start") + at)), 1).otherwise(0))
    width = F.least(F.size("agree"), F.lit(passage))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("agree") - width + 1), lambda at: F.aggregate(
        F.slice("agree", at, width), F.lit(0), lambda total, one: total + one)))
    found = (met.join(items.withColumnRenamed("words", "item_words"), "item_id")
             .select("doc_id", "item_id", "start", agree.alias("agree"))
             .select("doc_id", "item_id", "start", best.alias("matched"), width.alias("compared"))
             .where(F.col("matched") >= F.col("compared") * share))
    return found.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("matched", (-F.col("start")).alias("start"), "compared")).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.matched", "best.compared")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, passage: int = 13, share: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that share no passage with the
    benchmark. Rows without a ``doc_id`` are kept."""
    leaked = materialize(find_leaks(docs, benchmark, passage, share).select("doc_id").distinct(), "leaks")
    return docs.join(small(leaked), "doc_id", "left_anti").select(docs.columns)
