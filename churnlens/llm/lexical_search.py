"""Ranked search for texts by their terms, without random access.

For every term there is a list of the documents that hold it, sorted by what the term
adds to their score. A query reads its terms' lists from the top, in step. What a
document has collected so far is its lower bound; adding the next unread value of every
list in which it has not been met gives its upper bound. Documents whose upper bound
falls below the last place's lower bound are out. Reading goes on until no unmet
document can enter and every remaining one is fully known, so that places, ties and
scores are exact.

Every task builds the lists of its own documents, block by block, and keeps its best
documents of each query; the last place of earlier blocks shortens later reads. The
tasks' results are then ranked together. Queries are searched in blocks of bounded size."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.texts import column_bytes, map_batches
from churnlens.session import materialize

QUERY_TERMS = 1 << 20
FIRST_READ = 64
SLICES = 64

_LETTERS = bytes(range(0x41, 0x5B))
_OTHERS = bytes(c for c in range(0x80) if not bytes([c]).isalnum())
_TERMS = bytes.maketrans(_LETTERS + _OTHERS, _LETTERS.lower() + b" " * len(_OTHERS))


def terms(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(_TERMS).split()


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, places: int,
                   bar: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and exact scores of all documents that can take one of the first
    ``places`` places, ties for the last one included.

    Each list holds document numbers below ``size`` and their values, largest first. A
    document must reach ``bar``, and more than 0."""
    lower = np.zeros(size, dtype=np.int64)
    met = np.zeros((size, len(lists)), dtype=bool)
    alive = None
    place, width = 0, FIRST_READ
    while True:
        for i, (documents, values) in enumerate(lists):
            new = documents[place:place + width]
            lower[new] += values[place:place + width]
            met[new, i] = True
        place += width
        width *= 2
        following = np.array([values[place] if place < len(values) else 0 for _, values in lists], dtype=np.int64)
        if alive is None:
            known = lower[lower > 0]
            last = max(bar, 1, int(np.partition(known, -places)[-places]) if len(known) >= places else 0)
            if following.sum() >= last:
                continue
            alive = np.flatnonzero(lower)
        else:
            known = lower[alive]
            last = max(bar, 1, int(np.partition(known, -places)[-places]) if len(known) >= places else 0)
        missing = ~met[alive] @ following
        alive = alive[lower[alive] + missing >= last]
        if not (~met[alive] @ following).any():
            return alive, lower[alive]


def _blocks_of_queries(queries: DataFrame, key: str) -> Iterator[dict]:
    """Term sets by query, as dictionaries of some ``QUERY_TERMS`` terms each."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text))) for text in column_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))],
                                             names=[key, "terms"])

    kind = queries.schema[key].dataType.simpleString()
    split = map_batches(queries.select(key, F.col("text").cast("string").alias("text")), task,
                        f"{key} {kind}, terms array<string>")
    rows = materialize(split.select(key, F.explode("terms").alias("term")).distinct(), "query-terms")
    blocks = -(-rows.count() // QUERY_TERMS)
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toArrow()
        queries_of_block = defaultdict(list)
        for name, term in zip(found[key].to_pylist(), found["term"].to_pylist()):
            queries_of_block[name].append(term.encode())
        yield queries_of_block


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, number of terms, and numbers and counts of the wanted terms of every row."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in column_bytes(batch, "text"):
                words = terms(text)
                held = [(numbers[word], n) for word, n in Counter(words).items() if word in numbers]
                sizes.append(len(words))
                found.append([number for number, _ in held])
                counts.append([n for _, n in held])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "size", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), task,
                                   f"doc_id {kind}, size bigint, terms array<int>, counts array<bigint>"), "postings")


def _search_block(docs: DataFrame, wanted: dict, key: str, kind: str, places: int) -> DataFrame:
    numbers = {term: i for i, term in enumerate(sorted({term for found in wanted.values() for term in found}))}
    postings = _postings(docs, numbers)
    total = postings.agg(F.count_if(F.col("size") > 0).alias("texts"), F.sum("size").alias("terms")).head()
    weight = np.zeros(len(numbers), dtype=np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[row["term"]] = math.floor(1000 * math.log((2 * total["texts"] + 2) / (2 * row["count"] + 1)))
    names = list(wanted)
    sought = [np.array([numbers[term] for term in wanted[name]], dtype=np.int64) for name in names]
    texts, length = total["texts"], total["terms"] or 1
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = postings.select("doc_id").limit(0).toArrow().schema.field(0).type

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in names]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            order = np.empty(len(ids), dtype=np.int64)
            order[sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i]))] = np.arange(len(ids))
            held = batch.column(2)
            owner = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
            term = held.flatten().to_numpy().astype(np.int64)
            count = batch.column(3).flatten().to_numpy()
            spread = 50 + 50 * batch.column(1).to_numpy() * texts // length
            value = weight[term] * (1_000_000_000 * count // (1000 * count + 20 * spread[owner]))
            ranked = np.lexsort((-value, term))
            owner, value = owner[ranked], value[ranked]
            ends = np.searchsorted(term[ranked], np.arange(len(numbers) + 1))
            for i, own in enumerate(sought):
                lists = [(owner[a:b], value[a:b]) for a, b in zip(ends[own], ends[own + 1]) if b > a and value[a] > 0]
                if not lists:
                    continue
                bar = -best[i][-1][0] if len(best[i]) == places else 0
                found, scores = best_documents(lists, len(ids), places, bar)
                first = np.lexsort((order[found], -scores))[:places]
                best[i] = sorted(best[i] + [(-int(scores[k]), ids[found[k]] is not None, ids[found[k]])
                                            for k in first])[:places]
        rows = [(i, identity, -score) for i, own in enumerate(best) for score, _, identity in own]
        query, identity, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(identity, id_type), pa.array(score, pa.int64())],
            names=["query", "doc_id", "score"])

    found = map_batches(postings, task, f"query int, doc_id {id_kind}, score bigint")
    named = docs.sparkSession.createDataFrame([(i, name) for i, name in enumerate(names)], f"query int, {key} {kind}")
    return found.join(F.broadcast(named), "query").drop("query")


def search(docs: DataFrame, queries: DataFrame, key: str = "item_id", places: int = 50) -> DataFrame:
    """``<key>, rank, doc_id, score``: for every query text of ``queries`` (columns
    ``key`` and ``text``) the ``places`` documents with the highest score above 0, equal
    scores by ascending ``doc_id``.

    Rare terms weigh more, repeated terms add less each time, and long documents need
    more of them. Terms in all rows of one key make one query. Missing and empty texts
    have no terms: such documents are never found and such queries find nothing. Every
    row of ``docs`` is a document of its own, also if it is repeated; those without
    ``doc_id`` come first among equals. Very long texts are read whole. Extra columns are
    left out."""
    kind = queries.schema[key].dataType.simpleString()
    id_kind = docs.schema["doc_id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"{key} {kind}, rank int, doc_id {id_kind}, score bigint")
    for wanted in _blocks_of_queries(queries, key):
        found = materialize(_search_block(docs, wanted, key, kind, places), "found-documents")
        order = [F.desc("score"), F.asc("doc_id")]
        part = F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))
        sliced = found.withColumn("part", part).withColumn(
            "rank", F.row_number().over(Window.partitionBy(key, "part").orderBy(*order))).where(F.col("rank") <= places)
        ranked = sliced.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
        out = out.unionByName(ranked.where(F.col("rank") <= places).select(key, "rank", "doc_id", "score"))
    return out
