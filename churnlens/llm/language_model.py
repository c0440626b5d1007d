"""Log-probabilities of whole documents under a recurrent language model.

Words are counted over the whole training corpus. The most frequent ones are outputs of
a gated recurrent network (``recurrent_net``); any other word is predicted as its shape,
a class named by its last letters, and then by its share of that class's counts. So the
model gives every text a probability, and its vocabulary is that of the corpus.

The network starts from a fit on a bounded number of documents. Every task then trains
its own copy on windows from all documents of its partition, and the copies' weighted
mean is the model.

Counts of the ``HEAD`` most frequent words go to all tasks; the rest of the vocabulary
grows with the corpus and is joined."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import recurrent_net as net
from churnlens.llm.texts import column_bytes, map_batches
from churnlens.session import materialize

END = b""
HEAD = 1 << 18
FLUSH = 1 << 19
SMOOTHING = 0.1


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-cased words and one end mark."""
    return [*text.lower().split(), END]


def shape_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % net.SHAPES


def count_words(docs: DataFrame) -> DataFrame:
    """``word, shape, n`` over all texts, end marks included. Tasks send partial counts
    and never hold more than ``FLUSH`` words."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(map(shape_of, counts), pa.int32()),
                 pa.array(counts.values(), pa.int64())], names=["word", "shape", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in column_bytes(batch, "text"):
                counts.update(tokens_of(text))
                if len(counts) > FLUSH:
                    yield packed(counts)
                    counts = Counter()
        yield packed(counts)

    return (map_batches(docs.select(F.col("text").cast("string").alias("text")), task, "word binary, shape int, n bigint")
            .groupBy("word", "shape").agg(F.sum("n").alias("n")))


@dataclass
class Vocabulary:
    """The most frequent words, the end mark first, with what tasks need to know."""

    places: dict[bytes, int]
    numbers: np.ndarray
    counts: np.ndarray
    shape_logs: np.ndarray
    tokens: int
    words: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        head = (counts.orderBy((F.length("word") == 0).desc(), F.col("n").desc(), "word").limit(HEAD).toArrow())
        words, n = head["word"].to_pylist(), head["n"].to_numpy()
        numbers = np.array([i if i < net.WORDS else net.WORDS + shape_of(w) for i, w in enumerate(words)], dtype=np.int64)
        total, distinct = np.zeros(net.SHAPES), np.zeros(net.SHAPES)
        for row in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
            total[row["shape"]], distinct[row["shape"]] = row["n"], row["words"]
        tokens, size = int(total.sum()), int(distinct.sum())
        for word, count in zip(words[:net.WORDS], n):
            total[shape_of(word)] -= count
            distinct[shape_of(word)] -= 1
        return cls({w: i for i, w in enumerate(words)}, numbers, n, np.log10(total + SMOOTHING * (distinct + 1)), tokens, size)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place in the head, or -1, and network number of each word."""
        places = np.fromiter((self.places.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        numbers = self.numbers[places] if len(self.numbers) else np.zeros(len(words), np.int64)
        away = np.flatnonzero(places < 0)
        numbers[away] = [net.WORDS + shape_of(words[i]) for i in away]
        return places, numbers


def windows_of(numbers: np.ndarray) -> np.ndarray:
    """All windows of a text. The last words of a text form a window too, and a text
    shorter than a window is filled up with ``net.NOTHING``, so every word is learned."""
    numbers = numbers.astype(np.int16)
    if len(numbers) < net.WINDOW:
        return np.append(numbers, np.full(net.WINDOW - len(numbers), net.NOTHING, np.int16))[None]
    starts = np.append(np.arange(0, len(numbers) - net.WINDOW, net.WINDOW), len(numbers) - net.WINDOW)
    return numbers[starts[:, None] + np.arange(net.WINDOW)]


def first_fit(docs: DataFrame, vocabulary: Vocabulary, documents: int, steps: int = 600, lanes: int = 128) -> net.Parts:
    """Weights after ``steps`` steps on at most ``documents`` texts chosen by hash."""
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").toArrow()
    texts = [(text or "").encode() for _, text in sorted(
        zip(found["doc_id"].to_pylist(), found["text"].to_pylist()), key=lambda row: (row[0], row[1] or ""))]
    parts, memory, rng = net.fresh(), {}, np.random.default_rng(1)
    windows = np.concatenate([np.zeros((0, net.WINDOW), np.int16),
                              *(windows_of(vocabulary.look_up(tokens_of(t))[1]) for t in texts)])
    for step in range(steps if len(windows) else 0):
        net.learn(parts, windows[rng.integers(0, len(windows), lanes)], memory, 0.01 * (1 - 0.8 * step / steps))
    return parts


def train(docs: DataFrame, vocabulary: Vocabulary, documents: int = 2000, lanes: int = 128) -> net.Parts:
    """The mean of the copies that all tasks train from the first fit, each on all
    windows of its texts, weighted by windows."""
    start = first_fit(docs, vocabulary, documents)
    context = docs.sparkSession.sparkContext
    shared, words = context.broadcast(start), context.broadcast(vocabulary)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, memory, learned = {k: v.copy() for k, v in shared.value.items()}, {}, 0
        waiting = np.zeros((0, net.WINDOW), np.int16)
        for batch in batches:
            texts = column_bytes(batch, "text")
            found = [windows_of(words.value.look_up(tokens_of(t))[1]) for t in texts]
            waiting = np.random.default_rng(len(texts)).permutation(np.concatenate([waiting, *found]))
            while len(waiting) >= lanes:
                net.learn(parts, waiting[:lanes], memory, 0.001)
                waiting, learned = waiting[lanes:], learned + lanes
        if len(waiting):
            net.learn(parts, waiting, memory, 0.001 * len(waiting) / lanes)
            learned += len(waiting)
        if learned:
            flat = np.concatenate([parts[k].ravel() for k in sorted(parts)]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([float(learned)]), pa.array([flat], pa.list_(pa.float64()))],
                                             names=["weight", "parts"])

    copies = map_batches(docs.select(F.col("text").cast("string").alias("text")), task, "weight double, parts array<double>")
    mean = (copies.select("weight", F.posexplode("parts").alias("at", "value")).groupBy("at")
            .agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")).toArrow())
    if not mean.num_rows:
        return start
    flat = np.empty(mean.num_rows)
    flat[mean["at"].to_numpy()] = mean["value"].to_numpy()
    parts, at = {}, 0
    for k in sorted(start):
        parts[k] = flat[at:at + start[k].size].reshape(start[k].shape).astype(np.float32)
        at += start[k].size
    return parts


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, parts: net.Parts) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    ``base_score`` sums the log10 shares of the tokens in the training counts, smoothed
    by 0.1; ``score`` is the model's log10 probability. Missing and empty texts consist
    of their end mark. Repeated rows are scored alike; extra columns are left out."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vocabulary, parts))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = shared.value
        logs = np.log10(known.counts + SMOOTHING)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            numbers, columns = [], []
            for text in column_bytes(batch, "text"):
                words = tokens_of(text)
                places, own = known.look_up(words)
                head, rare = places >= 0, own >= net.WORDS
                columns.append((row, len(words), int(head.sum()), float(logs[places[head]].sum()),
                                float(logs[places[head & rare]].sum() - known.shape_logs[own[rare] - net.WORDS].sum()),
                                [words[i] for i in np.flatnonzero(~head)]))
                numbers.append(own.astype(np.int16))
                row += 1
            if not numbers:
                continue
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())]
            model = net.log_likelihoods(weights, numbers) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*columns), kinds)), pa.array(model)],
                names=["doc_id", "row", "n_tokens", "n_head", "base", "rare", "tail", "model"])

    scored = materialize(map_batches(
        docs.select("doc_id", F.col("text").cast("string").alias("text")), task,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row bigint, n_tokens bigint, n_head bigint, base double, "
        "rare double, tail array<binary>, model double"), "language-model")
    tail = (scored.select("row", F.explode("tail").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_tail"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("tail_log")))
    total = float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1)))
    more = F.coalesce("tail_log", F.lit(0.0))
    return scored.drop("tail").join(tail, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_head") + F.coalesce("n_tail", F.lit(0))).alias("n_known"),
        (F.col("base") + more - F.col("n_tokens") * total).alias("base_score"),
        (F.col("model") + F.col("rare") + more).alias("score"))


def fit_and_score(docs: DataFrame, training: DataFrame) -> tuple[DataFrame, int]:
    """Scores of ``docs`` under a model of ``training``, and the number of its tokens."""
    counts = materialize(count_words(training), "word-counts")
    vocabulary = Vocabulary.of(counts)
    return score(docs, counts, vocabulary, train(training, vocabulary)), vocabulary.tokens
