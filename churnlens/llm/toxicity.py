"""Toxicity classifier on subword bags.

Every document is the average of the vectors of its character n-grams, word
boundaries included, followed by a linear softmax; vectors and softmax are
learned together. An unseen misspelling or inflection shares most n-grams with
known words and so most of their vectors.

N-grams are taken over UTF-8 bytes, hashed into a fixed number of vectors. In
scoring, the softmax is folded into the vectors: each n-gram then has one number
and a document's score is their average, computed over whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import keep_rows, labelled_sample, map_batches, with_scores

SIZES = (3, 4, 5, 6)
BITS = 18
DIM = 4
BLOCK = 1 << 17
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[_SPACES] = 32


def ngram_buckets(raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket at every byte position and whether an
    n-gram starts there: one that has no white space but at its two ends."""
    text = _FOLD[raw]
    spaces = np.concatenate([[0], np.cumsum(text == 32, dtype=np.int32)])
    rolling = np.zeros(len(text), dtype=np.uint32)
    for n in range(1, SIZES[-1] + 1):
        if len(text) < n:
            return
        rolling = rolling[:len(text) - n + 1] * np.uint32(0x01000193) + text[n - 1:]
        if n in SIZES:
            inner = spaces[n - 1:len(text)] - spaces[1:len(text) - n + 2]
            mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * n)
            yield mixed >> np.uint32(32 - BITS), inner == 0


def bag_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares of all its n-grams."""
    raw = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    found = [buckets[starts] for buckets, starts in ngram_buckets(raw)]
    ids, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint32), return_counts=True)
    return ids, (counts / max(1, counts.sum())).astype(np.float32)


@dataclass(frozen=True)
class SubwordClassifier:
    """Folded model: ``weights`` per n-gram bucket and the bias of the log-odds."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the toxic class for each text. A text without words
        gets the score of the bias alone."""
        out = np.empty(len(texts))
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop]) < BLOCK):
                size += len(texts[stop]) + 1
                stop += 1
            out[start:stop] = self._block(texts[start:stop])
            start = stop
        return out

    def _block(self, texts: list[bytes]) -> np.ndarray:
        raw = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        total, units = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, starts in ngram_buckets(raw):
            sums = np.concatenate([[0.0], np.cumsum(np.where(starts, self.weights[buckets], 0), dtype=np.float64)])
            counts = np.concatenate([[0], np.cumsum(starts)])
            ends = np.minimum(begins, len(buckets))
            total += np.diff(sums[ends])
            units += np.diff(counts[ends])
        return 1 / (1 + np.exp(-(self.bias + total / np.maximum(units, 1))))


def fit(texts: list[bytes], labels: np.ndarray, toxic_share: float | None = None, epochs: int = 8,
        rate: float = 0.5, min_documents: int = 4, batch: int = 256, seed: int = 11) -> SubwordClassifier:
    """Learn vectors and softmax together by gradient steps over batches of texts.

    The first coordinate of a vector starts at the log-ratio of its n-gram's
    frequency in toxic and other texts, the rest at random. N-grams of fewer than
    ``min_documents`` texts keep a zero vector. ``toxic_share`` is the share of
    toxic documents where the model will be used, if the sample has another.
    Without texts, or with one class only, every text scores that share."""
    positive = int(labels.sum())
    share = (positive + 1) / (len(labels) + 2)
    toxic_share = toxic_share if toxic_share else share
    weights = np.zeros(1 << BITS, dtype=np.float32)
    prior = float(np.log(toxic_share / (1 - toxic_share)))
    if positive in (0, len(labels)):
        return SubwordClassifier(weights, prior)
    bags = [bag_of(t) for t in texts]
    seen, toxic = np.zeros(1 << BITS, dtype=np.int32), np.zeros(1 << BITS, dtype=np.int32)
    for (ids, _), label in zip(bags, labels):
        seen[ids] += 1
        toxic[ids] += label
    used = np.flatnonzero((seen >= min_documents) & (seen <= max(min_documents, len(bags) // 2)))
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[used] = np.arange(len(used))
    for i, (ids, part) in enumerate(bags):
        kept = place[ids] >= 0
        bags[i] = place[ids[kept]], part[kept]
    rows = np.repeat(np.arange(len(bags), dtype=np.int32), [len(ids) for ids, _ in bags])
    ids, part = np.concatenate([b[0] for b in bags]), np.concatenate([b[1] for b in bags])
    begins = np.searchsorted(rows, np.arange(len(bags) + 1))

    rng = np.random.default_rng(seed)
    ratio = np.log((toxic[used] + 1) / (positive + 2)) - np.log(
        (seen[used] - toxic[used] + 1) / (len(labels) - positive + 2))
    vectors = rng.normal(0, 0.1, (DIM, len(used))).astype(np.float32)
    vectors[0] = ratio * np.abs(ratio)
    softmax = rng.normal(0, 1, (DIM, 2)).astype(np.float32)
    softmax[0] = [-10, 10]
    bias = np.array([0, np.log(share / (1 - share))])
    slopes = [np.full(x.shape, 1e-10) for x in (vectors, softmax, bias)]
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        order = rng.permutation(len(bags))
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            at = np.concatenate([np.arange(begins[i], begins[i + 1]) for i in chosen])
            row = np.repeat(np.arange(len(chosen)), begins[chosen + 1] - begins[chosen])
            gram, weight = ids[at], part[at]
            mean = np.stack([np.bincount(row, weight * v[gram], len(chosen)) for v in vectors], axis=1)
            logits = mean @ softmax + bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(chosen)), labels[chosen]] -= 1
            wrong /= len(chosen)
            back = wrong @ softmax.T
            down = np.stack([np.bincount(gram, weight * back[row, k], len(used)) for k in range(DIM)])
            for value, slope, change, speed in ((vectors, slopes[0], down, 1.0), (softmax, slopes[1], mean.T @ wrong, 1.0),
                                                (bias, slopes[2], wrong.sum(axis=0), 0.2)):
                slope += change * change
                value -= pace * speed * change / np.sqrt(slope)
    weights[used] = (softmax[:, 1] - softmax[:, 0]) @ vectors
    return SubwordClassifier(weights, float(bias[1] - bias[0] + prior - np.log(share / (1 - share))))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 1600) -> SubwordClassifier:
    """Fit on at most ``rows`` labelled documents of each class."""
    return fit(*labelled_sample(docs, labels, label, rows))


def score(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; missing and empty texts are
    scored by the bias, repeated rows are scored alike, extra columns are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    task = with_scores(lambda texts: shared.value.scores(texts))
    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), task,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(docs, keep_rows(lambda texts: shared.value.scores(texts) < threshold), docs.schema)
