"""Document quality by a convolutional network over bytes.

A text is cut into overlapping chunks that cover all of it. In each chunk learned
filters slide over the bytes, every filter keeps its strongest response, and a
hidden layer turns these responses into the chunk's evidence. The mean evidence of
all chunks gives the document's one probability.

Each byte enters as a learned vector, plus one channel that says how much of its
surroundings repeats what stands shortly before it, which no short filter could
see. Training and scoring are NumPy matrix products over many chunks at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import labelled_sample, map_batches, with_scores

CHUNK = 512
OVERLAP = 64
STEP = 4
WIDTH = 2
BYTE_DIM = 6
FILTERS = 24
HIDDEN = 12
LAGS = range(2, 25)
GROUP = 128


def chunks_of(text: bytes) -> np.ndarray:
    """Overlapping chunks of a text as rows of bytes, the last one padded with
    zeros; an empty text gives one chunk of zeros."""
    hop = CHUNK - OVERLAP
    count = max(1, -(-(len(text) - OVERLAP) // hop))
    padded = np.zeros((count - 1) * hop + CHUNK, dtype=np.uint8)
    padded[:len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::hop]


def repeats_of(chunks: np.ndarray) -> np.ndarray:
    """For every fourth byte, the share of its surroundings whose four bytes also
    stand at most ``max(LAGS)`` bytes earlier."""
    wide = chunks.astype(np.uint32)
    words = wide[:, :-3] | wide[:, 1:-2] << 8 | wide[:, 2:-1] << 16 | wide[:, 3:] << 24
    heads = words[:, ::STEP]
    found = np.zeros(heads.shape, dtype=bool)
    for lag in LAGS:
        first = -(-lag // STEP)
        found[:, first:] |= heads[:, first:] == words[:, first * STEP - lag::STEP][:, :heads.shape[1] - first]
    sums = np.cumsum(np.pad(found & (heads != 0), ((0, 0), (4, 4))), axis=1, dtype=np.float32)
    return (sums[:, 8:] - sums[:, :-8]) / 8


@dataclass
class ByteNetwork:
    """Weights: byte vectors, filters, hidden layer, output."""

    parts: dict[str, np.ndarray]
    shift: float = 0.0

    @classmethod
    def fresh(cls, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        taps = WIDTH * (STEP * BYTE_DIM + 1)
        shapes = {"bytes": (256, BYTE_DIM), "filters": (taps, FILTERS), "hidden": (FILTERS, HIDDEN), "out": (HIDDEN, 1)}
        scales = {"bytes": 1.0, "filters": (2 / taps) ** 0.5, "hidden": (2 / FILTERS) ** 0.5, "out": HIDDEN ** -0.5}
        parts = {k: rng.normal(0, scales[k], shape).astype(np.float32) for k, shape in shapes.items()}
        parts |= {k + "_bias": np.zeros(shapes[k][1], dtype=np.float32) for k in ("filters", "hidden", "out")}
        return cls(parts)

    def forward(self, chunks: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Evidence of each chunk, and what the backward pass needs."""
        p, n = self.parts, len(chunks)
        steps = np.empty((n, CHUNK // STEP, STEP * BYTE_DIM + 1), dtype=np.float32)
        steps[:, :, :-1] = p["bytes"][chunks].reshape(n, CHUNK // STEP, -1)
        steps[:, :, -1] = 4 * repeats
        size = steps.shape[2]
        flat = steps.reshape(-1, size)
        answers = (flat @ p["filters"][:size]).reshape(n, -1, FILTERS)[:, :-1]
        answers += (flat @ p["filters"][size:]).reshape(n, -1, FILTERS)[:, 1:]
        pooled = answers.max(axis=1) + p["filters_bias"]
        strong = np.maximum(pooled, 0)
        hidden = np.maximum(strong @ p["hidden"] + p["hidden_bias"], 0)
        return (hidden @ p["out"] + p["out_bias"])[:, 0], {
            "steps": steps, "answers": answers, "strong": strong, "hidden": hidden}

    def gradients(self, chunks: np.ndarray, kept: dict[str, np.ndarray], wrong: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the loss given its slope by each chunk's evidence. Only the
        step where a filter answers strongest passes its slope on."""
        p, n = self.parts, len(chunks)
        size = kept["steps"].shape[2]
        back_hidden = wrong[:, None] @ p["out"].T * (kept["hidden"] > 0)
        back = back_hidden @ p["hidden"].T * (kept["strong"] > 0)
        best = kept["answers"].argmax(axis=1)
        rows = np.arange(n)[:, None]
        seen = np.concatenate([kept["steps"][rows, best], kept["steps"][rows, best + 1]], axis=2)
        to_input = back[:, :, None] * p["filters"].T[None]
        by_byte = np.zeros((256, BYTE_DIM), dtype=np.float32)
        for tap in range(WIDTH):
            part = to_input[:, :, tap * size:(tap + 1) * size - 1].reshape(n, FILTERS, STEP, BYTE_DIM)
            at = chunks[rows[:, :, None], (best + tap)[:, :, None] * STEP + np.arange(STEP)]
            for k in range(BYTE_DIM):
                by_byte[:, k] += np.bincount(at.ravel(), part[..., k].ravel(), 256)
        return {"bytes": by_byte, "filters": np.einsum("nf,nft->tf", back, seen), "filters_bias": back.sum(axis=0),
                "hidden": kept["strong"].T @ back_hidden, "hidden_bias": back_hidden.sum(axis=0),
                "out": kept["hidden"].T @ wrong[:, None], "out_bias": wrong.sum(keepdims=True)}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text, from all of its chunks."""
        evidence, sizes, group = [], np.empty(len(texts), dtype=np.int64), []
        for i, text in enumerate(texts):
            chunks = chunks_of(text)
            sizes[i] = len(chunks)
            for first in range(0, len(chunks), GROUP):
                group.append(chunks[first:first + GROUP])
                if sum(map(len, group)) >= GROUP or i == len(texts) - 1:
                    evidence.append(self._evidence(np.concatenate(group)))
                    group = []
        if group:
            evidence.append(self._evidence(np.concatenate(group)))
        if not len(texts):
            return np.zeros(0)
        ends = np.cumsum(sizes)
        means = np.add.reduceat(np.concatenate(evidence).astype(np.float64), ends - sizes) / sizes
        return 1 / (1 + np.exp(-np.clip(means + self.shift, -60, 60)))

    def _evidence(self, chunks: np.ndarray) -> np.ndarray:
        return self.forward(chunks, repeats_of(chunks))[0]


def fit(texts: list[bytes], labels: np.ndarray, good_share: float | None = None, updates: int = 750,
        rate: float = 0.003, batch: int = 16, seed: int = 5) -> ByteNetwork:
    """Train on whole texts with at least ``updates`` Adam steps over batches of texts. ``good_share``
    is the share of good documents where the model will be used. With one class
    only, or without texts, every text scores about that share."""
    network = ByteNetwork.fresh(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    good_share = good_share if good_share else share
    if len(set(labels.tolist())) < 2:
        network.parts["out"][:] = 0
        network.shift = float(np.log(good_share / (1 - good_share)))
        return network
    inputs = [(chunks, repeats_of(chunks)) for chunks in map(chunks_of, texts)]
    epochs = max(6, -(-updates * batch // len(inputs)))
    rng = np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in network.parts.items()}
    second = {k: np.zeros_like(v) for k, v in network.parts.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(inputs))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            chunks = np.concatenate([inputs[i][0] for i in chosen])
            sizes = np.array([len(inputs[i][0]) for i in chosen])
            evidence, kept = network.forward(chunks, np.concatenate([inputs[i][1] for i in chosen]))
            means = np.add.reduceat(evidence, np.cumsum(sizes) - sizes) / sizes
            wrong = (1 / (1 + np.exp(-np.clip(means, -60, 60))) - labels[chosen]) / len(chosen)
            slopes = network.gradients(chunks, kept, np.repeat(wrong / sizes, sizes).astype(np.float32))
            step += 1
            pace = rate * (1 - 0.9 * epoch / epochs) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope * slope - second[k])
                network.parts[k] -= pace * first[k] / (np.sqrt(second[k]) + 1e-8)
    network.shift = float(np.log(good_share / (1 - good_share)) - np.log(share / (1 - share)))
    return network


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 1000) -> ByteNetwork:
    """Fit on at most ``rows`` labelled documents of each class."""
    return fit(*labelled_sample(docs, labels, label, rows))


def score(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``. Missing and empty texts are
    scored as a chunk without bytes, repeated rows alike; extra columns are left
    out."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    task = with_scores(lambda texts: shared.value.scores(texts))
    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), task,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
