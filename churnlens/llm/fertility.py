"""Quality rules on tokeniser fertility.

A public tokeniser vocabulary is a yardstick for text: ordinary prose of a language
needs a steady number of characters per token, rarely falls back to single bytes
and spreads over many different tokens. Junk leaves these bands, each in its own
direction: symbol noise and mixed-up encodings take more tokens, word salad made of
long strings takes other ones, and repeated text has little token entropy.

The bands are measured, not set: for each language (the documents' ``lang``) they
reach a number of quartile distances beyond the quartiles of all its documents."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import column_bytes, map_batches
from churnlens.session import materialize

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WINDOW = 128
PIECE = 1 << 16
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, entropy double")


def rank_file(spark, path: str) -> bytes:
    """A vocabulary file (one base64 token and its rank per line) as read by Spark,
    so that it may lie in any store the cluster reads."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


class Vocabulary:
    """Byte-level vocabulary with a mark for tokens that are no whole characters."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.partial = np.zeros(max(table.values()) + 1, dtype=bool)
        for token, rank in table.items():
            try:
                token.decode()
            except UnicodeDecodeError:
                self.partial[rank] = True

    def encode(self, text: str) -> np.ndarray:
        """Token numbers of a whole text. Long texts are encoded in pieces, which
        bounds the work on runs without a word boundary."""
        pieces = [self.encoding.encode_ordinary(text[i:i + PIECE]) for i in range(0, len(text), PIECE)]
        return np.array([t for piece in pieces for t in piece], dtype=np.int64)


def token_entropy(tokens: np.ndarray) -> float:
    """Mean entropy of the tokens in windows of ``WINDOW``, as a share of the most
    that a window can have; 1 for texts of one token or none."""
    if len(tokens) < 2:
        return 1.0
    width = min(WINDOW, len(tokens))
    rows = np.sort(tokens[:len(tokens) // width * width].reshape(-1, width), axis=1)
    if len(tokens) % width:
        rows = np.concatenate([rows, np.sort(tokens[-width:])[None]])
    heads = np.flatnonzero(np.concatenate([np.ones((len(rows), 1), bool), rows[:, 1:] != rows[:, :-1]], axis=1))
    runs = np.diff(np.append(heads, rows.size))
    return float(1 - (runs * np.log2(runs)).sum() / rows.size / np.log2(width))


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    if len(words) <= width:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[k:len(windows) + k]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    twice = np.zeros(len(windows), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges[:len(windows)] += twice
    edges[width:] -= twice
    return int((np.cumsum(edges)[:-1] > 0).sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words."""
    words = text.split()
    letters = b"".join(words)
    code_points = len(letters.translate(None, bytes(range(0x80, 0xC0))))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(words), code_points, len(letters) - len(letters.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def measure(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, lang`` and the measures of every text. A missing or empty text has
    no words and no tokens; repeated rows are measured alike; a table without a
    ``lang`` column counts as one language."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            rows = []
            for text in column_bytes(batch, "text"):
                tokens = vocabulary.encode(text.decode("utf-8", "replace"))
                n = max(1, len(tokens))
                characters = len(text.translate(None, bytes(range(0x80, 0xC0))))
                rows.append((*text_counts(text), len(tokens), characters / n,
                             float(vocabulary.partial[tokens].sum()) / n, token_entropy(tokens)))
            columns = list(zip(*rows)) if rows else [()] * 9
            kinds = [pa.int64()] * 6 + [pa.float64()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "lang", *(part.split()[0] for part in MEASURES.split(", "))])

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    narrow = docs.select("doc_id", lang.alias("lang"), F.col("text").cast("string").alias("text"))
    return map_batches(narrow, task, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, {MEASURES}")


def judge(measures: DataFrame, reach: float = 4.0, steady: int = 256) -> DataFrame:
    """``measures`` with ``in_band``: whether fertility lies within its language's
    bands. A text of fewer than ``steady`` tokens varies more by chance, so its
    bands are wider by the root of the missing share. A text without tokens is out.

    Documents without a language form one group. The bands are one row per
    language; their quartiles are merged from sketches, so a language may hold any
    share of the documents."""
    full = measures.where(F.col("n_tokens") >= steady // 4)
    names = ("chars_per_token", "byte_share", "entropy")
    bands = full.groupBy(F.col("lang").alias("band_lang")).agg(
        *(F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.75)), 1000).alias(f"band_{name}") for name in names))
    tolerance = F.sqrt(F.lit(float(steady)) / F.greatest(F.least(F.col("n_tokens"), F.lit(steady)), F.lit(1)))

    def beyond(name: str, least: float) -> tuple:
        low, high = F.col(f"band_{name}")[0], F.col(f"band_{name}")[1]
        slack = F.greatest(high - low, F.lit(least)) * reach * tolerance
        return F.col(name) < low - slack, F.col(name) > high + slack

    too_many, too_few = beyond("chars_per_token", 0.03)
    out = too_many | too_few | beyond("byte_share", 0.002)[1] | beyond("entropy", 0.005)[0]
    return (measures.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .withColumn("in_band", (F.col("n_tokens") > 0) & ~F.coalesce(out, F.lit(False)))
            .select(*measures.columns, "in_band"))


def fertility_rules(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Measure and judge all documents. The measures are written once, because the
    bands and the verdicts both read them."""
    return judge(materialize(measure(docs, ranks), "fertility"))
