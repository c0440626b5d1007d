"""Words, folds and batch plumbing shared by the text operators.

A word is a maximal run of characters outside space and the control characters
tab to carriage return. ``bytes.split`` cuts UTF-8 text at exactly these
characters and ``bytes.lower`` lower-cases A-Z only, so Python tasks work on the
encoded text and never decode it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold_of(key: Column, folds: int) -> Column:
    """Stable fold number of a key; a missing key counts as an empty one."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """The UTF-8 bytes of a string column; a missing text is empty."""
    values = batch.column(batch.schema.get_field_index(name))
    return [v or b"" for v in values.cast(pa.large_binary()).to_pylist()]


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(task, schema)


def with_scores(score: Callable[[list[bytes]], np.ndarray], text: str = "text", key: str = "doc_id"):
    """Task that turns batches of (key, text) into (key, score)."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(column_bytes(batch, text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(key)), pa.array(scores, pa.float64())],
                names=[key, "score"])
    return task


def keep_rows(keep: Callable[[list[bytes]], np.ndarray], text: str = "text"):
    """Task that passes on the whole rows whose text ``keep`` accepts."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(column_bytes(batch, text)), pa.bool_()))
    return task


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    rows: int) -> tuple[list[bytes], np.ndarray, float]:
    """Texts and 0/1 labels of at most ``rows`` documents of each class, and the
    share of label 1 among all labelled documents.

    The documents are chosen by a hash of their key, so reruns learn from the same
    texts. Keys are chosen first; only the chosen texts travel to the driver."""
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (known.where("label = 1").orderBy(*order).limit(rows)
              .unionByName(known.where("label = 0").orderBy(*order).limit(rows)))
    found = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .join(F.broadcast(chosen), "doc_id").toArrow())
    picked = sorted(zip(found["doc_id"].to_pylist(), found["text"].to_pylist(), found["label"].to_pylist()),
                    key=lambda row: (row[0], row[1] or ""))
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return [(row[1] or "").encode() for row in picked], np.array([row[2] for row in picked], dtype=np.int64), share
