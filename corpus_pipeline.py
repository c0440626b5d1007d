"""Prepares a training corpus from ``documents`` in five stages: toxic documents go,
one document of each group of near-duplicates stays, documents with benchmark passages
go, secrets are masked, and the sources are mixed to their target weights.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is
written and read again before the next stage begins, so a lost executor repeats part of
one stage only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import decontaminate, mixing, secret_scan, simhash, toxicity
from churnlens.llm.queries import SOURCE_WEIGHTS
from churnlens.llm.texts import read_table
from churnlens.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints lie within four bits."""
    return simhash.keep_one_each(docs, shingle=4, bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their secrets masked."""
    return secret_scan.mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all sources in the order in which it is to be read."""
    return mixing.mix(docs, SOURCE_WEIGHTS, most=3)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus prepared from the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
