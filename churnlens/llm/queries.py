"""Jobs that apply the text operators to the tables ``documents``, ``labels``,
``pages`` and ``benchmark`` of a folder, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (decontaminate, fertility, language_model, lexical_search, mixing, ngram_join, page_text,
                           phrases, quality, secret_scan, simhash, toxicity, url_filter)
from churnlens.llm.texts import fold_of, read_table

HOST_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
              "com/de/": "block"}
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fertility_verdicts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Repetition counts, tokeniser fertility and verdict of every document.

    ``vocabulary`` is the path of a rank file; by default the multilingual one in the
    folder that the environment variable TOKENIZER_DIR names."""
    path = vocabulary or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with_verdict = fertility.fertility_rules(read_table(spark, folder, "documents"), fertility.rank_file(spark, path))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return with_verdict.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("in_band")).alias("kept"), "n_tokens", "chars_per_token", "byte_share", "entropy")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), HOST_RULES).drop("url")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    queue = mixing.fair_queue(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, most=3)
    return queue.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one fold in four is held out of training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    network = quality.train(docs, labels.where(~held_out))
    return quality.score(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return page_text.extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and place."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plainly written ones
    and all spans, encoded ones included."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    place = F.array(*(F.lit(kind) for kind in secret_scan.KINDS))
    in_order = F.transform(F.array_sort(F.transform(F.concat("plain", "hidden"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind")))), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", *(number(kind) for kind in secret_scan.KINDS),
                        F.sha2(listed(F.col("plain")), 256).alias("base_sha256"), listed(in_order).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under word counts and under the recurrent
    model; one fold in ten is held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), 10) == 0
    scores, tokens = language_model.fit_and_score(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"))


def ngram_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of 5-word shingles and group of every document; documents that share at
    least 80 percent of their shingles are in one group."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), length=5, percent=80)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
