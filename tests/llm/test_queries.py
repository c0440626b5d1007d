"""The corpus jobs on odd rows, on empty tables, and the pipeline on planted documents."""

import hashlib
import re
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import queries
from tests.conftest import scale_dir

TABLES = ("documents", "labels", "pages", "benchmark")
BY_DOCUMENT = {
    queries.toxicity_scores: ["held_out", "score", "predicted"],
    queries.fertility_verdicts: ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    queries.near_duplicate_groups: ["fingerprint", "component_id"],
    queries.source_mix: ["size", "source_size", "target", "taken"],
    queries.quality_scores: ["held_out", "score", "predicted"],
    queries.secret_spans: ["n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    queries.language_model_scores: ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    queries.ngram_duplicate_groups: ["n_shingles", "component_id"],
}
OTHERS = {
    queries.url_verdicts: ["page_id", "host", "path", "rule", "verdict"],
    queries.page_texts: ["page_id", "url", "text", "n_chars"],
    queries.benchmark_leaks: ["doc_id"],
    queries.phrase_ranking: ["lang", "rank", "phrase", "a", "l", "r", "n", "score"],
    queries.benchmark_search: ["item_id", "rank", "doc_id", "score"],
}


@pytest.fixture(scope="module")
def empty(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in TABLES:
        spark.read.parquet(f"{scale_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{scale_dir('odd')}/documents.parquet").select("doc_id", "text").toPandas()


@pytest.mark.parametrize("job", [*BY_DOCUMENT, *OTHERS], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    found = job(spark, empty)
    wanted = ["doc_id", *BY_DOCUMENT[job]] if job in BY_DOCUMENT else OTHERS[job]
    assert set(wanted) <= set(found.columns) and found.count() == 0


@pytest.mark.parametrize("job", BY_DOCUMENT, ids=lambda job: job.__name__)
def test_every_odd_document_has_a_result(spark, documents, job):
    found = job(spark, scale_dir("odd")).toPandas()
    assert sorted(found.doc_id) == sorted(documents.doc_id)
    assert not found[BY_DOCUMENT[job]].isna().any().any()
    folds = {queries.toxicity_scores: (5, 0, 0.5), queries.quality_scores: (4, 2, 0.7),
             queries.language_model_scores: (10, 0, None)}
    if job in folds:
        parts, held_out, threshold = folds[job]
        assert list(found.held_out) == [zlib.crc32(str(i).encode()) % parts == held_out for i in found.doc_id]
        if threshold:
            assert found.score.between(0, 1).all() and list(found.predicted) == list((found.score >= threshold).astype(int))
    if job is queries.fertility_verdicts:
        failed = (found.n_words < 10) | (100 * found.n_repeat_words > 20 * found.n_words)
        assert list(found.base_failed) == list(failed) and not (found.kept & failed).any()


def plain_secrets(text):
    """Spans of plainly written secrets, by start and then kind."""
    kinds = [("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    spans = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, pattern, group, least) in enumerate(kinds)
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [span for _, _, span in sorted(spans)]


def test_secret_digest_matches_plain_patterns(spark, documents):
    found = queries.secret_spans(spark, scale_dir("odd")).toPandas().set_index("doc_id")
    for doc_id, text in documents.itertuples(index=False):
        spans, row = plain_secrets(text or ""), found.loc[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign == sum(s.startswith("assign") for s in spans) and set(spans) <= set(row.spans.split(","))


def test_url_rules_match_a_plain_reading(spark):
    for row in queries.url_verdicts(spark, scale_dir("odd")).join(
            spark.read.parquet(f"{scale_dir('odd')}/pages.parquet").select("page_id", "url").distinct(), "page_id").collect():
        rest = (row.url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fitting = [r for r in queries.HOST_RULES if f".{host.lower()}".endswith("." + r.split("/", 1)[0])
                   and path.startswith("/" + r.split("/", 1)[1])]
        assert (row.host, row.path, row.rule) == (host.lower(), path, max(fitting, key=len, default=None))
        assert row.rule is None or row.verdict == queries.HOST_RULES[row.rule]


def test_url_rules_have_their_verdicts(spark):
    urls = {"http://a.org/en/1": "allow", "http://a.example.org/es/2": "block", "http://example.org/en/12": "block",
            "http://example.org/en/2": "allow", "http://b.com/fr/casino": "allow", "http://b.com/de/": "block"}
    folder = tempfile.mkdtemp(prefix="urls-")
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    found = queries.url_verdicts(spark, folder).orderBy("page_id").collect()
    assert [row.verdict for row in found] == list(urls.values())


def test_pipeline_removes_what_was_planted(spark):
    """Copies, a benchmark passage, toxic texts and a made-up password are planted."""
    source, folder = scale_dir("sf0.01"), tempfile.mkdtemp(prefix="planted-")
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in TABLES}
    docs = tables["documents"]
    clean = docs.join(tables["labels"].where("toxic = 0 and quality = 1"), "doc_id", "left_semi").orderBy("doc_id")
    first, second, third = clean.limit(3).collect()
    toxic = docs.join(tables["labels"].where("toxic = 1"), "doc_id", "left_semi").orderBy("doc_id").limit(20)
    passage = max((r[0] for r in tables["benchmark"].select("text").collect()), key=len)

    def planted(number, row, text):
        return {**row.asDict(), "doc_id": number, "text": text}

    rows = [planted(900_000_001, first, first.text), planted(900_000_002, second, f"{second.text} {passage}"),
            planted(900_000_003, third, " ".join(reversed(third.text.split())) + " password=zzzzyyyy9999")]
    rows += [planted(900_000_100 + i, row, row.text) for i, row in enumerate(toxic.collect())]
    tables["documents"] = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    kept = corpus_pipeline.run(spark, folder).select("doc_id", "text").distinct().toPandas()
    ids = set(kept.doc_id)
    assert len(ids & {first.doc_id, 900_000_001}) <= 1 and 900_000_002 not in ids
    assert len([i for i in ids if i >= 900_000_100]) <= 4
    assert not kept.text.str.contains("zzzzyyyy9999").any()
    assert kept.doc_id.nunique() > 0.5 * clean.count()
