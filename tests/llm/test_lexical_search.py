"""Ranked search against the scores of all documents."""

import math
import random
import re
from collections import Counter

from churnlens.llm import lexical_search
from churnlens.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def all_scored(docs, queries, places):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    texts = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    wanted = {}
    for name, text in queries:
        wanted.setdefault(name, set()).update(terms(text))
    out = []
    for name, own in wanted.items():
        found = []
        for key, c in counts:
            spread = 50 + 50 * sum(c.values()) * texts // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * spread)) for t in own if c[t])
            if score > 0:
                found.append((-score, key is not None, key))
        out += [(name, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(found)[:places])]
    return sorted(out, key=repr)


def made_up_rows():
    """Made-up documents and queries with ties, repeated, missing and empty ones."""
    pick = random.Random(8)
    words = ["Ale", "bread", "ß", "cheese", "x1", "Éa", "dill"] + [f"r{i}" for i in range(40)]

    def text(n):
        return "".join(pick.choice(words) + pick.choice([" ", "-", "_", "\n"]) for _ in range(pick.randrange(n)))

    docs = [(i, text(40)) for i in range(300)] + [(None, "ale"), (400, None), (401, ""), (402, "bread " * 9000)]
    docs += [(500 + i, docs[7][1]) for i in range(30)] + docs[:3]
    queries = [(i, text(12)) for i in range(20)] + [(3, "dill"), (30, None), (31, "?"), (None, "cheese ale"), (32, "none")]
    return docs, queries


def test_search_matches_all_scores(spark, monkeypatch):
    docs, queries = made_up_rows()
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, score long, rank long").repartition(6)
    items = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, doc_id long")
    for places in (5, 50):
        found = sorted(map(tuple, search(table, items, places=places).collect()), key=repr)
        assert found == all_scored(docs, queries, places)
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 20)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    assert sorted(map(tuple, search(table, items, places=5).collect()), key=repr) == all_scored(docs, queries, 5)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "ale")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ale")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
