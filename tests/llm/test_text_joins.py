"""Near-duplicates, components, leaks and mixing against brute-force versions."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnlens.llm import decontaminate, mixing, simhash
from churnlens.llm.components import connected_components


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_random_graphs_and_a_chain(spark):
    rng = random.Random(6)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(k, k + 1) for k in range(300, 340)]
    found = connected_components(spark.createDataFrame(links + [(None, 3)], "a bigint, b bigint"))
    expected = components_of({n for link in links for n in link}, links)
    loose = {a for a, b in links if a == b}
    assert {r.node: r.component for r in found.collect()} == {
        n: c for n, c in expected.items() if n not in loose or any(n in l and l[0] != l[1] for l in links)}


def plain_fingerprint(text):
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices("ab cd ef gh ij kl".split(), k=rng.randint(0, 60))) for _ in range(60)]
    texts += [t + " zz" for t in texts[:30]] + texts[:5] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    prints = [plain_fingerprint(t or "") for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = components_of(range(len(texts)), links)
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], expected[i]) for i in range(len(texts))}
    kept = simhash.keep_one_each(docs.withColumn("node", F.lit("x")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_many_fingerprints_under_one_signature(spark):
    flips = list(combinations(range(22, 64), 3))[:6000]
    values = [sum(1 << b for b in f) for f in flips]
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(rows, "node bigint, fingerprint bigint"), 4)
    assert {r.component for r in connected_components(links).collect()} == {0}
    assert links.count() < 64 * 4 * len(rows)


def test_leaks_are_found_despite_replaced_words(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    items = [(i, " ".join(word() for _ in range(rng.randint(15, 40)))) for i in range(40)] + [(90, None), (91, "ab cd")]
    docs = []
    for i, (_, text) in enumerate(items[:40]):
        words = text.upper().split()
        for at in range(4, len(words), 8):
            words[at] = "other"
        docs.append((i, " ".join([word() for _ in range(i)] + words + [word()])))
    docs += [(100 + i, " ".join(word() for _ in range(80))) for i in range(40)] + [(200, None), (201, ""), (202, "ab cd")]
    frame = spark.createDataFrame(docs + docs[:1], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.find_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in found) == [(i, i, i) for i in range(40)]
    assert decontaminate.drop_leaks(frame, benchmark).count() == len(docs) - 40


def test_no_allowed_replacement_hides_a_passage(spark):
    items = {size: [f"w{size}x{k}" for k in range(size)] for size in range(6, 14)}
    docs = []
    for size, words in items.items():
        for replaced in combinations(range(size), 1 if size < 10 else 2):
            changed = ["other" if k in replaced else word for k, word in enumerate(words)]
            docs += [(len(docs) + lead, size, " ".join(["lead"] * lead + changed + ["end"])) for lead in (0, 1)]
    docs += [(len(docs), 6, " ".join(items[6][1:])), (len(docs) + 1, 6, " ".join(["lead", *items[6]]))]
    benchmark = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id int, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id int, item_id int, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [row[:2] for row in docs]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 50, 1000], [5, 5, 5, 2000], [0, 0], [7], []])
def test_targets_fill_up_to_their_cap(spark, sizes):
    rows = [(f"s{i}", n) for i, n in enumerate(sizes)]
    found = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(rows, "source string, source_size bigint"), [1, 2, 3]).collect()}
    weights, left, open_sources, expected = [1, 2, 3, 1], sum(sizes), set(range(len(sizes))), {}
    while open_sources:
        level = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if level * weights[i] > 3 * sizes[i]}
        expected |= {i: 3 * sizes[i] if i in full else level * weights[i] for i in full or open_sources}
        left -= sum(3 * sizes[i] for i in full)
        open_sources = open_sources - full if full else set()
    assert found == {f"s{i}": pytest.approx(t) for i, t in expected.items()}


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(0, 20)), rng.choice(["a", "b", "b", "b", None]), 1.5) for i in range(900)]
    rows += [(None, None, "a", 0.0)] + [(5000, "w w w", "a", 0.0)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, mix_time double")
    queue = mixing.fair_queue(docs, [1, 2, 3]).toPandas()
    assert len(queue) == len(rows) and queue["copies"].between(0, 3).all()
    taken = (queue["copies"] * queue["size"]).groupby(queue["source"].fillna("none")).sum()
    target = queue.groupby(queue["source"].fillna("none"))["target"].first()
    assert np.abs(taken - target).max() <= 40
    mix = mixing.mix(docs, [1, 2, 3])
    assert sorted(mix.columns) == sorted(docs.columns) and mix.count() == queue["copies"].sum()
    assert mixing.mix(docs.limit(0), [1, 2, 3]).count() == 0
