"""The n-gram join against a comparison of all pairs."""

import random
import re

import numpy as np

from churnlens.llm import ngram_join
from churnlens.llm.ngram_join import near_duplicates, tree_links

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_groups(rows, length=5, percent=80):
    sets, smallest = {}, {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(length, len(words)) or 1
        sets[key] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
        smallest[key] = key
    for a in sorted(sets):
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = {k: low if v == high else v for k, v in smallest.items()}
    return {(key, len(sets[key]), smallest[key]) for key in sets}


def made_up_copies():
    """Made-up texts: groups of near copies, chains, copies, short and odd texts, and a
    passage that many texts share."""
    pick = random.Random(3)
    passage = [f"p{i}" for i in range(30)]
    texts = []
    for _ in range(12):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.randrange(5, 120))]
        if pick.random() < 0.5:
            words += passage
        for _ in range(pick.randrange(1, 12)):
            texts.append(" ".join(words))
            words = list(words)
            words[pick.randrange(len(words))] = f"w{pick.randrange(5000)}"
    texts += [texts[0].upper(), texts[0], "One two", "one  TWO", "two one", "", " ", None, "a b c d", "a b c d e", "x " * 5000]
    pick.shuffle(texts)
    return list(enumerate(texts))


def found_groups(docs):
    return {tuple(row) for row in near_duplicates(docs).collect()}


def test_groups_match_all_pairs(spark):
    rows = made_up_copies()
    docs = spark.createDataFrame([(*row, 0, "x") for row in rows], "doc_id long, text string, node long, gram string")
    assert found_groups(docs) == plain_groups(rows)


def test_groups_cut_into_blocks_lose_no_link(spark, monkeypatch):
    rows = made_up_copies()
    monkeypatch.setattr(ngram_join, "BLOCK", 300)
    for quick in (1, 4):
        monkeypatch.setattr(ngram_join, "QUICK_ROUNDS", quick)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        assert found_groups(docs) == plain_groups(rows)


def test_missing_ids_repeated_rows_and_no_documents(spark):
    same = "one two three four five six"
    docs = spark.createDataFrame([(None, same), (4, same), (4, same), (None, "alone")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == sorted(
        [(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 1, None)], key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_tree_joins_what_chains_of_pairs_join():
    pick = np.random.default_rng(1)
    counts = pick.integers(0, 9, 1 << ngram_join.CELL_BITS)
    for _ in range(60):
        base = pick.integers(0, 2 ** 63, 25).astype(np.uint64)
        sets = []
        for _ in range(pick.integers(2, 14)):
            own = base.copy()
            own[pick.random(25) < 0.08] = pick.integers(0, 2 ** 63)
            sets.append(ngram_join.in_common_order(np.unique(own[:pick.integers(15, 26)]), counts))
        group = list(range(len(sets)))
        for links in ([(a, b) for a in range(len(sets)) for b in range(a)
                       if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))],):
            for a, b in links:
                group = [group[b] if g == group[a] else g for g in group]
        own = list(range(len(sets)))
        for a, b in tree_links(sets, 80, counts):
            assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
            own = [own[b] if g == own[a] else g for g in own]
        assert [[x == y for y in own] for x in own] == [[x == y for y in group] for x in group]
