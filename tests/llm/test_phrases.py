"""Phrase mining against counts of every word sequence."""

import random
import re
from collections import Counter, defaultdict

from churnlens.llm import phrases
from churnlens.llm.phrases import CountAutomaton, mine_phrases

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def counted(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def plainly_mined(rows, least, best):
    out = []
    for lang, counts in counted(rows).items():
        total = sum(n for phrase, n in counts.items() if len(phrase) == 1)
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                 if 100 * a >= 80 * counts[p[i:i + n]]}
        ranked = []
        for phrase, a in frequent.items():
            cuts = [(2000000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in inner:
                ranked.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best])]
    return out


def made_up_texts():
    """Made-up texts of few words, so that phrases repeat, with odd ones among them."""
    pick = random.Random(5)
    words = ["red", "Wine", "glass", "of", "the", "é", "a\x1cb", "x|y", "\x00"]
    rows = [(pick.choice(["en", "fr", None, ""]), "".join(
        pick.choice(words) + pick.choice([" ", " ", " ", "\t", ", ", "\n", "  "]) for _ in range(pick.randrange(60))))
        for _ in range(150)]
    return rows + rows[:20] + [("en", None), ("en", ""), ("fr", " . , "), (None, "of the " * 3000)]


def test_phrases_match_plain_counts(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n long, phrase string")
    for least, best in ((5, 2000), (9, 7)):
        found = [tuple(row) for row in mine_phrases(docs, least=least, best=best).collect()]
        assert sorted(found) == sorted(plainly_mined(rows, least, best))


def test_many_small_automata_give_the_same_counts(spark, monkeypatch):
    rows = made_up_texts()
    monkeypatch.setattr(phrases, "PORTION", 300)
    monkeypatch.setattr(phrases, "PHRASES", 40)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(7)
    found = [tuple(row) for row in mine_phrases(docs, least=5).collect()]
    assert sorted(found) == sorted(plainly_mined(rows, 5, 2000))


def test_phrases_are_not_sent_again_for_every_part_of_the_input(spark, monkeypatch):
    sent, map_batches = [], phrases.map_batches
    monkeypatch.setattr(phrases, "map_batches", lambda *args: sent.append(map_batches(*args)) or sent[-1])
    cores = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame([("en", "red wine")] * (12 * cores), "lang string, text string").repartition(4 * cores)
    mine_phrases(docs, least=5)
    assert 3 <= next(df for df in sent if "phrase" in df.columns).count() <= 3 * cores


def test_no_documents_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_automaton_holds_counts_and_shares_states():
    first = [((b"a",), 4), ((b"a", b"x"), 2), ((b"b",), 3), ((b"b", b"x"), 2), ((b"x",), 5)]
    second = [((b"a",), 1), ((b"a", b"y"), 1), ((b"y",), 1)]
    one = CountAutomaton.build(first)
    assert list(one.phrases()) == first
    assert len(one.states) == 3
    both = CountAutomaton.union([one, CountAutomaton.build(second)])
    assert [both.count(p) for p in ([b"a"], [b"a", b"x"], [b"a", b"y"], [b"y", b"a"], [b"z"])] == [5, 2, 1, 0, 0]
    assert list(CountAutomaton.union([both], least=3).phrases()) == [((b"a",), 5), ((b"b",), 3), ((b"x",), 5)]
