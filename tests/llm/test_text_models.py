"""Toxicity, quality and language model on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from churnlens.llm import language_model, quality, recurrent_net, toxicity

SYLLABLES = ["ba", "ne", "to", "ri", "ku", "sa", "mo", "li"]


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def made_up(n, spoil):
    rng = random.Random(4)
    labels = [i % 2 for i in range(n)]
    return [(spoil(rng, prose(rng, 60)) if y else prose(rng, 60)).encode() for y in labels], np.array(labels)


def test_toxicity_knows_unseen_misspellings(spark):
    def spoil(rng, text):
        return text + "".join(f" {rng.choice(['grumblox', 'grumbloxer', 'vexxrat'])}" for _ in range(3))

    texts, labels = made_up(200, spoil)
    model = toxicity.fit(texts, labels)
    clean = prose(random.Random(9), 60).encode()
    assert model.scores([clean + b" grumblxo vexxratt Grumblox"])[0] > 0.5 > model.scores([clean])[0]
    together = model.scores([*texts[:7], b"", texts[8]])
    assert np.allclose(together, [model.scores([t])[0] for t in [*texts[:7], b"", texts[8]]])

    rows = [(1, clean.decode(), 5.0), (2, None, None), (None, "", 1.0), (4, "vexxrat grumblox " * 9, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    assert toxicity.score(docs, model).count() == 4
    kept = toxicity.drop_toxic(docs, model)
    assert kept.schema == docs.schema and sorted(kept.collect(), key=str) == sorted(
        docs.where("doc_id is null or doc_id < 4").collect(), key=str)
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_one_class_gives_its_share():
    assert toxicity.fit([b"a b"] * 8, np.zeros(8, int)).scores([b"c"])[0] == pytest.approx(0.1)
    assert quality.fit([b"a b"] * 8, np.ones(8, int)).scores([b"", b"c"]) == pytest.approx([0.9, 0.9])
    assert len(quality.fit([], np.zeros(0, int)).scores([])) == 0


def test_quality_reads_the_whole_text():
    texts, labels = made_up(160, lambda rng, text: text.replace(" ", "%% "))
    network = quality.fit(texts, 1 - labels, updates=300)
    scores = network.scores(texts)
    assert ((scores > 0.5) == (labels == 0)).mean() > 0.95
    late = texts[0] * 3 + texts[1] * 40
    assert network.scores([late])[0] < 0.5
    assert np.allclose(network.scores([late, texts[0], b""]), [network.scores([t])[0] for t in (late, texts[0], b"")])


def test_chunks_cover_every_byte():
    for size in (0, 1, 511, 512, 513, 960, 961, 5000):
        text = bytes(random.Random(size).randrange(1, 256) for _ in range(size))
        chunks = quality.chunks_of(text)
        hop = quality.CHUNK - quality.OVERLAP
        assert b"".join(c[:hop].tobytes() for c in chunks[:-1]) + chunks[-1].tobytes().rstrip(b"\0") == text


def test_state_is_carried_over_windows():
    parts, rng = recurrent_net.fresh(), np.random.default_rng(0)
    texts = [rng.integers(0, recurrent_net.WORDS + recurrent_net.SHAPES, n) for n in (1, 70, 32, 33, 200)]

    def one_by_one(words):
        state, total = np.zeros((1, recurrent_net.UNITS), np.float32), 0.0
        for word in words:
            total += recurrent_net.predict(parts, state, np.array([word]))[0]
            state = recurrent_net.advance(parts, state, np.array([word]))[0]
        return total

    assert np.allclose(recurrent_net.log_likelihoods(parts, texts), [one_by_one(t) for t in texts], rtol=1e-4)


def test_training_lowers_the_loss_of_an_ordered_text():
    parts, memory = recurrent_net.fresh(), {}
    windows = (np.arange(32)[None] + np.arange(64)[:, None]) % 40
    losses = [recurrent_net.learn(parts, windows, memory, 0.02) for _ in range(150)]
    assert losses[-1] < 0.3 * losses[0]


def test_filled_up_windows_teach_only_their_words():
    words = np.random.default_rng(5).integers(0, recurrent_net.WORDS, (6, 9))
    filled = np.pad(words, ((0, 0), (0, 23)), constant_values=recurrent_net.NOTHING)
    short, long = recurrent_net.fresh(), recurrent_net.fresh()
    losses = [recurrent_net.learn(p, w, {}, 0.01) for p, w in ((short, words), (long, filled))]
    assert losses[0] == pytest.approx(losses[1], rel=1e-5)
    assert all(np.allclose(short[k], long[k], atol=1e-3) for k in short)


def test_every_word_of_a_text_is_in_a_window():
    for size in (1, 31, 32, 33, 700):
        windows = language_model.windows_of(np.arange(size))
        assert set(windows.ravel()) - {recurrent_net.NOTHING} == set(range(size))


def test_few_and_short_texts_are_learned(spark):
    docs = spark.createDataFrame([(i, "ba ne to ri") for i in range(20)], "doc_id bigint, text string").coalesce(1)
    vocabulary = language_model.Vocabulary.of(language_model.count_words(docs))
    start, trained = language_model.first_fit(docs, vocabulary, 5), language_model.train(docs, vocabulary, documents=5)
    text = [vocabulary.look_up(language_model.tokens_of(b"ba ne to ri"))[1]]
    fresh, first, last = (recurrent_net.log_likelihoods(p, text)[0] for p in (recurrent_net.fresh(), start, trained))
    assert fresh < first < last


def test_language_model_base_score_is_exact(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randint(0, 90)).title()) for i in range(60)] + [(60, None), (61, ""), (61, ""), (None, "Zz q")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    training = docs.where("doc_id < 50")
    scores, tokens = language_model.fit_and_score(docs, training)
    counts = Counter(w for i, text in rows[:50] for w in [*text.lower().split(), ""])
    total = sum(counts.values())
    assert tokens == total

    def base(text):
        words = [*(text or "").lower().split(), ""]
        return (len(words), sum(w in counts for w in words),
                sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words))

    found = sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scores.collect())
    assert found == sorted((i or -1, *base(t)[:2], round(base(t)[2], 6)) for i, t in rows)
    assert scores.where("score is null or score > 0").count() == 0
