"""Phrases whose words occur together far more often than apart.

The phrases of each shard of the texts are counted and stored, sorted, as weighted acyclic
automata: a path spells a phrase, and each step carries the number of its occurrences.
States with equal continuations are stored once. Automata are united by ranges of first
words, adding their counts, and keep the frequent phrases only. The parts of a phrase are
then looked up by running them through the automaton of their own range.

Before that, one pass for each length finds the word sequences that are frequent, looking
only at those whose shorter parts are, so that automata hold little else."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.ngrams import HashFilter, hashed_words, sequence_hashes
from churnlens.llm.texts import column_bytes, map_batches
from churnlens.session import materialize, ship_package

LONGEST = 4
PORTION = 1 << 21
PHRASES = 1 << 20
ROWS = 1 << 16
# Hashes that a task adds up before it sends them, and their last bits, which are not
# needed to tell rare phrases from frequent ones.
HASHES = 1 << 22
SPARED_BITS = 24
# Parts of the texts whose phrases are counted apart and then united.
SHARDS = 4
BREAK = b"\xff"

_LETTERS, _ENDS = bytes(range(0x41, 0x5B)), b".,;:!?\n\v\f\r"
_TRANSLATION = bytes.maketrans(_LETTERS + b"\t" + _ENDS, _LETTERS.lower() + b" " + BREAK * len(_ENDS))
_AUTOMATON = "words array<binary>, ends array<int>, labels array<int>, counts array<bigint>, targets array<int>"


class CountAutomaton:
    """Counts of phrases as an acyclic automaton. ``states`` lists for each state its
    steps ``(word, count, target)`` in order of words; the last state is the start."""

    def __init__(self, states: list[tuple]):
        self.states = states
        self._steps: dict[int, dict] = {}

    @classmethod
    def build(cls, phrases: Iterable[tuple[tuple[bytes, ...], int]]) -> "CountAutomaton":
        """From sorted phrases with their counts; each phrase of several words follows
        the phrase without its last word."""
        states, known = [], {}
        path: list[list] = [[]]

        def close(depth: int) -> None:
            while len(path) > depth:
                state = tuple(path.pop())
                number = known.get(state)
                if number is None:
                    number = known[state] = len(states)
                    states.append(state)
                if path:
                    word, count, _ = path[-1][-1]
                    path[-1][-1] = (word, count, number)

        for phrase, count in phrases:
            close(len(phrase))
            path[-1].append((phrase[-1], count, -1))
            path.append([])
        close(1)
        states.append(tuple(path[0]))
        return cls(states)

    def phrases(self) -> Iterator[tuple[tuple[bytes, ...], int]]:
        """All phrases in order, with their counts."""
        def below(state: int, start: tuple[bytes, ...]):
            for word, count, target in self.states[state]:
                phrase = (*start, word)
                yield phrase, count
                if self.states[target]:
                    yield from below(target, phrase)

        return below(len(self.states) - 1, ())

    def count(self, phrase: Iterable[bytes]) -> int:
        """Occurrences of a phrase: 0 where no path spells it."""
        state, count = len(self.states) - 1, 0
        for word in phrase:
            steps = self._steps.get(state)
            if steps is None:
                steps = self._steps[state] = {w: (n, target) for w, n, target in self.states[state]}
            if word not in steps:
                return 0
            count, state = steps[word]
        return count

    @classmethod
    def union(cls, automata: list["CountAutomaton"], least: int = 1) -> "CountAutomaton":
        """Sums of all counts, without phrases below ``least``."""
        merged = heapq.merge(*(a.phrases() for a in automata), key=lambda item: item[0])
        sums = ((phrase, sum(n for _, n in same)) for phrase, same in groupby(merged, key=lambda item: item[0]))
        return cls.build(item for item in sums if item[1] >= least)

    def columns(self) -> dict:
        """The automaton as plain lists, one value for each column of a row."""
        steps = [step for state in self.states for step in state]
        words = sorted({word for word, _, _ in steps})
        number = {word: i for i, word in enumerate(words)}
        return {"words": words, "ends": np.cumsum([len(state) for state in self.states]).tolist(),
                "labels": [number[word] for word, _, _ in steps], "counts": [n for _, n, _ in steps],
                "targets": [target for _, _, target in steps]}

    @classmethod
    def of(cls, row) -> "CountAutomaton":
        words = [bytes(word) for word in row.words]
        steps = [(words[i], int(n), int(target)) for i, n, target in zip(row.labels, row.counts, row.targets)]
        return cls([tuple(steps[a:b]) for a, b in zip([0, *row.ends], row.ends)])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of each language, a bounded number at a time, with single spaces or ``BREAK``
    (a byte that no text holds) between words: phrases end at a ``BREAK``."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), column_bytes(batch, "text")):
            held[lang].append(text.translate(_TRANSLATION))
            size += len(text)
            if size > PORTION:
                yield from ((lang, _spaced(texts)) for lang, texts in held.items())
                held, size = defaultdict(list), 0
    yield from ((lang, _spaced(texts)) for lang, texts in held.items())


def _spaced(texts: list[bytes]) -> bytes:
    return (BREAK.join(texts) + BREAK).replace(BREAK, b" " + BREAK + b" ")


def _runs(lang: str, hashes: np.ndarray, frequent: list[HashFilter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words, one more than there are filters: hashes of all runs, and which
    of them consist of words and of shorter runs that the filters hold."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    inside = hashes != hashed_words(BREAK)[2]
    for length in range(1, len(frequent) + 2):
        runs = sequence_hashes(hashes, length, seed)
        if length > 1:
            inside = inside[:len(runs)] & inside[1:len(runs) + 1]
        yield runs, inside
        if length <= len(frequent):
            inside = inside & frequent[length - 1].holds(runs)


def _frequent(docs: DataFrame, least: int, shorter: list[HashFilter]) -> HashFilter:
    """The runs of one word more than ``shorter`` knows that occur ``least`` times or more."""
    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        runs, times = np.unique(np.concatenate(held), return_counts=True)
        for start in range(0, len(runs), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(runs[start:start + ROWS].view(np.int64)),
                                              pa.array(times[start:start + ROWS])], names=["hash", "n"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, text in _portions(batches):
            *_, (runs, inside) = _runs(lang, hashed_words(text)[2], shorter)
            held.append(runs[inside] >> np.uint64(SPARED_BITS))
            size += len(held[-1])
            if size > HASHES:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    # Tasks send few equal hashes, so these are added up only after they are dealt out.
    found = map_batches(docs, task, "hash bigint, n bigint").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))
    return HashFilter(found.where(F.col("n") >= least).select(F.shiftleft("hash", SPARED_BITS).alias("hash")), "hash")


def _part(word: bytes, parts: int) -> int:
    """Range of first words, which are ordered by their hashes."""
    return xxhash.xxh64_intdigest(word) * parts >> 64


def _counted(docs: DataFrame, frequent: list[HashFilter], parts: int) -> DataFrame:
    """Automata of the frequent phrases, by language, range and shard of the texts."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted hashes of the phrases met so far, and where each phrase and its count stand.
        known, number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        langs, phrases, total = [], [], np.zeros(0, np.int64)

        def counts() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(phrases), ROWS):
                rows = slice(start, start + ROWS)
                spelled = [phrase.split() for phrase in phrases[rows]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(langs[rows], pa.string()), pa.array([_part(words[0], parts) for words in spelled], pa.int32()),
                    pa.array([b" ".join(words) for words in spelled], pa.binary()), pa.array(total[rows])],
                    names=["lang", "part", "phrase", "n"])

        for lang, text in _portions(batches):
            starts, ends, hashes = hashed_words(text)
            for length, (runs, inside) in zip(range(1, LONGEST + 1), _runs(lang, hashes, frequent)):
                at = np.flatnonzero(inside & frequent[length - 1].holds(runs))
                values, first, times = np.unique(runs[at], return_index=True, return_counts=True)
                place = np.searchsorted(known, values)
                old = np.append(known, np.uint64(0))[place] == values if len(known) else np.zeros(len(values), dtype=bool)
                old &= place < len(known)
                total[number[place[old]]] += times[old]
                fresh = at[first[~old]]
                known = np.insert(known, place[~old], values[~old])
                number = np.insert(number, place[~old], np.arange(len(phrases), len(phrases) + len(fresh)))
                total = np.append(total, times[~old])
                langs += [lang] * len(fresh)
                phrases += [text[a:b] for a, b in zip(starts[fresh].tolist(), ends[fresh + length - 1].tolist())]
            if len(phrases) > PHRASES:
                yield from counts()
                known, number, langs, phrases, total = known[:0], number[:0], [], [], total[:0]
        yield from counts()

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        found = CountAutomaton.build(sorted((tuple(phrase.split(b" ")), n) for phrase, n in zip(rows["phrase"], rows["n"])))
        return pd.DataFrame([{"lang": rows["lang"].iloc[0], "part": rows["part"].iloc[0]} | found.columns()])

    # Every task sends most of the phrases again, so there are no more tasks than run at once.
    docs = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    # Dealt out by range and shard once, for the sums as for the automata.
    return (map_batches(docs, task, "lang string, part int, phrase binary, n bigint")
            .withColumn("shard", F.pmod(F.spark_partition_id(), F.lit(SHARDS)))
            .repartition("lang", "part", "shard")
            .groupBy("lang", "part", "shard", "phrase").agg(F.sum("n").alias("n"))
            .groupBy("lang", "part", "shard").applyInPandas(build, f"lang string, part int, {_AUTOMATON}"))


def _united(automata: DataFrame, least: int) -> DataFrame:
    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        found = CountAutomaton.union([CountAutomaton.of(row) for row in rows.itertuples()], least)
        return pd.DataFrame([{"lang": rows["lang"].iloc[0], "part": rows["part"].iloc[0]} | found.columns()])

    return automata.groupBy("lang", "part").applyInPandas(unite, f"lang string, part int, {_AUTOMATON}")


def phrase_parts(automata: DataFrame, parts: int) -> DataFrame:
    """``lang, phrase, a, k, l, r`` for every way to cut a phrase after its first ``k``
    words: occurrences of the phrase, of its first part and of the rest."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                counts, made = [0] * LONGEST, []
                for phrase, count in CountAutomaton.of(row).phrases():
                    counts[len(phrase) - 1] = count
                    made += [(row.lang, _part(phrase[k], parts), b" ".join(phrase).decode(), count, k, counts[k - 1])
                             for k in range(1, len(phrase))]
                yield pd.DataFrame(made, columns=["lang", "part", "phrase", "a", "k", "l"])

    def look_up(automaton: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
        if len(cuts):
            found = CountAutomaton.of(next(automaton.itertuples()))
            cuts["r"] = [found.count(phrase.encode().split(b" ")[k:]) for phrase, k in zip(cuts["phrase"], cuts["k"])]
        return cuts.reindex(columns=["lang", "phrase", "a", "k", "l", "r"])

    cuts = automata.mapInPandas(cut, "lang string, part int, phrase string, a bigint, k int, l bigint")
    return automata.groupBy("lang", "part").cogroup(cuts.groupBy("lang", "part")).applyInPandas(
        look_up, "lang string, phrase string, a bigint, k int, l bigint, r bigint")


def mine_phrases(docs: DataFrame, least: int = 30, inside: int = 80, best: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` phrases of each language.

    A phrase has 2 to 4 words between two marks of punctuation or line ends, and at least
    ``least`` occurrences ``a``. Cut in two, its parts occur ``l`` and ``r`` times; the
    score is the whole part of ``2000000 * a / (l + r)`` at the cut where that is lowest,
    the first one of equals. A phrase is left out when a longer one that holds it has at
    least ``inside`` hundredths of its occurrences. Equal scores are ranked by occurrences,
    then by phrase. ``n`` counts all words of the language.

    A missing language counts as ``und``, a missing text as empty. Repeated rows count each
    time, very long texts are read whole, and extra columns are ignored. Without documents
    there are no phrases."""
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("string").alias("text"))
    frequent = []
    for _ in range(LONGEST):
        frequent.append(_frequent(texts, least, frequent))
    merged = materialize(_united(_counted(texts, frequent, parts), least), "phrase-counts")

    cuts = phrase_parts(merged, parts)
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div cast(l + r as decimal(20, 0))")
    found = materialize(cuts.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "phrases")
    shorter = F.expr("""flatten(transform(sequence(2, size(words) - 1), n -> transform(
        sequence(1, size(words) - n + 1), i -> array_join(slice(words, i, n), ' '))))""")
    longer = (found.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 2)
              .select("lang", F.explode(shorter).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))
    totals = texts.groupBy("lang").agg(F.sum(words).cast("bigint").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longest").isNull() | (100 * F.col("longest") < inside * F.col("a")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
