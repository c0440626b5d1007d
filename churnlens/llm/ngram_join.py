"""Near-duplicates by the exact overlap of their word n-grams.

A text is the set of its distinct n-grams. All texts follow one order of n-grams, common
ones first. Two sets that are similar enough share one of their last, rarest n-grams, so
sets meet in groups, one for each rare n-gram that several of them hold. Within a group
the ordered sets form a prefix tree: its branches are walked with the overlaps that all
their sets have in common with every other set, and a branch is left as soon as what
remains of it cannot reach the wanted overlap.

Sets that meet are first compared by small bitmaps, which rule out most that are not
similar and none that are. Only links that join further texts matter. So each set first goes to one group; n-grams
whose sets are joined by then are done, and only the others gather their sets again. A
group with many n-grams is cut into blocks, and every pair of blocks is compared."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.ngrams import HashFilter, distinct, hashed_texts, sequence_hashes
from churnlens.llm.texts import column_bytes, map_batches
from churnlens.session import materialize

CELL_BITS = 16
BLOCK = 1 << 19
QUICK_ROUNDS = 4


def ngram_set(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the distinct n-grams of hashed words; a shorter text is one n-gram, and
    one without words has none."""
    return distinct(sequence_hashes(words, min(length, len(words)))) if len(words) else words


def in_common_order(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """N-grams from the most to the least frequent cell of ``counts``, then by hash."""
    return grams[np.lexsort((grams, -counts[grams >> np.uint64(64 - CELL_BITS)]))]


def _sets(docs: DataFrame, task: Callable[[Iterator[tuple[pa.Array, list[np.ndarray]]]], Iterator[pa.RecordBatch]],
          length: int, schema: str) -> DataFrame:
    """``mapInArrow`` over batches of document ids and n-gram sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return task((batch.column(0), [ngram_set(words, length) for words in hashed_texts(column_bytes(batch, "text"))])
                    for batch in batches)

    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), run, schema)


def _node(grams: np.ndarray) -> int:
    """One number for a whole set."""
    return int(sequence_hashes(grams, 1).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0


def odd_cells(grams: np.ndarray) -> bytes:
    """A bit for each of at least as many cells as there are n-grams: whether an odd number
    of them falls there. Two sets differ in at least as many n-grams as these bits do."""
    cells = 1 << max(6, (len(grams) - 1).bit_length())
    counts = np.bincount(grams & np.uint64(cells - 1), minlength=cells)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def _measured(docs: DataFrame, length: int) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, n_shingles, node, odd`` of every row, equal sets having equal nodes, and
    how many n-grams fall into each cell of a table of fixed size."""
    def task(batches):
        cells = np.zeros(1 << CELL_BITS, dtype=np.int64)
        names = ["doc_id", "n_shingles", "node", "odd", "cell", "count"]
        kind = pa.int64()
        for ids, sets in batches:
            kind = ids.type
            if sets:
                cells += np.bincount(np.concatenate(sets) >> np.uint64(64 - CELL_BITS), minlength=len(cells))
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(map(len, sets), pa.int64()), pa.array(map(_node, sets), pa.int64()),
                 pa.array(map(odd_cells, sets), pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], names=names)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(used), kind), pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.int64()),
             pa.nulls(len(used), pa.binary()), pa.array(used, pa.int32()), pa.array(cells[used])], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = materialize(_sets(docs, task, length, f"doc_id {kind}, n_shingles bigint, node bigint, odd binary, cell int, "
                                                "count bigint"), "ngram-sets")
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    table = found.where("cell is not null").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts[table["cell"].to_numpy()] = table["count"].to_numpy()
    return found.where("cell is null").select("doc_id", "n_shingles", "node", "odd"), counts


def _meetings(docs: DataFrame, length: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``gram, node, size``: the rare n-grams that several different sets hold, with
    these sets. Each task names a set once, however many copies it reads."""
    def rare(batches):
        named = set()
        for _, sets in batches:
            grams, nodes, sizes = [], [], []
            for own in sets:
                node = _node(own)
                if len(own) and node not in named:
                    named.add(node)
                    last = len(own) - (percent * len(own) + 99) // 100 + 1
                    grams.append(in_common_order(own, counts)[-last:])
                    nodes += [node] * last
                    sizes += [len(own)] * last
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams or [np.zeros(0, np.uint64)]).view(np.int64)), pa.array(nodes, pa.int64()),
                 pa.array(sizes, pa.int64())], names=["gram", "node", "size"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by n-gram and set, one for each set of the n-grams with several."""
        held = np.zeros((3, 0), dtype=np.int64)
        met = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            gram, node, _ = rows
            fresh = np.append(True, (gram[1:] != gram[:-1]) | (node[1:] != node[:-1]))
            rows = rows[:, fresh]
            gram = rows[0]
            before = np.append(gram[:1] == met, gram[1:] == gram[:-1]).astype(bool)
            after = np.append(gram[1:] == gram[:-1], False)
            several = before | after
            done = rows[:, :-1][:, several[:-1]]
            held, met = rows[:, -1:], gram[-1] if before[-1] else None
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in done], names=["gram", "node", "size"])
        if met is not None:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["gram", "node", "size"])

    schema = "gram bigint, node bigint, size bigint"
    dealt = _sets(docs, rare, length, schema).repartition("gram").sortWithinPartitions("gram", "node")
    return materialize(map_batches(dealt, shared, schema), "ngram-meetings")


def may_be_similar(sizes: np.ndarray, odd: list[bytes], percent: int) -> np.ndarray:
    """Which sets have another one of the group whose size and ``odd_cells`` do not rule
    out that the two are similar. No similar pair is missed."""
    found = np.zeros(len(sizes), dtype=bool)
    width = np.array([len(bits) for bits in odd])
    for cells in np.unique(width):
        # Similar sets have as many cells, or one has twice as many; its halves are added.
        own = np.flatnonzero((width == cells) | (width == 2 * cells))
        bits = np.stack([np.frombuffer(odd[i], np.uint8).reshape(-1, cells) for i in own if width[i] == cells])[:, 0]
        wide = [np.bitwise_xor.reduce(np.frombuffer(odd[i], np.uint8).reshape(2, cells)) for i in own if width[i] > cells]
        rows = np.empty((len(own), cells), dtype=np.uint8)
        rows[width[own] == cells] = bits
        if wide:
            rows[width[own] > cells] = wide
        rows, size = rows.view(np.uint64), sizes[own]
        for i in range(len(own)):
            if not found[own[i]]:
                differ = np.bitwise_count(rows ^ rows[i]).sum(axis=1, dtype=np.int64)
                near = (100 + percent) * differ <= (100 - percent) * (size + size[i])
                near &= 100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])
                near[i] = False
                if near.any():
                    found[own[near]] = found[own[i]] = True
    return found


def _screened(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``gram, node, size`` of the sets that may be similar to another one they meet."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (gram, _, _), group in groupby(rows, key=lambda row: row[:3]):
            _, _, _, nodes, sizes, odd = zip(*group)
            if len(nodes) > 1:
                found = np.flatnonzero(may_be_similar(np.array(sizes), odd, percent))
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([gram] * len(found), pa.int64()), pa.array([nodes[i] for i in found], pa.int64()),
                         pa.array([sizes[i] for i in found], pa.int64())], names=["gram", "node", "size"])

    odd = sets.where("n_shingles > 0").groupBy("node").agg(F.first("odd").alias("odd"))
    dealt = (_in_pairs_of_blocks(meetings, _same_once(_groups(meetings))).join(odd, "node")
             .select("gram", "low", "high", "node", "size", "odd")
             .repartition("gram", "low", "high").sortWithinPartitions("gram", "low", "high"))
    found = map_batches(dealt, task, "gram bigint, node bigint, size bigint")
    return materialize(found.distinct(), "ngram-candidates")


def _groups(meetings: DataFrame) -> DataFrame:
    """Number of sets and of blocks of each n-gram, and a number for all its sets."""
    return meetings.groupBy("gram").agg(
        F.count("*").alias("sets"), F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"),
        F.bit_xor(F.xxhash64("node")).alias("who"))


def _same_once(grams: DataFrame) -> DataFrame:
    """One n-gram for each collection of sets: those that the same sets hold need one meeting."""
    return grams.groupBy("who", "sets", "blocks").agg(F.min("gram").alias("gram"))


def _block(turn: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(turn)), F.col("blocks")).cast("int")


def _in_pairs_of_blocks(meetings: DataFrame, grams: DataFrame) -> DataFrame:
    """Rows for every pair ``low, high`` of blocks that a set belongs to."""
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("block"))))
    return (meetings.join(grams, "gram").withColumn("block", _block(-1)).withColumn("other", other)
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))


def _members(docs: DataFrame, length: int, counts: np.ndarray, wanted: HashFilter) -> DataFrame:
    """``node, grams`` in the common order, once for each set that may meet another."""
    def task(batches):
        named = set()
        for _, sets in batches:
            nodes = np.array([_node(own) for own in sets], dtype=np.int64)
            rows = []
            for i in np.flatnonzero(wanted.holds(nodes.view(np.uint64))):
                if len(sets[i]) and nodes[i] not in named:
                    named.add(nodes[i])
                    rows.append(i)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[rows]), pa.array([in_common_order(sets[i], counts).view(np.int64) for i in rows],
                                                 pa.list_(pa.int64()))], names=["node", "grams"])

    found = _sets(docs, task, length, "node bigint, grams array<bigint>")
    return materialize(found.dropDuplicates(["node"]), "ngram-members")


def tree_links(sets: list[np.ndarray], percent: int, counts: np.ndarray,
               joined: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all sets which a chain of similar ones joins.

    The sets are in the common order. Two are similar when their intersection has at
    least ``percent`` hundredths of their union. Sets with equal numbers in ``joined`` are
    known to be joined and are not compared."""
    sizes = np.array([len(own) for own in sets])
    flat = np.concatenate(sets)
    grams = in_common_order(distinct(flat), counts)
    by_hash = np.argsort(grams)
    rank = by_hash[np.searchsorted(grams, flat, sorter=by_hash)]
    paths = np.split(rank, np.cumsum(sizes)[:-1])
    order = np.array(sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes()))
    place = np.argsort(order)
    group = np.arange(len(sets)) if joined is None else np.unique(joined, return_inverse=True)[1]
    paths, sizes, group, owner = [paths[i] for i in order], sizes[order], group[order], np.repeat(place, sizes)
    by_rank = np.argsort(rank, kind="stable")
    holders, starts = owner[by_rank], np.searchsorted(rank[by_rank], np.arange(len(grams) + 1))
    several = np.diff(starts) > 1
    common = [0, *map(_shared_start, paths, paths[1:]), 0]

    links = []
    branches = [(0, len(paths), 0, np.arange(len(paths)), np.zeros(len(paths), dtype=np.int64))]
    while branches:
        low, high, depth, others, overlap = branches.pop()
        if (group[low:high] == group[low]).all() and (group[others] == group[low]).all():
            continue
        end = len(paths[low]) if high - low == 1 else min(common[low + 1:high])
        passed = paths[low][depth:end]
        passed = passed[several[passed]]
        if len(passed):
            met = np.concatenate([holders[starts[gram]:starts[gram + 1]] for gram in passed])
            overlap = overlap + np.bincount(met, minlength=len(paths))[others]
        own = sizes[low:high]
        possible = overlap + np.minimum(own.max() - end, sizes[others] - overlap)
        near = (100 + percent) * possible >= percent * (own.min() + sizes[others])
        others, overlap = others[near], overlap[near]
        if high - low == 1:
            for other in others:
                if group[other] != group[low]:
                    links.append((int(order[low]), int(order[other])))
                    group[group == group[other]] = group[low]
            continue
        first = low
        for at in range(low + 1, high + 1):
            if at == high or common[at] == end:
                # Later branches look back at earlier ones, so each pair is met once.
                earlier = others < at
                branches.append((first, at, end, others[earlier], overlap[earlier]))
                first = at
    return links


def _shared_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _compared(groups: DataFrame, members: DataFrame, percent: int, counts: np.ndarray) -> DataFrame:
    """Links ``a, b`` between the sets of each group (``gram, low, high, node, joined``)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            grams = batch.column(5)
            flat, ends = grams.flatten().to_numpy().view(np.uint64), grams.offsets.to_numpy() - grams.offsets[0].as_py()
            keys = zip(*(batch.column(i).to_pylist() for i in range(5)))
            yield from ((key[:3], key[3], key[4], flat[a:b]) for key, a, b in zip(keys, ends, ends[1:]))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows(batches), key=lambda row: row[0]):
            _, nodes, joined, sets = zip(*group)
            if len(set(joined)) > 1:
                links = tree_links(list(sets), percent, counts, np.array(joined))
                yield pa.RecordBatch.from_arrays([pa.array([nodes[a] for a, _ in links], pa.int64()),
                                                  pa.array([nodes[b] for _, b in links], pa.int64())], names=["a", "b"])

    gathered = (groups.join(members, "node").select("gram", "low", "high", "node", "joined", "grams")
                .repartition("gram", "low", "high").sortWithinPartitions("gram", "low", "high"))
    return materialize(map_batches(gathered, task, "a bigint, b bigint"), "ngram-links")


def similar_sets(docs: DataFrame, sets: DataFrame, length: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``node, component`` of every set that is joined with another one.

    Quick rounds send each set to one group, and are repeated while large groups remain
    that their blocks kept apart; the last round compares all that is left."""
    meetings = _screened(_meetings(docs, length, percent, counts), sets, percent)
    members = _members(docs, length, counts, HashFilter(meetings, "node"))
    links, joined = None, None
    for turn in count():
        met = meetings.withColumn("joined", F.col("node")) if joined is None else (
            meetings.join(joined, "node", "left").withColumn("joined", F.coalesce("component", "node")))
        several = met.groupBy("gram").agg(F.min("joined").alias("first"), F.max("joined").alias("last")).where("first < last")
        met = materialize(met.join(several, "gram", "left_semi").select("gram", "node", "size", "joined"), "open-ngrams")
        grams = _groups(met)
        most = grams.agg(F.max("blocks")).head()[0]
        if joined is not None and most is None:
            return joined
        quick = turn == 0 or turn < QUICK_ROUNDS and most > 1
        if quick:
            groups = (met.join(grams, "gram").groupBy("node", "joined")
                      .agg(F.max(F.struct("sets", "gram", "blocks")).alias("most"))
                      .select("node", "joined", "most.gram", "most.blocks")
                      .withColumn("low", _block(turn)).withColumn("high", F.col("low")))
        else:
            groups = _in_pairs_of_blocks(met, _same_once(grams))
        found = _compared(groups.select("gram", "low", "high", "node", "joined"), members, percent, counts)
        links = found if links is None else links.unionByName(found)
        joined = connected_components(links)
        if not quick:
            return joined


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when the intersection of their sets of word n-grams has at least
    ``percent`` hundredths of the union; the component is the smallest ``doc_id`` that
    links reach. Missing and empty texts have no n-grams and stay alone. Repeated rows give
    equal rows. A row without ``doc_id`` is linked by its text; its component is missing if
    no document that it reaches has an id. Very long texts are compared whole. Extra columns
    are left out. N-grams and sets are told apart by 64-bit hashes."""
    sets, counts = _measured(docs, length)
    joined = similar_sets(docs, sets, length, percent, counts)
    classes = (sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
               .join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = classes.groupBy("component").agg(F.min("least").alias("smallest"))
    named = classes.join(smallest, "component").select("node", "smallest")
    alone = F.col("n_shingles") == 0
    return (sets.join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")))
