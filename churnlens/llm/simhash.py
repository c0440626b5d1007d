"""Near-duplicates by SimHash fingerprints and deletion-variant signatures.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all
word shingles, so texts that share most shingles differ in few bits. To find all
pairs within ``d`` bits, fingerprints are cut into ``d // 2 + 1`` segments: one of
them then differs by at most one bit. For every bit of every segment one signature
is indexed, the segment without that bit, so such a pair meets in an equal signature.
Fingerprints that meet are compared in full.

Equal fingerprints are merged first. Where many different ones meet, a spanning tree
of their links is kept instead of all pairs, which joins the same documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.texts import column_bytes, map_batches
from churnlens.session import materialize

SEED = 42
PIECE = 1 << 15
BLOCK = 4096
SHORT_RUN = 16


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of the lower-cased words of a text over shingles of ``shingle`` words,
    repeats included. A shorter text is one shingle; without words it is 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(sizes) - 1
    begins = ends - sizes + 1
    width = min(shingle, len(words))
    count = len(words) - width + 1
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for first in range(0, count, PIECE):
        last = min(count, first + PIECE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
            begins[first:last].tolist(), ends[first + width - 1:last + width - 1].tolist())], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a bigint) for every row of ``docs``."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in column_bytes(batch, "text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", F.col("text").cast("string").alias("text")), task,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def signature_masks(bits: int) -> list[tuple[int, int]]:
    """For each of the 64 bits, the other bits of its segment as a mask, and how far
    these stand from the right end."""
    edges = [round(64 * k / (bits // 2 + 1)) for k in range(bits // 2 + 2)]
    return [((1 << high) - (1 << low) - (1 << bit), low)
            for low, high in zip(edges, edges[1:]) for bit in range(low, high)]


def tree_links(values: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints which a chain of near ones joins; each is
    compared only with those not yet reached."""
    links, rest = [], np.arange(len(values))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(values[rest] ^ values[one]) <= bits
            links += [(one, other) for other in rest[near]]
            reached += rest[near].tolist()
            rest = rest[~near]
    return links


def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int]]:
    """Rows sorted by signature, cut between signatures. Where one signature has more
    than ``BLOCK`` rows they come in numbered blocks; other cuts have number -1."""
    held = np.zeros((4, 0), dtype=np.int64)
    key, number = None, 0
    for batch in chain(batches, [None]):
        if batch is not None:
            fresh = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)])
            held = np.concatenate([held, fresh], axis=1)
        while held.shape[1]:
            if key is not None:
                same = (held[2:] == key).all(axis=0)
                own = len(same) if same.all() else int(same.argmin())
                if own == len(same) < BLOCK and batch is not None:
                    break
                own = min(own, BLOCK)
                if own:
                    yield held[:, :own], number
                held, number = held[:, own:], number + 1
                if own < BLOCK:
                    key = None
                continue
            changes = np.flatnonzero((held[2:] != held[2:, -1:]).any(axis=0))
            done = held.shape[1] if batch is None else changes[-1] + 1 if len(changes) else 0
            if done:
                yield held[:, :done], -1
                held = held[:, done:]
            elif held.shape[1] >= BLOCK:
                key, number = held[2:, :1].copy(), 0
            else:
                break


def near_links(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links ``a, b`` between the nodes of ``prints`` (``node, fingerprint``, each
    fingerprint once) that join all fingerprints at most ``bits`` bits apart.

    More than ``BLOCK`` fingerprints under one signature are cut into blocks, and
    every pair of blocks is compared in a task of its own, so no task holds more than
    two blocks of a signature."""
    masks = signature_masks(bits)
    signatures = (prints.select("node", "fingerprint", F.posexplode(F.array(*(
        F.struct(F.lit(m - (1 << 64) if m >> 63 else m).cast("bigint").alias("mask"), F.lit(low).alias("low"))
        for m, low in masks))).alias("slot", "cut"))
        .select("node", "fingerprint", "slot", F.col("fingerprint").bitwiseAND(F.col("cut.mask")).alias("part"))
        .repartition("slot", "part").sortWithinPartitions("part", "slot"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(a, b, slot=None, part=None, block=None, value=None) -> pa.RecordBatch:
            n = len(a)
            return pa.RecordBatch.from_arrays(
                [pa.nulls(n, kind) if x is None else pa.array(x, kind) for x, kind in
                 ((a, pa.int64()), (b, pa.int64()), (slot, pa.int32()), (part, pa.int64()), (block, pa.int32()),
                  (value, pa.int64()))], names=["a", "b", "slot", "part", "block", "fingerprint"])

        def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            node, value, slot, part = rows
            heads = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (slot[1:] != slot[:-1])]))
            sizes = np.diff(np.append(heads, len(node)))
            run = np.repeat(np.arange(len(heads)), sizes)
            small = sizes[run] <= SHORT_RUN
            for gap in range(1, min(SHORT_RUN, sizes.max())):
                near = (run[gap:] == run[:-gap]) & small[gap:]
                at = np.flatnonzero(near)
                at = at[np.bitwise_count(value[at] ^ value[at + gap]) <= bits]
                if len(at):
                    yield packed(node[at], node[at + gap])
            for k in np.flatnonzero(sizes > SHORT_RUN):
                own = slice(heads[k], heads[k] + sizes[k])
                links = np.array(tree_links(value[own], bits), dtype=np.int64).reshape(-1, 2)
                yield packed(node[own][links[:, 0]], node[own][links[:, 1]])

        for rows, block in sections(batches):
            yield from linked(rows)
            if block >= 0:
                yield packed(rows[0], None, rows[2], rows[3], np.full(rows.shape[1], block), rows[1])

    found = materialize(map_batches(signatures, task, "a bigint, b bigint, slot int, part bigint, block int, "
                                                      "fingerprint bigint"), "signature-links")
    blocks = found.where("b is null").drop("b")
    counts = blocks.groupBy("slot", "part").agg(F.max("block").alias("last"))
    pairs = (blocks.join(counts, ["slot", "part"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last")))).where("other <> block")
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        links = np.array(tree_links(rows["fingerprint"].to_numpy(), bits), dtype=np.int64).reshape(-1, 2)
        node = rows["a"].to_numpy()
        return pd.DataFrame({"a": node[links[:, 0]], "b": node[links[:, 1]]})

    crossed = pairs.groupBy("slot", "part", "low", "high").applyInPandas(across, "a bigint, b bigint")
    return found.where("b is not null").select("a", "b").unionByName(crossed)


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked; the
    component is the smallest ``doc_id`` that links reach. Missing and empty texts
    have fingerprint 0 and are linked like others. Repeated rows give equal rows. A
    row without ``doc_id`` is linked by its text; its component is missing if no
    document with the same fingerprint has an id. Extra columns are left out."""
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("node"))
    linked = connected_components(near_links(classes.where("node is not null"), bits))
    named = (classes.join(linked, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one document per group of
    near-duplicates: the one with the smallest ``doc_id``, once if it is repeated.
    Rows without a ``doc_id`` cannot be told apart and are all kept."""
    kept = near_duplicates(docs, shingle, bits).where("doc_id = component_id").select("doc_id")
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))
