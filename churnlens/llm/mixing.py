"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a random but fixed order. A document's
virtual finish time is the number of words its source has sent up to and with it,
divided by the source's target. Sorting all documents by this time interleaves the
sources in proportion to their targets at every point of the mix, and the mix ends
where the total budget is spent. A source whose target exceeds its size is sent again
from its start.

Running sums never gather a source or the whole mix in one task: rows are dealt into
ranges of their sort key, the ranges' sums are added up, and only then are rows summed
within their range. The number of ranges is the root of the number of rows, so neither
the list of ranges nor a single range grows as fast as the table."""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.texts import WORD
from churnlens.session import materialize


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], most: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` a source.

    Sources in order of their names, a missing one last, take ``weights`` in turn and
    share the sum of all sizes. A target stops at ``most`` times its source's size; the
    excess goes to the other sources by weight, until none is above. That is the level
    L at which the sum of min(most * size, L * weight) is the total: sources are filled
    in order of cap by weight, and L is what is left by weight at the first source that
    it does not fill."""
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    table = F.array(*(F.lit(float(w)) for w in weights))
    weighted = (ranked.withColumn("weight", F.get(table, (F.col("place") % len(weights)).cast("int")))
                .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    filling = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.select("*", (left / F.sum("weight").over(after)).alias("level"),
                             F.row_number().over(filling).alias("filled"))
    enough = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("filled", "level"))
    reached = F.min(enough).over(everything)["level"]
    return (levels.withColumn("reached", reached)
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("reached") * F.col("weight"), F.col("cap"))).alias("target")))


def queue_order(seed: int) -> Column:
    """A document's random but fixed place in its source."""
    return F.xxhash64("doc_id", F.col("text").cast("string"), F.lit(seed))


def finish_time(repeat: Column) -> Column:
    """Virtual time at which the given repeat of a document has been sent."""
    return F.coalesce(F.try_divide(repeat * F.col("source_size") + F.col("sent"), F.col("target")), F.lit(0.0))


def fair_queue(docs: DataFrame, weights: list[float], most: int = 3, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, turn, source_size, target, finish, copies`` for every
    row of ``docs``: its size in words, its first finish time and how often the mix
    takes it, at most ``most`` times.

    The order within a source follows a hash of ``doc_id`` and text, so reruns agree.
    Missing and empty texts have size 0: they cost nothing and are taken when their
    turn comes. A missing source is a source of its own. Repeated rows are taken as
    separate documents. Extra columns are left out."""
    rows = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                                   word_count(F.col("text")).alias("size"), queue_order(seed).alias("turn")), "mix-sizes")
    ranges = isqrt(rows.count()) + 1
    ranged = rows.withColumn("range", F.floor(F.col("turn") / F.lit(2.0 ** 64 / ranges)))
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most)

    def same(one: str, other: str, *names: str) -> list[Column]:
        return [F.col(f"{one}.{name}").eqNullSafe(F.col(f"{other}.{name}")) for name in names]

    placed = (ranged.alias("r").join(starts.alias("s"), same("r", "s", "source", "range"))
              .join(targets.alias("t"), same("r", "t", "source"))
              .select("r.*", "s.start", "t.source_size", "t.target"))
    within = (Window.partitionBy("source", "range").orderBy("turn", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    queue = materialize(placed.withColumn("sent", F.col("start") + F.sum("size").over(within))
                        .withColumn("finish", finish_time(F.lit(0))).drop("range", "start"), "mix-queue")

    last_time, last_turn = end_of_budget(queue, most, ranges)
    last = F.struct(F.lit(last_time).cast("double"), F.lit(last_turn).cast("bigint"))
    taken = [F.when(F.struct(finish_time(F.lit(k)), F.col("turn")) <= last, 1).otherwise(0) for k in range(most)]
    return queue.withColumn("copies", reduce(Column.__add__, taken)).drop("sent")


def end_of_budget(queue: DataFrame, most: int, ranges: int) -> tuple[float, int]:
    """Finish time and turn of the last document that the total size pays for, with
    all repeats of all sources sorted by both.

    Sizes are summed by ranges of finish time first; only the range in which the budget
    ends is sorted. Documents that finish after twice the planned end are one range."""
    repeats = queue.select("size", "turn", F.explode(F.array(*(finish_time(F.lit(k)) for k in range(most)))).alias("time"))
    timed = repeats.withColumn("slot", F.floor(F.least("time", F.lit(2.0)) * ranges))
    budget = queue.agg(F.coalesce(F.sum("size"), F.lit(0))).head()[0]
    running = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    slots = timed.groupBy("slot").agg(F.sum("size").alias("slot_size")).withColumn("spent", F.sum("slot_size").over(running))
    ending = slots.where(F.col("spent") >= budget).orderBy("slot").select("slot", F.col("spent") - F.col("slot_size")).head()
    if ending is None:
        return 0.0, 0
    slot, spent = ending
    in_order = Window.orderBy("time", "turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    paid = (timed.where(F.col("slot") == slot).withColumn("spent", F.sum("size").over(in_order) + spent)
            .where(F.col("spent") <= budget).agg(F.max(F.struct("time", "turn")).alias("last")).head()["last"])
    return (paid["time"], paid["turn"]) if paid else (slot / ranges, -(1 << 63))


def mix(docs: DataFrame, weights: list[float], most: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs`` that it takes, each as often as it takes
    it, range-sorted by ``mix_time``, their finish time. All columns are kept; a column
    of that name is replaced."""
    queue = (fair_queue(docs, weights, most, seed).where("copies > 0").groupBy("doc_id", "turn")
             .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"), F.min("finish").alias("finish"),
                  F.first("source_size").alias("source_size"), F.first("target").alias("target")))
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                        F.col("doc_id"), queue_order(seed).alias("turn"))
    joined = (whole.alias("d").join(queue.alias("q"), F.col("d.doc_id").eqNullSafe(F.col("q.doc_id"))
                                    & (F.col("d.turn") == F.col("q.turn")))
              .select("d.row", "d.doc_id", "d.turn", "q.copies", "q.rows", "q.finish", "q.source_size", "q.target"))
    number = F.row_number().over(Window.partitionBy("doc_id", "turn").orderBy("turn"))
    share = F.floor(F.col("copies") / F.col("rows")) + F.when(number <= F.col("copies") % F.col("rows"), 1).otherwise(0)
    lap = F.coalesce(F.try_divide(F.col("source_size"), F.col("target")), F.lit(0.0))
    sent = (joined.withColumn("share", share).where("share > 0")
            .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.col("share").cast("int") - 1)))
            .withColumn("mix_time", F.col("finish") + F.col("repeat") * lap))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "mix_time"]
    return (sent.select(*kept, "mix_time", F.col("turn").alias("mix_turn")).repartitionByRange("mix_time", "mix_turn")
            .sortWithinPartitions("mix_time", "mix_turn").drop("mix_turn"))
