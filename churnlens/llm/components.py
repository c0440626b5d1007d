"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``): the
    smallest node that it reaches.

    Alternates two rewiring steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Paths
    shorten fast, so a few steps suffice even for long chains. A node with very many
    links costs partial minima and a join that Spark can split, never one task. Each
    step is written to the shared folder, so a lost executor repeats one step only.
    Rows with a missing end are ignored."""
    edges = materialize(_normal(links.where("a is not null and b is not null")), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        wide = _rewired(both, larger=True)
        edges = materialize(_rewired(_normal(wide), larger=False), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _normal(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    nearest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(nearest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    kept = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _normal(kept.unionByName(nearest.select("a", F.col("least").alias("b"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head())
