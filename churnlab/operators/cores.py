"""Core numbers: how closely knit the part of a graph is to which a vertex belongs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.operators.graph import DEVELOPER, REPOSITORY, graph_vertices, named_edges
from churnlab.session import stored


def core_numbers(edges: DataFrame) -> DataFrame:
    """The core number of every vertex of the undirected graph with the distinct ``edges`` (a, b): node, core.

    A vertex starts with its number of neighbours.  In each round it takes the
    largest k such that k neighbours have at least k, and what no longer changes
    is the core number (Lü et al., 2016).  Neighbours are first counted by value,
    so the busiest vertex brings a few rows per round and not one per neighbour.
    """
    both = stored(edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a")))
    cores = stored(both.groupBy("node").agg(F.count(F.lit(1)).alias("core")))
    total = lambda rows: rows.agg(F.sum("core")).first()[0]
    before, now = None, total(cores)
    larger = Window.partitionBy("node").orderBy(F.col("value").desc())
    while now != before:
        own = cores.withColumnRenamed("core", "own")
        heard = both.join(cores.select(F.col("node").alias("other"), F.col("core").alias("value")), "other")
        counts = heard.join(own, "node").groupBy("node", F.least("value", "own").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        backed = counts.select("node", F.least("value", F.sum("n").over(larger)).alias("k"))
        cores = stored(backed.groupBy("node").agg(F.max("k").alias("core")))
        before, now = now, total(cores)
    return cores


def dev_repo_core_numbers(commits: DataFrame) -> DataFrame:
    """Core number of every developer and repository: kind, name, core (0 without an edge)."""
    named = lambda kind, name: F.concat(F.lit(f"{kind} "), F.col(name))
    cores = core_numbers(named_edges(commits).select(named(DEVELOPER, "developer").alias("a"), named(REPOSITORY, "repo").alias("b")))
    vertices = graph_vertices(commits).select("kind", "name", F.concat_ws(" ", "kind", "name").alias("node"))
    return vertices.join(cores, "node", "left").select("kind", "name", F.coalesce("core", F.lit(0)).cast("long").alias("core"))
