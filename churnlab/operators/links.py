"""Following links from row to row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.session import stored


def chain_ends(links: DataFrame) -> DataFrame:
    """The end of every node's chain and the way to it: node, end, dist.

    ``links`` has one row per node: node, next (a node, or null at the end of a
    chain) and step, the length of the link.  Links form no cycle.

    Every round doubles the reach, so the rounds grow with the logarithm of the
    longest chain.  Nodes that know their end take no further part, which keeps
    a popular end from drawing all its chain into one join key.  Rounds are many,
    so their joins are merged in the tasks; broadcasts would add up on the driver.
    """
    at_end = F.col("next").isNull()
    state = stored(links.select(
        "node", F.coalesce("next", "node").alias("next"),
        F.when(at_end, 0).otherwise(F.col("step")).cast("bigint").alias("dist"), at_end.alias("done"),
    ))
    while not state.where("not done").isEmpty():
        hops = state.select(F.col("node").alias("next"), F.col("next").alias("further"), F.col("dist").alias("more"), F.col("done").alias("last"))
        moved = state.where("not done").join(hops.hint("merge"), "next").select(
            "node", F.col("further").alias("next"), (F.col("dist") + F.col("more")).alias("dist"), F.col("last").alias("done")
        )
        state = stored(state.where("done").union(moved))
    return state.select("node", F.col("next").alias("end"), "dist")
