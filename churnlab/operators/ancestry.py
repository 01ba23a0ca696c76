"""Generation numbers of commits: the longest parent chain back to a root.

depth(c) = 0 for a commit without parents in the data, otherwise
1 + max depth(parent).  Histories are long chains with occasional merges, so
one round per level, or even per merge, would take as many rounds as the
history is deep.  Instead:

1. commits with exactly one known parent are folded into their chain, up to
   the nearest ancestor that is a root or a merge (its anchor);
2. every merge follows one parent, at first the latest by date, which makes
   the anchors a forest whose depths take few rounds.  Merges with a deeper
   parent then switch to it, until none has one;
3. depth(c) = depth(anchor(c)) + distance(c).

A merge only switches to a strictly deeper parent, so depths never shrink and
the loop ends; then every merge follows its deepest parent.

All joins are merged in the tasks: over so many rounds, broadcasts of even small
tables would send the driver more than the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.links import chain_ends
from churnlab.session import stored


def commit_ancestry_depth(commits: DataFrame) -> DataFrame:
    """One row per distinct sha: sha, depth."""
    dates = stored(commits.where("sha is not null").groupBy("sha").agg(F.min("commit.committer.date").alias("date")))
    links = stored(
        commits.select("sha", F.explode("parents.sha").alias("parent")).distinct()
        .join(dates.withColumnRenamed("sha", "parent").hint("merge"), "parent")
    )
    parents = links.groupBy("sha").agg(F.count(F.lit(1)).alias("k"), F.min("parent").alias("only"))
    chains = chain_ends(dates.join(parents.hint("merge"), "sha", "left").select(
        F.col("sha").alias("node"), F.when(F.col("k") == 1, F.col("only")).alias("next"), F.lit(1).alias("step")
    ))

    merges = parents.where("k > 1").select("sha")
    ways = stored(
        links.join(merges.hint("merge"), "sha", "left_semi").join(chains.withColumnRenamed("node", "parent").hint("merge"), "parent")
        .select(F.col("sha").alias("node"), F.col("end").alias("next"), (F.col("dist") + 1).alias("step"), "date")
    )
    followed = ways.groupBy("node").agg(F.max_by(F.struct("next", "step"), F.struct("date", "step", "next")).alias("way"))
    anchors = chains.where("node = end").select("node")
    while True:
        forest = anchors.join(followed.hint("merge"), "node", "left").select("node", "way.next", "way.step")
        depths = chain_ends(forest).select("node", F.col("dist").alias("depth"))
        offers = ways.join(depths.withColumnRenamed("node", "next").hint("merge"), "next").groupBy("node").agg(
            F.max(F.struct((F.col("depth") + F.col("step")).alias("depth"), "next", "step")).alias("way")
        )
        choices = stored(offers.join(depths.hint("merge"), "node").select("node", "way", (F.col("way.depth") > F.col("depth")).alias("deeper")))
        if choices.where("deeper").isEmpty():
            break
        followed = choices.select("node", F.struct("way.next", "way.step").alias("way"))

    return chains.join(depths.withColumnRenamed("node", "end").hint("merge"), "end").select(F.col("node").alias("sha"), (F.col("depth") + F.col("dist")).alias("depth"))
