"""The developer-repository graph and algorithms over it.

Vertices are committers (kind ``developer``) and repositories ``OWNER/NAME``
(kind ``repository``); an edge joins a committer to a repository they
committed to.  Vertex ids are derived from the name (see
``churnlab.functions.ids``), so the same graph gets the same ids in every
run and the tables can be joined with graphs built elsewhere.

Iterative algorithms (components, PageRank) run as a loop of DataFrame
joins and aggregations; each round's state is checkpointed to the shared
checkpoint folder every few rounds, so the lineage stays short and a lost
executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.ids import vertex_id
from churnlab.functions.urls import repo_full_name
from churnlab.session import checkpointed

DEVELOPER = "developer"
REPOSITORY = "repository"


def named_edges(commits: DataFrame) -> DataFrame:
    """Distinct (developer, repo) name pairs that occur on some row."""
    return (
        commits.select(
            F.col("commit.committer.name").alias("developer"), repo_full_name(F.col("url")).alias("repo")
        )
        .where(F.col("developer").isNotNull() & F.col("repo").isNotNull())
        .distinct()
    )


def graph_vertices(commits: DataFrame) -> DataFrame:
    """One vertex per distinct committer name and per distinct OWNER/NAME: id, name, kind."""
    both = commits.select(
        F.explode(
            F.array(
                F.struct(F.col("commit.committer.name").alias("name"), F.lit(DEVELOPER).alias("kind")),
                F.struct(repo_full_name(F.col("url")).alias("name"), F.lit(REPOSITORY).alias("kind")),
            )
        ).alias("v")
    ).select("v.name", "v.kind")
    distinct = both.where(F.col("name").isNotNull()).distinct()
    return distinct.select(vertex_id(F.col("name")).alias("id"), "name", "kind")


def graph_edges(commits: DataFrame) -> DataFrame:
    """Directed committer -> repository edges labelled ``commit``, one per distinct pair."""
    return named_edges(commits).select(
        vertex_id(F.col("developer")).alias("src"),
        vertex_id(F.col("repo")).alias("dst"),
        F.lit("commit").alias("relation"),
    )


def export_graph(commits: DataFrame, out_dir: str) -> DataFrame:
    """Write the vertex and edge tables below ``out_dir`` and return the named edges.

    ``out_dir/vertices`` holds (id, name, kind) and ``out_dir/edges`` holds
    (src, dst, relation), both parquet; neither may exist yet.  The returned
    DataFrame reads the written tables back: one row per edge with developer,
    repo, src, dst.
    """
    spark = commits.sparkSession
    graph_vertices(commits).write.parquet(f"{out_dir}/vertices")
    graph_edges(commits).write.parquet(f"{out_dir}/edges")
    vertices = spark.read.parquet(f"{out_dir}/vertices")
    edges = spark.read.parquet(f"{out_dir}/edges")
    devs = vertices.where(F.col("kind") == DEVELOPER).select(F.col("id").alias("src"), F.col("name").alias("developer"))
    repos = vertices.where(F.col("kind") == REPOSITORY).select(F.col("id").alias("dst"), F.col("name").alias("repo"))
    return edges.join(devs, "src").join(repos, "dst").select("developer", "repo", "src", "dst")


def _keyed_vertices(commits: DataFrame) -> DataFrame:
    """Vertices with ``node``: a label unique per (kind, name) that orders by id first."""
    v = graph_vertices(commits)
    return v.withColumn("node", F.struct(F.col("id"), F.col("kind"), F.col("name")))


def _keyed_edges(commits: DataFrame) -> DataFrame:
    e = named_edges(commits)
    dev = F.struct(vertex_id(F.col("developer")).alias("id"), F.lit(DEVELOPER).alias("kind"), F.col("developer").alias("name"))
    repo = F.struct(vertex_id(F.col("repo")).alias("id"), F.lit(REPOSITORY).alias("kind"), F.col("repo").alias("name"))
    return e.select(dev.alias("a"), repo.alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  This is the
    alternating large-star / small-star contraction of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014): each round
    is two aggregations and two joins, and the number of rounds grows with
    the logarithm of the component size, not its diameter.  Returns
    (node, component).
    """
    current = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")
    ).distinct()
    current = checkpointed(current)
    while True:
        # Large star: every neighbour larger than u attaches to the smallest
        # node around u.
        both = current.select("u", "v").union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Small star: every node no larger than u, and u itself, attaches to
        # the smallest of them.
        oriented = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        low2 = oriented.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        small = (
            oriented.join(low2, "u")
            .select(F.col("v").alias("x"), F.col("m").alias("y"))
            .union(low2.select(F.col("u").alias("x"), F.col("m").alias("y")))
            .where(F.col("x") != F.col("y"))
            .select(F.greatest("x", "y").alias("v"), F.least("x", "y").alias("u"))
            .select("u", "v")
            .distinct()
        )
        small = checkpointed(small)
        changed = small.exceptAll(current).limit(1).count() + current.exceptAll(small).limit(1).count()
        current = small
        if changed == 0:
            break
    # In a converged star every edge joins a node to its component's minimum.
    members = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    roots = current.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.union(roots).groupBy("node").agg(F.min("component").alias("component"))


def repo_graph_components(commits: DataFrame) -> DataFrame:
    """Every vertex with the smallest id of its connected component (edges undirected)."""
    vertices = _keyed_vertices(commits)
    labels = connected_components(_keyed_edges(commits))
    joined = vertices.join(labels, "node", "left")
    return joined.select(
        "kind", "name", "id", F.coalesce(F.col("component.id"), F.col("id")).alias("component")
    )


def dev_repo_pagerank(
    commits: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    rounds_per_job: int = 8,
) -> DataFrame:
    """PageRank on the undirected developer-repository graph.

    With N vertices, deg(v) distinct neighbours and D the total rank of
    isolated vertices, the ranks are the fixed point of
    r(v) = (1 - d)/N + d * (D/N + sum over neighbours u of r(u)/deg(u)).

    Every isolated vertex has the same rank rho at the fixed point, with
    rho = (1 - d) / (N - d * N0) for N0 isolated vertices, so D is known up
    front and the system is r = rho + d * W r, where W (the random-walk
    matrix of an undirected graph) has real eigenvalues in [-1, 1].  That
    lets Chebyshev semi-iteration (Golub and Varga, 1961) replace plain
    power iteration: the error shrinks by about 0.56 per round instead of
    0.85, so a quarter as many rounds reach the same precision.

    Each round is one join and one aggregation; rounds are chained
    ``rounds_per_job`` at a time into one Spark job and then written to the
    checkpoint folder.  Iteration stops when no rank moved by more than
    ``tolerance / N`` in the last round.
    """
    vertices = _keyed_vertices(commits).select("node", "kind", "name")
    e = _keyed_edges(commits)
    arcs = e.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        e.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    degrees = arcs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = vertices.join(degrees.withColumnRenamed("src", "node"), "node", "left").fillna(0, subset=["deg"])
    nodes = checkpointed(nodes.select("node", "kind", "name", "deg"))
    n, n_isolated = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("deg") == 0)).first()
    if n == 0:
        return nodes.select("kind", "name", F.lit(None).cast("double").alias("rank"))
    rho = (1.0 - damping) / (n - damping * n_isolated)
    # Every node also gets a zero-weight arc to itself that carries its own
    # degree and its last two iterates, so a round reads the previous ranks
    # once.
    carriers = arcs.join(degrees, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("deg")).alias("share"), F.lit(False).alias("own")
    ).union(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0), F.lit(True)))
    carriers = checkpointed(carriers)
    start = F.when(F.col("deg") == 0, F.lit(rho)).otherwise(F.lit(1.0 / n))
    ranks = nodes.select("node", "deg", start.alias("rank"), start.alias("old"))
    omega = 1.0
    done = 0
    while True:
        for _ in range(rounds_per_job):
            done += 1
            omega = 1.0 if done == 1 else (
                1.0 / (1.0 - damping**2 / 2.0) if done == 2 else 1.0 / (1.0 - damping**2 * omega / 4.0)
            )
            side = ranks.select(F.col("node").alias("src"), "deg", "rank", "old")
            messages = carriers.join(side, "src")
            stepped = F.lit(rho) + F.lit(damping) * F.sum(F.col("rank") * F.col("share"))
            before = F.max(F.when(F.col("own"), F.col("old")))
            ranks = messages.groupBy(F.col("dst").alias("node")).agg(
                F.max(F.when(F.col("own"), F.col("deg"))).alias("deg"),
                (F.lit(omega) * (stepped - before) + before).alias("rank"),
                F.max(F.when(F.col("own"), F.col("rank"))).alias("old"),
            )
        ranks = checkpointed(ranks)
        delta = ranks.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        if delta is None or delta < tolerance / n:
            break
    return nodes.join(ranks.select("node", "rank"), "node").select("kind", "name", "rank")
