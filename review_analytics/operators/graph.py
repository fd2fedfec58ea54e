"""Friend-graph algorithms as iterated DataFrame joins and aggregations.

Both algorithms keep one row per node or edge; each round is a join and a
grouped reduction (``min`` or ``sum``), combined map-side, so a user with a
friend list far longer than anyone else's is reduced inside each task. The
round's table (edges for components, ranks for PageRank) is written to the
shared checkpoint folder, which cuts the lineage and lets a lost
executor's work be read back instead of recomputed from the first round.
The driver only sees one number per round, to decide whether to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_analytics.operators.joins import skew_join
from review_analytics.workdir import shared_root, stored


def friend_edges(users: DataFrame, node: str = "user_id", friends: str = "friends") -> DataFrame:
    """Directed ``src, dst`` edges: each distinct friends entry that is another known user."""
    nodes = users.select(F.col(node).alias("dst"))
    listed = users.select(F.col(node).alias("src"), F.explode(F.array_distinct(F.col(friends))).alias("dst"))
    return (
        listed.where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
        .join(nodes, "dst", "left_semi")
        .select("src", "dst")
        .distinct()
    )


def _ends(edges: DataFrame) -> DataFrame:
    """``id, other``: each edge as seen from both of its nodes."""
    both = F.array(F.struct(F.col("high").alias("id"), F.col("low").alias("other")), F.struct(F.col("low").alias("id"), F.col("high").alias("other")))
    return edges.select(F.inline(both))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest id of the node's neighbourhood."""
    smallest = _ends(edges).groupBy(F.col("id").alias("low")).agg(F.least("id", F.min("other")).alias("least"))
    return skew_join(edges, smallest, "low").select("high", F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    pairs = F.array(*[F.struct(F.col(c).alias("high"), F.col("least").alias("low")) for c in ("high", "low")])
    return skew_join(edges, smallest, "high").select(F.inline(pairs)).where("high > low").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other one, so that each component is a star around its smallest id."""
    nodes = _ends(edges).groupBy("id").agg(F.min("other").alias("least"), F.max("other").alias("most"))
    return nodes.where("least < id AND least < most").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "user_id") -> DataFrame:
    """``<node>, component, size``: component is the smallest node id of its connected component.

    Edges are taken as undirected. Alternating large-star and small-star
    rounds (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014) rewire the edges until every component is a star around its
    smallest id; that takes O(log^2 n) rounds even for long chains. Each
    edge is kept once, from its larger node to its smaller one. A star is a
    grouped ``min`` (combined map-side) and a join, and the edge table is
    written after each round, which keeps every round's plan small.
    """
    ordered = edges.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    current = stored(ordered.distinct(), "edges")
    while not _are_stars(current):
        current = stored(_small_star(_large_star(current)), "edges")
    centre = current.select(F.col("high").alias("id"), F.col("low").alias("nearest"))
    labels = (
        nodes.select(F.col(node).alias("id"))
        .join(centre, "id", "left")
        .select("id", F.least(F.col("id"), F.coalesce("nearest", "id")).alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return skew_join(labels, sizes, "label").select(F.col("id").alias(node), F.col("label").alias("component"), "size")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    node: str = "user_id",
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """``<node>, rank``: the stationary PageRank, ranks summing to 1.

    rank(u) = (1-d)/N + d * (sum over edges v->u of rank(v)/outdeg(v) + D/N),
    with D the rank held by nodes without out-edges. Iterates until the
    largest relative change of any rank is below ``tolerance``; the error
    left is then below ``tolerance * d / (1 - d)`` relative.
    """
    shared_root(nodes.sparkSession)
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    info = (
        nodes.select(F.col(node).alias("id"))
        .join(out_degree.withColumnRenamed("src", "id"), "id", "left")
        .checkpoint()
    )
    n = info.count()
    if n == 0:
        return nodes.select(F.col(node), F.lit(None).cast("double").alias("rank")).limit(0)
    edges = edges.select("src", "dst").checkpoint()
    ranks = info.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.where(F.col("outdeg").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    while True:
        shares = ranks.where(F.col("outdeg").isNotNull()).select(
            F.col("id").alias("src"), (F.col("rank") / F.col("outdeg")).alias("share")
        )
        received = edges.join(shares, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("received"))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = ranks.join(received, "id", "left").select(
            "id",
            "outdeg",
            (F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("previous"),
        )
        # The previous ranks feed a round twice (shares and the join), so an
        # uncut plan would double in size every round.
        updated = updated.checkpoint()
        stats = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
            F.coalesce(F.sum(F.when(F.col("outdeg").isNull(), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = updated.drop("previous")
        dangling = stats["dangling"]
        if stats["change"] < tolerance:
            break
    return ranks.select(F.col("id").alias(node), "rank")
