"""Connected components of large graphs, and closeness to chosen nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted
from tradelens.workspace import shared_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every neighbour larger than a node to the smallest member of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them; needs a > b in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a_col: str = "a", b_col: str = "b") -> DataFrame:
    """(node, component): each node of an edge with the smallest node it is connected to.

    Every round ties neighbourhoods to their smallest node, from above and then from below,
    so path lengths shrink by a constant factor and the number of rounds grows with the
    logarithm of the longest path. Rounds end only when no edge changes. All steps are grouped
    minima and joins, which Spark can split when one node has very many edges. Each round's
    edges are checkpointed into spark.checkpoint.dir. Edges with a NULL end are ignored; a node
    linked only to itself is its own component.
    """
    shared_folder(edges.sparkSession)
    edges = edges.select(quoted(a_col).alias("x"), quoted(b_col).alias("y")).where("x is not null and y is not null")
    pairs = edges.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    stars, before = pairs.where("a != b"), None
    while (now := _signature(stars)) != before and now[0]:
        stars, before = _small_star(_large_star(stars)).checkpoint(), now
    roots = pairs.select(F.col("b").alias("node")).distinct().join(stars.select(F.col("a").alias("node")), "node", "left_anti")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def bipartite_components(edges: DataFrame, node_col: str, via_col: str) -> DataFrame:
    """(node, component) where component is the smallest node linked to it through shared vias.

    Two nodes are linked when they share a via value; components are the transitive
    closure. Each node is tied to the smallest node of its vias only, so a via shared by very
    many nodes never forms pairs. Rows with a NULL node or via are ignored.
    """
    e = (edges.select(quoted(node_col).alias("node"), quoted(via_col).alias("via"))
         .where("node is not null and via is not null").distinct())
    hubs = e.groupBy("via").agg(F.min("node").alias("hub"))
    return connected_components(e.join(hubs, "via"), "node", "hub").withColumnRenamed("node", node_col)


def closeness_to_seeds(edges: DataFrame, seeds: DataFrame, node_col: str, via_col: str,
                       damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """(node, score, hops): how close each node that a path joins to a seed is to all seeds.

    A random walk steps from nodes to their vias and back, each time along any edge alike, and
    with probability 1 - damping starts again at a random seed. A node's score is the
    probability to find the walk there; hops counts the vias on the shortest path from a seed.
    Repeated edges count once, rows with a NULL end or seed are ignored, and a seed without
    edges keeps its share of the starts. Without seeds there are no rows.

    Two steps of the walk, from nodes to nodes, have eigenvalues between 0 and 1, so Chebyshev
    iteration settles the linear system in about 20 rounds where the walk itself needs over
    100. Scores miss the exact solution by at most `tolerance` in total. Rounds go on until they
    reach no further node. A round passes sums along the edges, so a via of very many nodes
    never forms pairs, and nodes that no seed reaches take no part.
    """
    shared_folder(edges.sparkSession)
    # Vias can be long texts. A digest stands for each of them, and then a number, as rounds move them again and again.
    digest = F.unhex(F.md5(quoted(via_col).cast("string").cast("binary")))
    pairs = (edges.select(quoted(node_col).alias("node"), digest.alias("text"))
             .where("node is not null and text is not null").distinct().checkpoint())
    sizes = pairs.groupBy("text").agg(F.count("*").alias("n_nodes")).withColumn("via", F.monotonically_increasing_id()).checkpoint()
    sized = pairs.join(sizes, "text").drop("text")
    # A via of one node leads back to it, so these edges shrink to one share per node.
    nodes = sized.groupBy("node").agg(F.count("*").alias("n_vias"), (F.count_if(F.col("n_nodes") == 1) / F.count("*")).alias("back"))
    links = sized.where("n_nodes > 1").join(nodes, "node").checkpoint()
    starts = seeds.select(quoted(node_col).alias("node")).where("node is not null").distinct().checkpoint()
    n_seeds = starts.count()
    if n_seeds == 0:
        return starts.select("node", F.lit(0.0).alias("score"), F.lit(0).alias("hops")).withColumnRenamed("node", node_col)

    two_steps = damping ** 2
    centre, radius = 1 - two_steps / 2, two_steps / 2
    share = (1 - damping) / n_seeds
    state = (starts.join(nodes.select("node", "back"), "node", "left")
             .select("node", F.coalesce("back", F.lit(0.0)).alias("back"), F.lit(0).alias("hops"), F.lit(0.0).alias("score"),
                     F.lit(share / centre).alias("step"), F.lit(share).alias("rest")))
    weight, reached, before, rest = radius / centre, n_seeds, 0, 1.0
    while reached != before or rest > tolerance * (1 - two_steps):
        at_vias = (links.join(state.select("node", "step", "hops"), "node").groupBy("via")
                   .agg((F.sum(F.col("step") / F.col("n_vias")) / F.first("n_nodes")).alias("gain"), (F.min("hops") + 1).alias("hops")))
        passed = (links.join(at_vias, "via").groupBy("node")
                  .agg(F.first("back").alias("back"), F.min("hops").alias("hops"), F.sum("gain").alias("gain")))
        summed = (state.unionByName(passed, allowMissingColumns=True).groupBy("node")
                  .agg(F.max("back").alias("back"), F.min("hops").alias("hops"),
                       *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("score", "step", "rest", "gain")]))
        next_weight = 1 / (2 * centre / radius - weight)
        left = F.col("rest") - F.col("step") + two_steps * (F.col("gain") + F.col("back") * F.col("step"))
        state = (summed.select("node", "back", "hops", (F.col("score") + F.col("step")).alias("score"), "step", left.alias("rest"))
                 .withColumn("step", next_weight * weight * F.col("step") + 2 * next_weight / radius * F.col("rest")).checkpoint())
        weight, before = next_weight, reached
        reached, rest = state.agg(F.count("*"), F.sum(F.abs("rest"))).first()
    return state.select(F.col("node").alias(node_col), "score", "hops")
