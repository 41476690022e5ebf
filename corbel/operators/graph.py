"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014): each round is two groupBy passes over
the current edges, and the number of rounds grows as O(log^2 n) whatever the graph's
diameter, so a long chain does not mean a long job. Each round's edges are written as a
Parquet table under the shared checkpoint folder and read back, so lineage stays short,
each round is computed once, and a lost executor costs one round at most. Nothing is
collected: the only driver-side values are per-round comparisons.

Edges lead from the larger node to the smaller. Once every component is a star, its centre
is its smallest node and labels the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corbel.session import fresh_path


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the node's smallest neighbourhood member.

    The minima are written out first: joined as a plain scan, they let Spark split the
    partition of a node that many edges share.
    """
    directed = _both_directions(edges)
    smallest = _materialize(directed.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")))
    return (
        directed.where(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller-or-equal neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"),
        F.least("src", "dst").alias("dst"),
    )
    smallest = _materialize(oriented.groupBy("src").agg(F.min("dst").alias("m")))
    linked = oriented.join(smallest, "src")
    members = linked.select(F.col("dst").alias("node"), "m").unionByName(
        linked.select(F.col("src").alias("node"), "m")
    )
    return (
        members.where(F.col("node") != F.col("m"))
        .select(F.col("node").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _materialize(edges: DataFrame) -> DataFrame:
    """Write a round's edges to a new folder under the checkpoint root and read them back."""
    spark = edges.sparkSession
    path = fresh_path(spark, "components-round")
    edges.write.parquet(path)
    return spark.read.parquet(path)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node leads to one other node at most, and no node is led to that leads on."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in"))
    )
    degrees = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return degrees.where("out > 1 OR (out = 1 AND in = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``src``, ``dst``) with its component's smallest node.

    Edges with a NULL endpoint are ignored; a node whose only edges are self-loops is its
    own component. Returns ``node, component``. Rounds go on until every component is a star.
    """
    pairs = _materialize(
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )
    current = pairs.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    while not _all_stars(current):
        current = _materialize(_small_star(_large_star(current)))
    # every remaining edge now leads from a node to the smallest node of its component
    return (
        _both_directions(pairs)
        .select(F.col("src").alias("node"))
        .distinct()
        .join(current.select(F.col("src").alias("node"), F.col("dst").alias("label")), "node", "left")
        .select("node", F.coalesce("label", "node").alias("component"))
    )
