"""Connected components of a large undirected graph, as joins and aggregates.

Alternates two steps until nothing changes. The large-star step links every
neighbour above a node to the smallest node it can see; the small-star step does
the same for the neighbours below it. The edge list never grows, and each
component ends as a star around its smallest node after few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return (
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        .where("a <> b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Edges come with a > b.
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    below = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return below.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` of long ids to ``(node, root)``, root being the component's smallest id.

    The smallest node itself is not listed. Self-loops, repeats, and edges with a null
    end are ignored; without edges the result is empty.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    current = stored(pairs, "component-edges")
    before = current.agg(mark).first()
    while True:
        current = stored(_small_star(_large_star(current)), "component-edges")
        after = current.agg(mark).first()
        if after == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
