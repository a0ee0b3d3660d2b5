"""Connected components of a large graph, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it reaches, for every node of the edges (``a``, ``b``).

    Alternates large-star and small-star steps: each node hands its smallest
    neighbour to its larger and then to its smaller ones. The edges shrink to
    one star per component in a number of rounds that grows with the logarithm
    of the component size.
    """
    edges = edges.where("a is not null and b is not null and a <> b").selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).selectExpr("a", "least(a, least) least")
        large = both.where("b > a").join(least, "a").where("b <> least").selectExpr("b a", "least b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").selectExpr("b a", "least b")
        edges = stored(small.union(least).distinct().toDF("b", "a"), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            return edges.selectExpr("b node", "a component").union(roots)
        before = state

