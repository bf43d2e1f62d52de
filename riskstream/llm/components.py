"""Connected components of a link graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node, component`` for every node that ``links`` (columns ``a, b``, both bigint) names;
    a component is its smallest node. Null ends and self-links are ignored.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Each step is a minimum per node and a join, so a
    node with very many links costs one partial row per partition, and Spark splits its side of
    the join. The number of rounds grows with the logarithm of the longest chain.
    """
    edges = work.store(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen or state[0] == 0:
            centres = edges.select(F.col("v").alias("node")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                centres.select("node", F.col("node").alias("component"))
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(smallest, "u")
        smaller = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        following = work.store(smaller.union(smallest.select("u", "m")).distinct())
        work.drop(edges)
        edges = following
