"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (a, b): the smallest node it can reach.

    Each round links every node's larger neighbours to its smallest one, then its smaller ones,
    until all nodes hang on the smallest of their component.  The rounds grow with the logarithm
    of the graph's size, not with the length of its paths, and never gather a node's neighbours.
    """
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("m").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("m"))
        smaller = larger.join(least, "node")
        stars = (
            smaller.select(F.col("to").alias("node"), F.col("m").alias("to"))
            .unionByName(least.select("node", F.col("m").alias("to")))
            .where("node <> to")
            .distinct()
            .checkpoint()
        )
    roots = stars.select(F.col("to").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)
