"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.session import stage_table


def components(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every node of the ``(a, b)`` pairs; a component is named by its smallest node.

    In each round every node points its larger neighbours, then its smaller ones, to the
    smallest node it knows. Paths shrink to stars in a number of rounds that grows with
    the logarithm of their length. All steps are grouped minima and joins, so a node with
    many neighbours is no burden for one task; each round is stored.
    """
    spark = pairs.sparkSession
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = stage_table(spark, pairs.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(smallest, "a")
        edges = joined.select("a", F.col("m").alias("b")).unionByName(joined.where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        edges = stage_table(spark, edges, "edges")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
