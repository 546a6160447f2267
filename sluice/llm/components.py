"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.session import fresh_folder


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` holds pairs in the columns ``a`` and ``b`` (any orderable type;
    pairs with a NULL or two equal ends are ignored).  Returns ``node`` and
    ``component``, one row per node that has a link.  Each step attaches
    neighbours to the smallest node around them, so the number of steps grows
    with the logarithm of the longest path; every step is written to the shared
    folder, which bounds the plan and survives a lost executor.
    """
    folder = fresh_folder(spark, "components")
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    step, before = 0, None
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        # Edges always point from a larger to a smaller node.  Once every node
        # points at its root alone, neither the edges nor this sum change.
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        before, step = now, step + 1
        edges = _attach_smaller(_attach_larger(edges))


def _attach_larger(edges: DataFrame) -> DataFrame:
    """Join every node's larger neighbours to the smallest node around it."""
    smallest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("root"))
    return edges.join(smallest, "b", "left").select("a", F.coalesce("root", "b").alias("b")).distinct()


def _attach_smaller(edges: DataFrame) -> DataFrame:
    """Join every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = (edges.join(smallest, "a").where("b <> root")
             .select(F.col("b").alias("a"), F.col("root").alias("b")))
    return moved.unionByName(smallest.select("a", F.col("root").alias("b"))).distinct()
