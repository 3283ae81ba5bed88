"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm.tables import keep, passing_tables


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: columns node, component.

    ``links`` has columns a and b (bigint), in any order and repeated or not. Each
    round points every node's larger neighbours, then its smaller ones, at the
    smallest node it knows; after a number of rounds that grows with the logarithm
    of the longest path, each component is a star around its smallest node. A node's
    neighbours are never gathered in one place: rounds are joins and minimum
    aggregates, so a node with very many links is no obstacle. Nodes without links,
    and links of a node to itself, give no row.
    """
    with passing_tables(links.sparkSession) as hold:
        edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        edges, state = hold(edges, "components"), None
        while (new := _state(edges)) != state and new[0]:
            edges, state = hold(_nearer(edges), "components"), new
        roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
        return keep(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots), "components")


def _nearer(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
    lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
    ends = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
    return larger.join(lowest, "a").select(F.explode(ends).alias("e")).select("e.a", "e.b").where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
