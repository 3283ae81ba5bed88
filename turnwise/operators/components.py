"""Connected components of links between records, as rounds of joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component.

    ``links`` has columns a and b of one orderable type; order and repeated links don't
    matter, and a node that is linked with itself alone gives no row. Each round moves links
    towards the smallest node known at either end, until every component is a star around
    its smallest node. Rounds are checkpointed, so a lost executor repeats one at most.
    """
    shared_root(links.sparkSession)
    ends = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links, before = links.where("a != b").select(*ends).distinct().checkpoint(), None
    while (now := _fingerprint(links)) != before:
        links, before = _smaller_of(_larger_of(links)).checkpoint(), now
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").unionAll(centres)


def _larger_of(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours with its smallest one."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_of(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node itself, with the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
