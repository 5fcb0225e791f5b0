"""Connected components of a graph given as links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metriclake.llm.batches import passing_tables, written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, self-links and links with a null end do not matter.  Returns
    ``node`` and ``component`` for the nodes of links between two different
    nodes; every other node is its own component.

    Each round points all neighbours of a node at the smallest one, first for
    the larger neighbours, then for the smaller ones, which at least halves
    long chains.  Minima are combined before they are shuffled and joined
    back, so that no task needs all neighbours of one node.  The links are
    written after each round; the loop ends when a round changes nothing.
    """
    with passing_tables(links.sparkSession) as passing:
        links = passing(_ordered(links), "links")
        before = _digest(links)
        while before[0]:
            links = passing(_small_star(_large_star(links)), "links")
            after = _digest(links)
            if after == before:
                break
            before = after
        return written(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "components")


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return _ordered(
        links.select(F.col("b").alias("node"), F.col("a").alias("larger"))
        .join(least.withColumnRenamed("a", "node"), "node")
        .select(F.col("larger").alias("a"), F.least("node", "least").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return _ordered(
        links.join(least, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.withColumnRenamed("least", "b"))
    )


def _digest(links: DataFrame) -> tuple:
    """Number of links and a sum over their hashes, which tell whether a round changed them."""
    hashed = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), hashed).first())
