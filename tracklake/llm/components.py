"""Connected components of a link table, computed with joins and groupings.

Each round replaces every link by links to the smallest node known nearby
(first from the larger neighbours, then from the smaller ones), until the
links form stars whose centre is the smallest node of its component.  The
number of rounds grows with the logarithm of the longest chain, each round is
written to the shared folder, and no node's neighbours are ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.sinks.staging import stage


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it sees."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.where("b > a").join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .where("a != b").distinct()
    )


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.

    Every link here points from the larger node ``a`` to the smaller ``b``.
    """
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(smallest.select("a", F.col("m").alias("b"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every linked node, root the smallest reachable.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links don't matter.  No links give no rows.
    """
    current = stage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
        "links",
    )
    seen = None
    while True:
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
        current = stage(_smaller_to_smallest(_larger_to_smallest(current)), "links")
