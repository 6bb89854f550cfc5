"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, from links ``a`` - ``b``.

    Alternates two steps until no link changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  The
    links turn into stars around each component's smallest node after a number
    of rounds that grows with the logarithm of its size.  A node's links are
    only aggregated and joined, never gathered, so a node may have any number
    of them.  Each round is written as a checkpoint.  Nodes whose only link is
    to themselves, and links with a NULL end, are left out.
    """
    ordered = (links.where(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
               .distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        # Larger neighbours of each node move to its smallest neighbour.
        smallest = (ordered.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root")))
        moved = (ordered.join(smallest, F.col("lo") == F.col("node"), "left")
                 .select("hi", F.coalesce("root", "lo").alias("lo")).distinct())
        # A node's remaining smaller neighbours move to the smallest of them.
        smallest = moved.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))
        joined = moved.join(smallest, F.col("hi") == F.col("node"))
        stars = (joined.select(F.explode(F.array(
            F.struct("hi", F.col("root").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("x"))
            .select("x.*").where("hi != lo").distinct())
        ordered = stars.checkpoint()
        after = ordered.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
                            ).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"links still change after {max_rounds} rounds")
    roots = ordered.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return ordered.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
