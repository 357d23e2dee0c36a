"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.session import materialize


def _links(df: DataFrame) -> DataFrame:
    return df.where("a != b").distinct()


def _toward_lowest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of every node ``a`` to the lowest of them and ``a``."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    near = links.join(lowest, "a")
    if only_larger:
        return _links(near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
    return _links(near.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) between ids of any type with an order, give every linked id its component's lowest, as (a, root).

    Alternates two steps until nothing changes: larger neighbours of each node link to the lowest one
    near it, then so do smaller neighbours. Every step is an aggregation and a join, so a node with
    very many links is no single task's load. Rounds grow with the logarithm of the longest chain,
    and each is checkpointed in the shared folder.
    """
    links = materialize(_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    digest = None
    while True:
        seen = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == digest or not seen[0]:
            return links.select("a", F.col("b").alias("root"))
        digest = seen
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(_toward_lowest(_toward_lowest(both, only_larger=True), only_larger=False))
