"""Connected components of a graph that is far too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyspark.session import checkpoint_root

LINKS_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b) except each component's smallest.

    `component` is the smallest node that can be reached.  Alternating star
    contraction: each node passes the smallest node it knows to its larger
    neighbours, then to its smaller ones, until every component is one star.
    The number of links never grows and the number of rounds is logarithmic in practice.
    Every round is written to the checkpoint folder, so lost executors cost one round at most.
    Links are few compared with the data they come from, so every step puts LINKS_PER_TASK
    of them in a partition: thinly spread rows would leave a file per task and step on disk.
    """
    checkpoint_root(links.sparkSession)
    stars = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint())
    before = None
    while (now := stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()) != before:
        before = now
        tasks = max(1, -(-now[0] // LINKS_PER_TASK))
        stars = stars.coalesce(tasks)
        both = stars.union(stars.select("to", "node"))
        known = both.groupBy("node").agg(F.least("node", F.min("to")).alias("smallest"))
        larger = both.where("to > node").join(known, "node").select(F.col("to").alias("node"), F.col("smallest").alias("to")).coalesce(tasks)
        least = larger.groupBy("node").agg(F.min("to").alias("smallest"))
        smaller = larger.join(least, "node").where("to != smallest").select(F.col("to").alias("node"), F.col("smallest").alias("to"))
        stars = smaller.union(least).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    return stars.select("node", F.col("to").alias("component"))
