"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import shared_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest reachable node for every node of ``links``: (node, component).

    Large-star and small-star steps alternate until nothing changes, which
    takes about log(n) rounds.  Minima are combined before each shuffle and
    joined back, so a node with very many links is never one task's group.
    Each round is checkpointed to the shared folder.  Links with a null end
    and from a node to itself are ignored.
    """
    shared_dir(links.sparkSession)

    def mark(stars):
        return stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    before = mark(stars)
    while True:
        # Large star: each node hands its larger neighbours the smallest node it knows.
        both = stars.select(F.col("node").alias("at"), F.col("component").alias("other")).unionByName(
            stars.select(F.col("component").alias("at"), F.col("node").alias("other")))
        least = both.groupBy("at").agg(F.min("other").alias("least"))
        large = (both.join(least, "at").filter("other > at")
                 .select(F.col("other").alias("node"), F.least("at", "least").alias("component")).distinct())
        # Small star: each node hands its smaller neighbours, and itself, the smallest of them.
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").filter("component > least").select(F.col("component").alias("node"), "least")
        stars = small.unionByName(least).distinct().withColumnRenamed("least", "component").checkpoint()
        now = mark(stars)
        if now == before:
            roots = stars.select(F.col("component").alias("node")).distinct()
            return stars.unionByName(roots.withColumn("component", F.col("node")))
        before = now
