"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterlag.session import materialize, run_folder


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (src long, dst long).

    Returns ``node``, ``root`` for every node that has an edge to another one.
    Each pass hangs a node's neighbours on the smallest of them, so chains
    shorten by a factor per pass and the edge count never grows.  Passes are
    written to the shared folder: a lost executor costs one pass at most.
    """
    folder = run_folder(edges.sparkSession, "components")
    current = materialize(edges.where("src <> dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst").distinct(), f"{folder}/0")
    state, passes = None, 0
    while True:
        passes += 1
        # Larger neighbours of a node move to the smallest node it knows.
        both = current.union(current.select("dst", "src"))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        large = (current.select(F.col("dst").alias("src"), F.col("src").alias("far"))
                 .join(least, "src").select(F.col("far").alias("src"), F.col("low").alias("dst")))
        large = large.where("src <> dst").distinct()
        # Smaller neighbours of a node, and the node, move to the smallest of them.
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (large.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .union(lowest.select("src", F.col("low").alias("dst"))))
        current = materialize(small.where("src <> dst").distinct(), f"{folder}/{passes}")
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        state = now
