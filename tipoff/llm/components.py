"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each end of the links ``a``, ``b``: ``node`` and ``smallest``, the smallest node reachable.

    Each round ties a node's larger neighbours, then its smaller ones, to the
    smallest it knows.  Groups become stars after a few rounds, at most about
    the logarithm of the longest path.  Links stay tables throughout.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    known = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = both.where("to > node").join(low, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        large = large.where("node <> to").distinct()
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(low, "node").select(
            F.when(F.col("to") == F.col("low"), F.col("node")).otherwise(F.col("to")).alias("node"), F.col("low").alias("to"))
        links = stored(small.distinct(), "links")
        # Nothing changes any more once the same links come out again.
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == known:
            break
        known = state
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("smallest")).distinct()
    return links.select("node", F.col("to").alias("smallest")).union(roots)
