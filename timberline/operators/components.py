"""Connected components of a graph of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots, from links (a, b) of any orderable type.

    Alternates two steps until nothing changes: each link's lower end is replaced by the least
    neighbour of that end, then all lower neighbours of a node are linked to the least of them. Links
    only ever point down, so every component ends as a star around its least node. Each pass is written
    to the checkpoint folder, which survives lost executors. Links of a node to itself, and with null
    ends, are ignored.
    """
    work_root(links.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = links.filter("a != b").select(high.alias("high"), low.alias("low")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        least = links.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        jumped = links.join(least, F.col("low") == F.col("of"), "left").select(
            "high", F.coalesce("least", "low").alias("low")
        ).distinct()
        least = jumped.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        lowered = jumped.join(least, F.col("high") == F.col("of")).filter("low != least").select("low", "least")
        links = lowered.union(least).toDF("high", "low").distinct().checkpoint()
