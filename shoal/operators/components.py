"""Connected components of a link table, by label propagation between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node reachable from each node of ``links``.

    Returns node and component, one row for each node of a link. In each round
    a node takes the smallest label among its neighbours, and offers it to its
    former label too; then labels are followed one step further. Whole chains
    thus move at once, and the number of rounds stays small for long chains.
    Links with a null end are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.col(left).alias("node"), F.col(right).alias("other")).dropna()
    edges = pairs.union(pairs.select("other", "node")).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        known = labels.select(F.col("node").alias("other"), F.col("component").alias("offered"))
        least = edges.join(known, "other").groupBy("node").agg(F.min("offered").alias("offered"))
        seen = labels.join(least, "node").withColumn("offered", F.least("component", "offered"))
        offers = seen.select("node", "offered").union(seen.select("component", "offered"))
        lowered = offers.groupBy("node").agg(F.min("offered").alias("component"))
        further = lowered.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = lowered.join(further, "component").select("node", F.col("next").alias("component")).checkpoint()
        changed = moved.join(labels.withColumnRenamed("component", "before"), "node").filter("component != before")
        labels = moved
        if changed.isEmpty():
            return labels
