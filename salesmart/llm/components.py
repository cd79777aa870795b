"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.storage import RunFolder


def connected_components(links: DataFrame, store: RunFolder, name: str = "components") -> DataFrame:
    """`node` and `component`, the least node it can reach, for each end of the links `a`, `b`.

    Every pass takes the least label among a node's neighbours and then that
    label's own label, so chains shorten by half each time.  Labels are stored
    between passes; only the number of changed rows reaches the driver.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where(F.col("a") != F.col("b")).distinct()
    edges = store(both, f"{name}-edges")
    labels = store(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        .select("node", F.least("node", "least").alias("component")),
        f"{name}-0",
    )
    turn = 0
    while True:
        turn += 1
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("via")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("onward"))
        updated = store(
            closer.join(jump, "via", "left").select(
                "node", F.least("via", F.coalesce("onward", "via")).alias("component"),
                (F.col("before") != F.least("via", F.coalesce("onward", "via"))).alias("changed"),
            ),
            f"{name}-{turn}",
        )
        store.release(f"{name}-{turn - 1}")
        labels = updated.select("node", "component")
        if updated.where("changed").isEmpty():
            store.release(f"{name}-edges")
            return labels
