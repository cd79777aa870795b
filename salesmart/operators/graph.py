"""Connected components of records linked through shared attribute values.

Records that share a value (an account id, an email, a device) are linked.
Instead of materializing every pair of records with a common value, which
grows with the square of a popular value's count, each shared value is stood
for by the least record that has it.  Most records then only hang from one
such record; what remains to be connected are the different ones that meet in
a record, a far smaller table than the records themselves.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.sources.storage import RunFolder

Store = Callable[[DataFrame, str], DataFrame]


def attribute_components(nodes: DataFrame, links: DataFrame, store: RunFolder) -> DataFrame:
    """`node` and `label`, the least node id reachable through shared values.

    `nodes` has one column `node`; `links` has columns `node` and `value`.
    Nodes without links form components of their own.  Both may repeat rows;
    nodes without an id are left out.
    """
    nodes, links = nodes.where("node IS NOT NULL"), links.where("node IS NOT NULL")
    spans = links.groupBy("value").agg(F.min("node").alias("least"), F.max("node").alias("greatest"))
    # Stored, so that Spark can split the join of a value that very many records share.
    shared = store(spans.where("least < greatest").select("value", "least"), "shared-values")
    met = links.join(shared, "value").select("node", "least").unionByName(
        nodes.select("node", F.lit(None).cast(nodes.schema["node"].dataType).alias("least"))
    )
    hung = store(met.groupBy("node").agg(F.array_sort(F.collect_set("least")).alias("leasts")), "shared-by-node")

    meetings = hung.where(F.size("leasts") > 1)
    ties = meetings.select(F.col("leasts")[0].alias("a"), F.explode(F.slice("leasts", 2, F.size("leasts"))).alias("b"))
    reached = connected_components(ties, store).withColumnRenamed("node", "via")
    via = F.coalesce(F.get("leasts", F.lit(0)), F.col("node"))
    labels = hung.select("node", via.alias("via")).join(reached, "via", "left").select(
        "node", F.coalesce("component", "via").alias("label")
    )
    return store(labels, "labels")
