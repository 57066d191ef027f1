"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.storage import materialize

#: Links or nodes in a partition. A small graph is not spread over as many tasks and files as the large tables around it.
ROWS = 50_000


def components(links: DataFrame) -> DataFrame:
    """The least node that each node of ``links(a, b)`` is connected to: one row (node, least) per node.

    Each pass takes the least label among a node and its neighbours and then the label of that label, so that distances
    at least halve along chains. It ends with the first pass that changes nothing. Links stay in tables throughout.
    """
    ways = [F.struct(F.col(one).alias("node"), F.col(other).alias("other")) for one, other in ("ab", "ba")]
    both = materialize(links.select(F.inline(F.array(*ways))).where("node != other").distinct())
    partitions = both.count() // ROWS + 1
    both = both.coalesce(partitions)
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    total = None
    while True:
        labels = materialize(labels.coalesce(partitions))
        now = labels.agg(F.sum(F.col("least").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        known = F.broadcast(labels) if partitions == 1 else labels
        near = both.join(known.withColumnRenamed("node", "other"), "other").select("node", "least").coalesce(partitions)
        near = near.union(labels).groupBy("node").agg(F.min("least").alias("least")).coalesce(partitions)
        up = known.select(F.col("node").alias("least"), F.col("least").alias("further"))
        labels = near.join(up, "least", "left").select("node", F.least("least", "further").alias("least"))
