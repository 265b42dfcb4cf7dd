"""Connected components of a table of links, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventyard.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label`` (smallest node of the component) for linked nodes.

    ``links`` has the columns ``a`` and ``b``. Every pass takes the smallest label
    among a node's neighbours and then the label of that label, which shortens
    long chains; passes end when no label changes.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = both.union(links.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct()
    edges = saved(both, "links")
    labels = saved(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        of_other = labels.select(F.col("node").alias("other"), F.col("label").alias("near"))
        nearest = edges.join(of_other, "other").groupBy("node").agg(F.min("near").alias("near"))
        closer = labels.join(nearest, "node").select("node", "label", F.least("label", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        step = closer.join(jump, "near").select("node", F.col("label").alias("old"), F.least("near", "far").alias("label"))
        labels = saved(step, "labels")
        if labels.filter("old != label").isEmpty():
            return labels.select("node", "label")
