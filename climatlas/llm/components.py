"""Connected components of a graph of row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatlas.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every id in ``links(a, b)``; a component is its smallest id.

    Each round a node takes the smallest label of its neighbours, then that label's own
    label, so chains shrink quickly. Labels are written to the shared folder every round.
    Both sides of every join are read from there, which lets adaptive execution split a node
    or label that a large share of the rows carries.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(),
                   "links")
    labels = stored(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = (edges.join(labels, edges.b == labels.node)
                .select(F.col("a").alias("node"), "label", F.lit(None).cast("long").alias("old")))
        best = stored(labels.withColumn("old", F.col("label")).unionByName(near).groupBy("node")
                      .agg(F.min("label").alias("label"), F.max("old").alias("old")), "nearest")
        above = best.select(F.col("node").alias("label"), F.col("label").alias("upper"))
        labels = stored(best.join(above, "label")
                        .select("node", F.col("upper").alias("label"),
                                (F.col("upper") < F.col("old")).alias("moved")), "labels")
        if labels.where("moved").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("moved")
