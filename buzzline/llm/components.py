"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzline.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``. In each round a node takes the smallest label
    around it and then its label's own label, so the number of rounds grows with the logarithm
    of the longest path. The links are stored first: a plan that chooses other links each time it
    runs would otherwise give some in one direction only.
    """
    links = stored(links.select("a", "b"))
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    around = stored(both)
    labels = stored(around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            around.join(labels, F.col("b") == F.col("node"))
            .groupBy("a")
            .agg(F.min("component").alias("nearest"))
            .join(labels, F.col("a") == F.col("node"))
            .select("node", F.least("nearest", "component").alias("nearest"), "component")
        )
        beyond = labels.select(F.col("node").alias("via"), F.col("component").alias("farther"))
        moved = stored(
            near.join(beyond, F.col("nearest") == F.col("via")).select(
                "node", F.least("nearest", "farther").alias("next"), "component"
            )
        )
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.filter("next <> component").isEmpty():
            return labels
