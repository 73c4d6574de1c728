"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.operators.joins import large_side
from remitflow.sources.scratch import materialize


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node; a component is named by its smallest node.

    Each pass points every node at the smallest label among its neighbours'
    and then at that label's own label, so chains shorten by halves. Links
    inside a finished group are contracted away; passes end when none remain.
    Links and labels stay distributed, and each pass starts from written tables,
    so the plan doesn't grow and a lost executor repeats one pass at most.
    """
    edges = materialize(links.select(F.least(a, b).alias("x"), F.greatest(a, b).alias("y"))
                        .filter("x <> y").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.select(F.col("x").alias("node"), F.col("y").alias("other")).union(
            edges.select(F.col("y"), F.col("x")))
        best = both.groupBy("node").agg(F.min("other").alias("other")).select(
            "node", F.least("node", "other").alias("up"))
        best = materialize(best, "parents")
        for _ in range(2):
            up = best.select(F.col("node").alias("up"), F.col("up").alias("top"))
            best = best.join(large_side(up), "up").select("node", F.col("top").alias("up"))
        best = materialize(best, "parents")
        step = best.select(F.col("node").alias("from"), F.col("up").alias("to"))
        if labels is None:
            labels = step.select(F.col("from").alias("node"), F.col("to").alias("component"))
        else:
            labels = labels.join(large_side(step), labels.component == step["from"], "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        labels = materialize(labels, "labels")
        moved = (edges.join(large_side(step.withColumnsRenamed({"from": "x", "to": "x2"})), "x")
                 .join(large_side(step.withColumnsRenamed({"from": "y", "to": "y2"})), "y"))
        edges = materialize(moved.select(F.least("x2", "y2").alias("x"), F.greatest("x2", "y2").alias("y"))
                            .filter("x <> y").distinct(), "links")
    if labels is None:
        return edges.select(F.col("x").alias("node"), F.col("y").alias("component"))
    return labels
