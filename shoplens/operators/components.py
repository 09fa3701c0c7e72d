"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import stored


def components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """Connected components of ``edges (a, b)``: rows ``(id, component)``, the smallest id reachable.

    Each round gives every node the smallest label among itself and its
    neighbours, then lets every label jump to its own node's label, so the
    rounds grow with the logarithm of a component's diameter in practice.  Labels
    are written to the shared folder each round; nothing is collected.
    """
    both = edges.select(F.explode(F.array(*[
        F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x in "ab" for y in "ab"])).alias("e"))
    both = stored(both.select("e.*").distinct(), f"{purpose}-edges")     # every node is its own neighbour
    labels = stored(both.groupBy("id").agg(F.min("other").alias("component")), f"{purpose}-labels")
    while True:
        near = (both.join(labels.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(
            F.min("component").alias("next"), F.min(F.expr("if(other = id, component, null)")).alias("old")))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("jumped"))
        moved = stored(near.join(jump, "next").select(
            "id", F.least("next", "jumped").alias("component"), "old"), f"{purpose}-labels")
        labels = moved.select("id", "component")
        if moved.filter("component <> old").isEmpty():
            return labels
