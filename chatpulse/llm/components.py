"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for edges ``a``, ``b``.

    In each round every node takes the smallest root among its neighbours and then its root's own
    root, so long chains shorten by half. Each round is written to the checkpoint folder.
    """
    there, back = edges.select("a", "b"), edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    links = there.union(back).where("a != b").distinct().checkpoint()
    roots = links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
    while True:
        near = links.join(roots, links["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        best = roots.join(near, roots["node"] == near["a"]).select("node", "root", F.least("root", "near").alias("best"))
        jump = roots.select(F.col("node").alias("best"), F.col("root").alias("next"))
        moved = best.join(jump, "best").select("node", F.least("best", "next").alias("root"), (F.col("next") < F.col("root")).alias("moved"))
        roots = moved.checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
