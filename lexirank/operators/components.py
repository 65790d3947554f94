"""Connected components of a graph held as an edge table.

Each pass points every vertex at its smallest neighbour, follows those
pointers to their end by doubling (a chain of n links takes about log2(n)
steps), then redraws the edges between the vertices reached. Passes repeat on
the shrinking edge table until none is left, so there is no limit on the size
or shape of a component. All state is in tables; the driver sees only counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.session import stable


def _roots(pointers: DataFrame) -> DataFrame:
    """vertex, label: the end of each vertex's pointer chain (pointers go to smaller ids)."""
    while True:
        onward = pointers.select(F.col("vertex").alias("label"), F.col("label").alias("_next"))
        jumped = stable(
            pointers.join(onward, "label", "left").select(
                "vertex", F.coalesce("_next", "label").alias("label"), F.col("_next").isNotNull().alias("_moved")
            )
        )
        pointers = jumped.select("vertex", "label")
        if jumped.filter("_moved").isEmpty():
            return pointers


def connected_components(edges: DataFrame) -> DataFrame:
    """vertex, label: the smallest vertex id of each vertex's component.

    ``edges`` has columns a and b; direction, repeats and self-loops do not
    matter. Only vertices named by an edge to another vertex are returned.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        return stable(
            pairs.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )

    links = tidy(edges)
    labels = None
    while not links.isEmpty():
        pointers = links.groupBy(F.col("b").alias("vertex")).agg(F.min("a").alias("label"))
        roots = _roots(stable(pointers))
        if labels is None:
            ends = links.select(F.col("a").alias("vertex")).distinct().join(roots, "vertex", "left_anti")
            labels = stable(roots.unionByName(ends.withColumn("label", F.col("vertex"))))
        else:
            step = roots.select(F.col("vertex").alias("label"), F.col("label").alias("_root"))
            labels = stable(
                labels.join(step, "label", "left").select("vertex", F.coalesce("_root", "label").alias("label"))
            )
        for end in ("a", "b"):
            step = roots.select(F.col("vertex").alias(end), F.col("label").alias("_root"))
            links = links.join(step, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
        links = tidy(links)
    if labels is None:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("label"))
    return labels
