"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.sources.work import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node of ``edges``
    (``a``, ``b``, both long).

    Each round hands the smaller root over every edge, to the neighbour and to the
    neighbour's present root, and then lets every node take its root's root.  Trees halve
    their depth per round, so long chains take few rounds.  Smallest values are found
    map-side first, and roots are looked up in written tables, so that the root of a very
    large component does not gather its rows in one task.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = materialize(nodes.select("node", F.col("node").alias("root")), "roots")
    while True:
        of = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        ends = edges.join(of("a"), "a").join(of("b"), "b")
        offers = ends.select(F.inline(F.array(*(
            F.struct(F.col(to).alias("node"), F.col(root).alias("root"))
            for to, root in (("a", "root_b"), ("b", "root_a"), ("root_a", "root_b"), ("root_b", "root_a"))
        ))))
        hooked = materialize(offers.unionAll(roots.select("node", "root")).groupBy("node").agg(F.min("root").alias("root")), "roots")
        above = hooked.select(F.col("node").alias("root"), F.col("root").alias("above"))
        short = materialize(hooked.join(above, "root").select("node", F.col("above").alias("root")), "roots")
        changed = short.join(roots.withColumnRenamed("root", "before"), "node").where("root <> before")
        if changed.isEmpty():
            return short
        roots = short
