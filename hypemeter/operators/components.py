"""Connected components of a large graph, as joins and aggregations.

Each round contracts the graph: every node points to its least neighbour if
that is smaller than itself, the pointers are followed to their roots, and
the edges are rewritten between roots.  A root either absorbed a node or has
a smaller neighbour in the next round, so the nodes left halve within two
rounds and the loop ends after a logarithmic number of them; it stops only
when no edge is left, never after a fixed count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.plans.scratch import stored


def _follow_to_roots(pointers: DataFrame) -> DataFrame:
    """(node, parent) with every parent replaced by the root of its tree.

    Pointers always lead to smaller nodes, so there are no cycles; each pass
    doubles the distance a pointer covers.
    """
    while True:
        upper = pointers.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(
            pointers.join(upper, "parent", "left").select(
                "node",
                F.coalesce("above", "parent").alias("parent"),
                F.col("above").isNotNull().alias("moved"),
            ),
            "pointers",
        )
        moved = not jumped.where("moved").isEmpty()
        pointers = jumped.select("node", "parent")
        if not moved:
            return pointers


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst): the component is its least node.

    Rows with a null end are ignored; a node linked only to itself forms its
    own component.  Nodes may be of any orderable type.
    """
    edges = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    ordered = stored(
        edges.select(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        ).distinct(),
        "edges",
    )
    nodes = ordered.select(F.explode(F.array("low", "high")).alias("node")).distinct()
    labels = nodes.select("node", F.col("node").alias("component"))
    ordered = ordered.where("low < high")
    while not ordered.isEmpty():
        # a node's least smaller neighbour; nodes without one are this round's roots
        roots = _follow_to_roots(
            ordered.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent"))
        )
        labels = stored(
            labels.join(
                roots.select(F.col("node").alias("component"), F.col("parent").alias("root")),
                "component",
                "left",
            ).select("node", F.coalesce("root", "component").alias("component")),
            "labels",
        )
        low = roots.select(F.col("node").alias("low"), F.col("parent").alias("low_root"))
        high = roots.select(F.col("node").alias("high"), F.col("parent").alias("high_root"))
        ends = (
            ordered.join(low, "low", "left")
            .join(high, "high")
            .select(F.coalesce("low_root", "low").alias("a"), F.col("high_root").alias("b"))
            .where("a != b")
        )
        ordered = stored(
            ends.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(),
            "edges",
        )
    return labels
