"""Connected components of entities linked through shared dictionary terms.

Two entities are linked when some non-empty term maps to both.  Instead of
emitting all entity pairs of a term (quadratic for a widely shared term),
each term links its entities to the term's smallest entity: a star with one
edge per (term, entity).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.operators.components import connected_components


def alias_clusters(dictionary: DataFrame) -> DataFrame:
    """(entity_id, cluster_id, size): cluster_id is the least entity id of the component."""
    pairs = dictionary.select("term", "entity_id").distinct()
    shared = pairs.where(F.col("term") != "")
    hubs = shared.groupBy("term").agg(F.min("entity_id").alias("dst"))
    linked = shared.join(hubs, "term").select(F.col("entity_id").alias("src"), "dst")
    alone = pairs.select(F.col("entity_id").alias("src"), F.col("entity_id").alias("dst"))
    labels = connected_components(linked.unionByName(alone))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("entity_id"), F.col("component").alias("cluster_id"), "size"
    )
