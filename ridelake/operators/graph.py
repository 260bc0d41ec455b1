"""Connected components of routes linked by shared vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ridelake.sinks.lineage import cut_lineage
from ridelake.spec import RIDERSHIP, RidershipSpec


def min_label_components(edges: DataFrame, node: str, group: str, checkpoint_every: int = 4) -> DataFrame:
    """Components of the bipartite graph given by ``(group, node)`` edges.

    Two nodes are connected when a chain of shared groups links them.  No
    node pairs are formed: each round sends every node's label to its
    groups (a group takes the smallest) and back (a node takes the smallest
    of its groups), with two aggregations that combine before the shuffle.
    Rounds repeat until no label changes; the label then is the smallest
    node of the component.  The lineage is cut with a reliable checkpoint
    every few rounds.
    """
    e = edges.select(F.col(group).alias("_g"), F.col(node).alias("_n")).distinct()
    e = cut_lineage(e)
    labels = e.select("_n").distinct().withColumn("_label", F.col("_n"))
    rounds = 0
    previous = None
    while True:
        g = e.join(labels, "_n").groupBy("_g").agg(F.min("_label").alias("_gl"))
        new = e.join(g, "_g").groupBy("_n").agg(F.min("_gl").alias("_new"))
        step = labels.join(new, "_n").select("_n", F.least("_label", "_new").alias("_label"), (F.col("_new") < F.col("_label")).alias("_changed"))
        rounds += 1
        step = cut_lineage(step) if rounds % checkpoint_every == 0 else step.cache()
        changed = step.where("_changed").limit(1).count()
        if previous is not None:
            previous.unpersist()
        previous = step
        labels = step.select("_n", "_label")
        if changed == 0:
            break
    return labels.select(F.col("_n").alias(node), F.col("_label").alias("component"))


def vehicle_route_components(silver: DataFrame, spec: RidershipSpec = RIDERSHIP) -> DataFrame:
    """Clusters of routes linked when one vehicle served both on one day.

    Rows without a vehicle or date, or with an empty route, are left out.
    ``component`` is the smallest route of the cluster by code point."""
    rows = silver.where(
        F.col(spec.vehicle).isNotNull() & F.col(spec.date).isNotNull() & (F.col(spec.route) != "")
    )
    edges = rows.select(F.struct(spec.vehicle, spec.date).alias("_vd"), spec.route)
    comp = min_label_components(edges, spec.route, "_vd")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast(LongType()).alias("component_size"))
    return comp.join(sizes, "component").select(spec.route, "component", "component_size")
