"""Connected components of a bipartite membership graph.

Nodes are linked when they share a group (for instance, registrations sharing
an identical answer string). Instead of emitting all pairs inside a group,
which is quadratic in the group size, labels travel along the star edges
node -> group -> node: each round a group takes the smallest label of its
members and each node the smallest label of its groups. A pointer-jumping
step then lets every node adopt its label's own label, which collapses long
chains, so the number of rounds grows with the logarithm of the diameter.
When no label changes, every node carries the smallest node id of its
component.

Each round is a few partially aggregated ``min`` shuffles over the edges; the
labels are written to the shared checkpoint folder every round, so lineage
stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.session import materialize


def connected_components(
    edges: DataFrame, node: str, groups: Sequence[str], max_rounds: int = 100
) -> DataFrame:
    """(node, component) for every node of ``edges`` (one row per node-group membership).

    ``component`` is the smallest node id reachable through shared groups.
    Raises if the labels have not converged after ``max_rounds``.
    """
    groups = list(groups)
    edges = materialize(edges.select(node, *groups).distinct(), "component_edges")
    labels = edges.select(node).distinct().withColumn("label", F.col(node))
    for _ in range(max_rounds):
        group_label = edges.join(labels, node).groupBy(*groups).agg(F.min("label").alias("glabel"))
        hop = edges.join(group_label, groups).groupBy(node).agg(F.min("glabel").alias("hop"))
        parent = labels.select(F.col(node).alias("hop"), F.col("label").alias("jump"))
        new = (
            hop.join(parent, "hop", "left")
            .join(labels.withColumnRenamed("label", "old"), node)
            .select(node, F.least("hop", "jump", "old").alias("label"), "old")
        )
        new = materialize(new.withColumn("changed", F.col("label") != F.col("old")), "component_labels")
        labels = new.select(node, "label")
        if new.where("changed").limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def with_component_size(components: DataFrame, node: str) -> DataFrame:
    """Add ``size``: distinct nodes in each component."""
    sizes = components.groupBy("component").agg(F.count_distinct(node).alias("size"))
    return components.join(sizes, "component").select(node, "component", "size")
