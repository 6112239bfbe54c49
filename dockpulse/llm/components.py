"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step only computes
minima, which Spark pre-aggregates, and joins them back, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.corpus import new_shared_path
from dockpulse.operators.joins import skew_safe_join, total_bytes
from dockpulse.operators.lineage import checkpoint_with_metrics


def connected_components(raw_edges: DataFrame, key: str) -> DataFrame:
    """Map each node (``key``) to its lowest reachable id (``component_id``), omitting the roots.

    ``raw_edges`` has two id columns. Duplicate edges, self-loops and edges to null are ignored.
    """
    id_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("other")
    )
    while True:
        edges = _materialize_edges(edges.filter("node > other").distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.expr("least(node, min(other)) AS smallest"), F.count("*").alias("degree")
        )
        nodes, metrics = checkpoint_with_metrics(
            nodes,
            size=total_bytes(nodes),
            inner=F.expr("count_if(smallest < node AND degree > 1)"),
        )
        if not metrics["inner"]:
            return edges.toDF(key, "component_id")

        # Large-star: connect each node's larger neighbours to the minimum id in its neighbourhood.
        large_star = skew_safe_join(
            symmetric_edges.filter("other > node"),
            nodes,
            ["node"],
            "inner",
            metrics["size"],
        )
        large_star = large_star.selectExpr("other AS node", "smallest AS other")
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        min_neighbours = large_star.groupBy("node").agg(
            F.min("other").alias("smallest")
        )
        edges = skew_safe_join(
            large_star, min_neighbours, ["node"], "inner"
        ).selectExpr("if(other = smallest, node, other) AS node", "smallest AS other")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize edges as Parquet; a checkpoint would keep a size estimate each step squares."""
    path = new_shared_path(edges.sparkSession, "links")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)
