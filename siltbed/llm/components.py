"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). Edges of high-degree nodes
are pre-aggregated before each shuffle and salted in each join, so no task needs a whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.llm.cluster import CheckpointStore, with_key_aggregates


def connected_components(
    edge_list: DataFrame, checkpoints: CheckpointStore
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edge_list`` must have two columns of node ids.
    """
    pairs = edge_list.toDF("one", "other").where("one <> other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = checkpoints.save(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = checkpoints.save(_small_star(_large_star(edges)), "edges")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")
    edges_with_min = with_key_aggregates(
        bidirectional, "root", "node", F.min("node").alias("lowest")
    )
    return edges_with_min.where("node > root").selectExpr(
        "node", "least(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_key_aggregates(
        edges, "node", "root", F.min("root").alias("lowest")
    )
    return edges_with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (node, as_leaf, as_root)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("as_leaf") + F.max("as_root")).alias("n_roles")
    )
    return role_counts.where("n_roles > 1").count() == 0
