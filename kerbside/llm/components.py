"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbside.llm.joins import with_group_aggregates
from kerbside.llm.tables import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the two-column edge list `pairs_df`.

    The root is the smallest node in the component. Self-loops and edges with a null endpoint are
    ignored. The iteration count grows with the logarithm of the longest path, and no node's
    adjacency list is ever collected in one place.
    """
    oriented_df = pairs_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(oriented_df.filter("node > root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours_df = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", F.min("other").alias("lowest")
    )
    return neighbours_df.filter("other > node").selectExpr(
        "other AS node", "least(node, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    neighbours_df = with_group_aggregates(
        edges, "node", "root", F.min("root").alias("lowest")
    )
    return neighbours_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees_df = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) n"), expr("min(other) lowest"))
    )
    return degrees_df.filter("n > 1 AND lowest < node").count() == 0
