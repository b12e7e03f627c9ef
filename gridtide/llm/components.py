"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from gridtide.sources.files import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root `node` to `root`, the smallest node in its component.

    Edges are directed from the larger node to the smaller. Each iteration points a node at the smallest parent of
    its smallest parent, and attaches its other parents to its smallest parent. This pointer jumping halves path
    lengths, so the iteration count is logarithmic in the longest path. Each iteration is materialized, and the
    edges of a high-degree node are never collected into an adjacency list.
    """
    directed = edge_list.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    edges = materialize(directed.filter("node != parent"))
    while True:
        roots = materialize(edges.groupBy("node").agg(F.min("parent").alias("root")))
        grandparents = roots.select(
            col("node").alias("parent"), col("root").alias("grandparent")
        )
        is_min_parent = col("parent") == col("root")
        next_edges = (
            edges.join(roots, "node")
            .join(grandparents, "parent", "left")
            .groupBy(
                when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
                when(is_min_parent, coalesce("grandparent", "parent"))
                .otherwise(col("root"))
                .alias("parent"),
            )
            .agg(
                bool_or(~is_min_parent | col("grandparent").isNotNull()).alias("moved")
            )
        )
        edges = materialize(next_edges)
        if edges.filter("moved").isEmpty():
            return roots
