"""Connected components over a skewed edge list, where one node may have a large share of the edges."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.operators.grouping import salted_join


def connected_components(
    edges_df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map each node to the smallest node in its component, given edges (`node`, `parent`) with parent < node.

    The smallest node (the root) has no output row. In each iteration, a node with multiple parents
    hooks them onto the smallest one, then points to its grandparent (pointer jumping), which halves
    every path. `materialize` writes each iteration's edges to shared storage.
    """
    edges_df = materialize(edges_df.select("node", "parent").distinct())
    while True:
        min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
        # The edges are spanning forests that point to smaller nodes, so the skew is on `parent`, not `node`.
        hooked_df = edges_df.join(min_parent_df, "node").where(
            F.col("parent") != F.col("smallest")
        )
        hooked_df = hooked_df.select(
            F.col("parent").alias("node"),
            F.col("smallest").alias("parent"),
            F.lit(True),
        )
        grandparent_df = min_parent_df.toDF("parent", "grandparent")
        shortcut_df = salted_join(
            min_parent_df.toDF("node", "parent"),
            grandparent_df,
            ["parent"],
            ["node"],
            "left",
        ).select(
            "node",
            F.coalesce("grandparent", "parent"),
            F.col("grandparent").isNotNull(),
        )
        next_edges_df = materialize(
            shortcut_df.toDF("node", "parent", "changed").union(hooked_df).distinct()
        )
        if next_edges_df.where("changed").isEmpty():
            return next_edges_df.drop("changed")
        edges_df = next_edges_df.drop("changed")
