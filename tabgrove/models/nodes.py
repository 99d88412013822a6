"""The node table: the common storage and interchange format for all tree models.

The root of a tree is node 1, and node n has the children 2n (left) and 2n+1 (right). At a node
that splits on a categorical feature, the input x is 1 if the row's value equals `category`, else 0.
For a continuous feature it is the row's value, or `fill_value` if that is null. A row goes left if
x <= `threshold`. In a model with a missing-value marker, an x equal to the marker follows
`missing_left` instead. Traversal stops at a node that splits on no known feature or lacks the
chosen child, and returns that node's `node_value`.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.runtime import create_local_df

NODE_SCHEMA = (
    "tree_no int, node_no int, feature string, category string, fill_value double, "
    "threshold double, missing_left boolean, node_value double"
)

# Every scoring task holds the whole model in memory. This allows about 1,000 full trees of depth 10.
MAX_NODES = 2_000_000

CATEGORY_THRESHOLD = 0.5


class Node(NamedTuple):
    """A row of the node table. The defaults describe a leaf."""

    tree_no: int
    node_no: int
    feature: str | None = None
    category: str | None = None
    fill_value: float = 0.0
    threshold: float = 0.0
    missing_left: bool = False
    node_value: float = 0.0


def collect_nodes(nodes_df: DataFrame, max_nodes: int | None = MAX_NODES) -> list[Node]:
    """Collect a node table to the driver. `missing_left` is optional for models with no missing-value marker.

    Raises ValueError instead of loading a table with more than `max_nodes` rows.
    """
    if "missing_left" not in nodes_df.columns:
        nodes_df = nodes_df.withColumn("missing_left", F.lit(False))
    nodes_df = nodes_df.select(*Node._fields)
    rows = (nodes_df if max_nodes is None else nodes_df.limit(max_nodes + 1)).toArrow()
    if max_nodes is not None and len(rows) > max_nodes:
        raise ValueError(
            f"The model may have at most {max_nodes:,} nodes; raise max_nodes to load it."
        )
    return [Node(*values) for values in zip(*rows.to_pydict().values())]


def nodes_to_dataframe(spark: SparkSession, nodes: Iterable[Node]) -> DataFrame:
    """Convert nodes to a DataFrame with `NODE_SCHEMA`."""
    return create_local_df(spark, nodes, NODE_SCHEMA)


def describe_trees(nodes_df: DataFrame) -> DataFrame:
    """Return one row per tree with its node and leaf counts, depth and root split."""
    is_root = F.col("node_no") == 1
    return nodes_df.groupBy("tree_no").agg(
        F.count("*").alias("nodes"),
        F.count_if(F.col("feature").isNull()).alias("leaves"),
        (F.length(F.bin(F.max("node_no"))) - 1).alias("depth"),
        F.max(F.when(is_root, F.col("feature"))).alias("root_feature"),
        F.max(F.when(is_root, F.col("category"))).alias("root_category"),
    )


def count_missing_directions(nodes_df: DataFrame) -> DataFrame:
    """Count the splits that send missing values left and right for each continuous feature."""
    splits_df = nodes_df.where(
        F.col("feature").isNotNull() & F.col("category").isNull()
    )
    return splits_df.groupBy("feature").agg(
        F.count("*").alias("splits"),
        F.count_if("missing_left").alias("missing_left"),
        F.count_if(~F.col("missing_left")).alias("missing_right"),
    )
