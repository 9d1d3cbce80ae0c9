"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from kitchenwatch.llm.rows import stage_summary
from kitchenwatch.operators.skew import lookup_join
from kitchenwatch.runtime import releases_stages


@releases_stages
def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    ``links`` is a two-column undirected edge list; self-loops and duplicates are allowed. Edges
    are directed from the larger node to the smaller, and a node's parent is its smallest target.
    Each iteration links a node to its grandparent and transfers its other edges to its parent.
    These are the large-star and small-star operations of Kiveris et al. (2014), which converge
    to stars in a few iterations. The edge count never grows, and a component's nodes are never
    collected in one place.
    """
    node_cols = links.columns
    edges = links.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("target")
    )
    edges = edges.where(col("node") > col("target"))
    while True:
        parents = stage_summary(
            edges.groupBy("node").agg(F.min("target").alias("target"))
        )
        reversed_edges = edges.select(
            col("target").alias("node"), col("node").alias("target")
        )
        joined = lookup_join(
            parents.union(reversed_edges), parents.toDF("target", "parent"), "target"
        )
        edges = stage_summary(
            joined.select(
                "node", coalesce("parent", "target"), col("parent").isNotNull()
            )
            .toDF("node", "target", "moved")
            .where(col("node") > col("target"))
        )
        if not edges.where("moved").count():
            return edges.select("node", col("target").alias("component"))
