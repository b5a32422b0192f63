"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from haulbook.operators.skew import join_lookup
from haulbook.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, ``root``, given (``node``, ``other``) edges.

    Each iteration takes a node's smallest neighbour as its parent, reconnects its other smaller neighbours to that
    parent, and connects the node itself to its grandparent. Path lengths halve, the edge count never grows, and the
    loop converges when every component is a star. Each iteration is materialized, so losing an executor only
    requires recomputing its share of one iteration.
    """
    edges = links.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    edges = edges.where(col("node") != col("other"))
    is_parent_edge = col("other") == col("root")
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("other").alias("root")), "parents"
        )
        joined = join_lookup(
            join_lookup(edges, parents, "node"),
            parents.toDF("other", "beyond"),
            "other",
            "left",
        )
        if not joined.where(~is_parent_edge | col("beyond").isNotNull()).count():
            return parents
        next_edges = joined.select(
            when(is_parent_edge, col("node")).otherwise(col("other")).alias("node"),
            when(is_parent_edge, coalesce("beyond", "other"))
            .otherwise(col("root"))
            .alias("other"),
        )
        edges = materialize(next_edges.distinct(), "edges")
