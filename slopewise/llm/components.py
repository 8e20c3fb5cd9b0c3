"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from slopewise.operators.lookup import GroupLookup
from slopewise.storage.folders import output_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` in `edges` to its ``root``, the smallest node id in its component.

    `edges` has two columns of node ids. Edges are directed from the larger id to the smaller. In each iteration, a node
    with multiple edges reconnects its other targets to its smallest neighbor, and edges advance to their target's target
    (pointer jumping). Path lengths halve each time until only stars remain. Joins are salted for high-degree nodes.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).where("node <> root")
    folder = output_folder(edges.sparkSession, None, "components")
    for iteration_folder in (folder / f"pass-{iteration}" for iteration in count()):
        # A checkpoint would retain Spark's size estimate, whose digit count triples per iteration until planning stalls.
        iteration_folder.publish(edges.distinct())
        edges = iteration_folder.read(edges.schema)
        incident_edges = edges.union(edges.select("root", lit(None)))
        node_stats = incident_edges.groupBy("node").agg(
            F.min("root").alias("least"), F.count("*").alias("degree")
        )
        active_nodes = node_stats.where("least IS NOT NULL AND degree > 1")
        if active_nodes.isEmpty():
            return edges

        lookup = GroupLookup(active_nodes, ["node"], row_count="degree")
        edges_with_source_min = lookup.attach_to(edges).select(
            col("node").alias("source"),
            coalesce("least", "root").alias("own_least"),
            col("root").alias("node"),
        )
        is_min_neighbor = col("node") == col("own_least")
        edges = lookup.attach_to(edges_with_source_min).select(
            when(is_min_neighbor, col("source")).otherwise(col("node")).alias("node"),
            when(is_min_neighbor, coalesce("least", "node"))
            .otherwise(col("own_least"))
            .alias("root"),
        )
