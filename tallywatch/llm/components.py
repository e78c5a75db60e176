"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No task holds a
node's adjacency list in memory, and a chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.joins import lookup_join
from tallywatch.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    ``edges`` has the columns (node, root) with ``root < node``. The result has the same schema and
    no row for the smallest node of each component.
    """
    edges = store(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = store(_small_star_step(_large_star_step(edges)), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.filter("points AND n > 1").count() == 0


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("parent")
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    joined = lookup_join(edges, _min_parents(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("parent", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_parents(edges, "node"), "node")
    child = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(child.alias("node"), F.col("parent").alias("root")).distinct()
