"""Connected components in a number of iterations logarithmic in the component size.

Implements the alternating star contraction algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Label propagation would instead need as many iterations as the
graph's diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from curbside.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute (`node`, `root`) assignments from undirected (`node`, `neighbour`) edges.

    `root` is the smallest node in the component. Roots, including isolated nodes, get no row.
    """
    directed_edges = edges.select(
        greatest("node", "neighbour").alias("node"),
        least("node", "neighbour").alias("root"),
    )
    directed_edges = materialize(
        directed_edges.filter("node != root").distinct(), "links"
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)), "links")
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the smallest node that endpoint points to, if any."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    new_root = coalesce("least", "root").alias("root")
    return edges.join(min_roots, "root", "left").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_roots, "node")
        .select(new_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("links")
    )
    return degrees.filter("is_upper = 1 AND links > 1").isEmpty()
