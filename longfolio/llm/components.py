"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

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

from longfolio.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``pairs`` is a two-column edge list. Minima are aggregated before the shuffle and joined from
    checkpoints, so a high-degree node's edges neither overload a task nor get collected.
    """
    node_cols = pairs.columns
    edges = pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_forest_of_stars(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return materialize(joined.select("node", coalesce("lowest", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_min_neighbours(edges), "node")
    return materialize(
        joined.select(node.alias("node"), col("lowest").alias("root")).distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_upper").alias("upper"), count("*").alias("all")
    )
    return degrees.filter((col("upper") == 1) & (col("all") > 1)).count() == 0
