"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each iteration is two aggregations and
two joins, so a high-degree node's edges are pre-aggregated before the shuffle and split across tasks in the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.session import stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``key`` to ``root``, the smallest key in its component. Roots get no row of their own.

    ``pairs`` is a two-column undirected edge list; duplicate edges and self-loops are ignored.
    """
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        F.greatest(src_col, dst_col).alias("key"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = stored(edges.filter("key != root").distinct())
    while not _is_star_forest(edges):
        edges = _small_star_step(_large_star_step(edges))
    return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = stored(
        edges.groupBy(F.col("key").alias("via")).agg(F.min("root").alias("lowest"))
    )
    joined = edges.join(min_neighbours, F.col("root") == F.col("via"), "left")
    return stored(
        joined.select("key", F.coalesce("lowest", "root").alias("root")).distinct()
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = stored(edges.groupBy("key").agg(F.min("root").alias("lowest")))
    child = F.when(F.col("root") == F.col("lowest"), F.col("key")).otherwise(
        F.col("root")
    )
    return stored(
        edges.join(min_neighbours, "key")
        .select(child.alias("key"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either one parent and no children, or no parent."""
    nodes = edges.select(
        F.posexplode(F.array("key", "root")).alias("is_parent", "node")
    )
    stats = nodes.groupBy("node").agg(
        F.count_if(F.col("is_parent") == 0).alias("ups"),
        F.max("is_parent").alias("down"),
    )
    return stats.filter("ups + down > 1").count() == 0
