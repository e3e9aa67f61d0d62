"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is roughly logarithmic in the chain length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tallyworks.operators.joins import lookup_join
from tallyworks.sources.scratch import materialize, materialize_with_metrics


def find_connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the minimum node of its component. Roots have no row of their own."""
    oriented_edges = input_edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    edges = materialize(oriented_edges.filter(col("high") != col("low")).distinct())
    unchanged_steps, step_fn = 0, _large_star
    while unchanged_steps < 2:
        next_edges = (
            step_fn(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges, metrics = materialize_with_metrics(next_edges, moved=count_if("moved"))
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
        step_fn = _small_star if step_fn is _large_star else _large_star
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    min_neighbours = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(
        edges.select("high", "low"),
        min_neighbours.withColumnRenamed("node", endpoint),
        [endpoint],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    is_moved = col("low") != col("lowest")
    return _with_min_neighbour(edges, "high").select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_moved.alias("moved"),
    )
