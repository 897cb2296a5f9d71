"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.sources.workspace import Materializer, materialize


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = df.join(representatives.withColumnRenamed("a", column), column, "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def with_component(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a ``component`` column with the representative node of each connected component of ``edges`` (a, b).

    Each iteration contracts every node into the minimum of itself and its neighbours. Iterations alternate between
    ordering nodes by value, which collapses a star centred on its minimum node in one step, and by hash, which
    shrinks any graph by a constant fraction. Even a long chain therefore converges in a logarithmic number of
    iterations. ``materializer`` persists the results of each iteration.
    """
    labelled = nodes.withColumn("component", F.col(node_col))
    for iteration in itertools.count():
        edges = materializer(
            edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct()
        )
        if edges.isEmpty():
            return labelled

        ranks = {
            endpoint: (
                F.xxhash64(F.lit(iteration), endpoint) if iteration % 2 else F.lit(0)
            )
            for endpoint in "ab"
        }
        src, dst = (
            F.struct(rank, F.col(endpoint).alias("node"))
            for endpoint, rank in ranks.items()
        )
        symmetric_edges = edges.union(edges.select("b", "a"))
        representatives = materializer(
            symmetric_edges.groupBy("a").agg(
                F.min(F.least(src, dst))["node"].alias("leader")
            )
        )
        edges = _relabel(_relabel(edges, "a", representatives), "b", representatives)
        labelled = _relabel(labelled, "component", representatives)
