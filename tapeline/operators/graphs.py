"""Graph algorithms implemented as iterative joins, with a reliable checkpoint per iteration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.lookups import prepare_for_skew_join
from tapeline.session import reliable_checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``'s minimum node.

    Each iteration hooks components to their smallest neighbour and contracts them, so the edge set
    shrinks quickly and even a long chain converges in a logarithmic number of iterations.
    """
    active_edges_df = reliable_checkpoint(
        edges_df.select("a", "b").union(edges_df.select("b", "a"))
    )
    labels_df = active_edges_df.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).distinct()
    while not active_edges_df.isEmpty():
        parents_df = (
            active_edges_df.groupBy("a")
            .agg(F.min(F.least("a", "b")))
            .toDF("node", "parent")
        )
        roots_df = _compress_paths(prepare_for_skew_join(parents_df))
        labels_df = _replace_with_parents(labels_df, "component", roots_df)
        contracted_df = _replace_with_parents(
            _replace_with_parents(active_edges_df, "a", roots_df), "b", roots_df
        )
        active_edges_df = reliable_checkpoint(
            contracted_df.filter(F.col("a") != F.col("b")).distinct()
        )
    return labels_df


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, which halves the depth each iteration."""
    while True:
        updated_df = _replace_with_parents(
            forest_df.withColumn("before", F.col("parent")), "parent", forest_df
        )
        forest_df = reliable_checkpoint(updated_df)
        if forest_df.filter(F.col("parent") != F.col("before")).isEmpty():
            return forest_df


def _replace_with_parents(
    df: DataFrame, node_col: str, forest_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if it has one."""
    parents_df = forest_df.select(
        F.col("node").alias(node_col), F.col("parent").alias("_parent")
    )
    joined_df = df.join(parents_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_parent", node_col)).select(
        *df.columns
    )


def find_shortest_paths(
    edges_df: DataFrame, targets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find each node's fewest-hop path to a target, by breadth-first search per ``keys`` group.

    Edges go from ``node`` to ``next`` and have a ``name`` and a ``factor``; targets have a
    ``node``. Ties go to the lexicographically smallest sequence of names. For each node with a
    path, the result has ``hops``, the edge names (``route``) and the product of factors (``rate``).
    """
    initial_cols = [
        F.array().cast("array<string>").alias("route"),
        F.lit(1.0).alias("rate"),
    ]
    visited_df = frontier_df = targets_df.select(*keys, "node", *initial_cols)
    while True:
        extended_path = F.struct(
            F.array_prepend("route", F.col("name")).alias("route"),
            (F.col("factor") * F.col("rate")).alias("rate"),
        )
        frontier_df = reliable_checkpoint(
            edges_df.join(
                frontier_df.withColumnRenamed("node", "next"), [*keys, "next"]
            )
            .join(visited_df, [*keys, "node"], "left_anti")
            .groupBy(*keys, "node")
            .agg(F.min(extended_path).alias("best"))
            .select(*keys, "node", "best.*")
        )
        if frontier_df.isEmpty():
            return visited_df.withColumn("hops", F.size("route"))
        visited_df = visited_df.union(frontier_df)
