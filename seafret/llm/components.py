"""Connected components, both distributed on Spark and in memory for small graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from seafret.llm.tables import materialise, with_group_aggregates


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node in ``input_edges`` (node, root) to its root, the smallest node in its component.

    Roots get no row of their own. Each iteration hooks every node to its smallest neighbour, applies
    pointer jumping and moves the other edges to the parents, so even long chains converge quickly.
    Only distributed aggregations and joins are used, so no task has to hold an entire component.
    """
    edges = materialise(_canonicalise_edges(input_edges.withColumn("moved", lit(True))))
    while not edges.filter("moved").isEmpty():
        parents = materialise(
            edges.groupBy("node").agg(F.min("root").alias("parent")), size_of=edges
        )
        grandparents = parents.toDF("root", "grandparent")
        is_parent_edge = col("root") == col("parent")
        updated_edges = _canonicalise_edges(
            edges.join(parents, "node")
            .join(grandparents, "root", "left")
            .select(
                when(is_parent_edge, col("node"))
                .otherwise(col("parent"))
                .alias("node"),
                coalesce("grandparent", "root").alias("root"),
                (~is_parent_edge | col("grandparent").isNotNull()).alias("moved"),
            )
        )
        edges = materialise(updated_edges, size_of=edges)
    return edges.drop("moved")


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``, defaulting to the node itself if it is not in ``roots``."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def with_component_ids(
    members: DataFrame, roots: DataFrame, id_column: str
) -> DataFrame:
    """Add ``root`` and ``component_id``, the minimum id among rows with the same root."""
    members_with_roots = materialise(with_roots(members, roots))
    return with_group_aggregates(
        members_with_roots, ["root"], F.min(id_column).alias("component_id")
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each (``left``, ``right``) pair, labelling each by its lowest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    non_loop_edges = edges.filter(col("node") != col("root"))
    return non_loop_edges.groupBy(*endpoints).agg(bool_or("moved").alias("moved"))
