"""Duplicate clusters, computed as connected components over verified duplicate pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph import connected_components
from footfall.session import ScratchSpace


def with_component(df: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    """Add the component id of each row's `node` as `output_col`. An isolated node is its own component."""
    return (
        df.join(components, "node", "left")
        .withColumn(output_col, F.coalesce("component", "node"))
        .drop("component")
    )


def with_component_min(
    nodes: DataFrame, edges: DataFrame, value_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Add a `least` column with the minimum of `value_col` over each node's connected component."""
    labelled = scratch.keep(with_component(nodes, connected_components(edges), "class"))
    component_mins = scratch.keep(
        labelled.groupBy("class").agg(F.min(value_col).alias("least"))
    )
    return labelled.join(component_mins, "class").drop("class")


def find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's task-local component. Edges `src` and `dst` index into `nodes`.

    One edge from each node to its root gives the same connectivity as the full edge list.
    """
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
    return roots
