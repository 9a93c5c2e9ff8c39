"""Graph algorithms on edge lists with `source` and `target` columns.

Each iteration is checkpointed to shared storage to truncate lineage and tolerate executor loss.
Checkpoints are released as soon as they are no longer needed.
"""

import math
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import ScratchSpace, materialize

# Number of fixed-point iterations that are planned, executed and combined in each solver cycle.
SUBSTITUTIONS = 8
# Up to this many edges, finishing in a single task is cheaper than another distributed iteration.
MAX_TASK_LINKS = 500_000

_ENDPOINT_COLUMNS = ("source", "target")


def symmetrise_links(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = F.array(
        F.struct("source", "target"),
        F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
    )
    return edges.select(
        F.inline(directions),
        *(name for name in edges.columns if name not in _ENDPOINT_COLUMNS),
    )


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Return (node, component) for every node connected to another. Each component is labelled by one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is merged into the node
    with the smallest hash among itself and its neighbours. The graph shrinks by a constant factor per
    iteration, so long chains take O(log n) iterations and a high-degree node costs one partial aggregation.
    Once an iteration leaves at most `max_task_links` edges, a single task processes the remainder.
    """

    def drop_loops_and_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("source") != F.col("target"))
            .select("source", "target")
            .distinct()
        )

    with ScratchSpace(edges.sparkSession) as scratch:
        checkpoint = scratch.keep(drop_loops_and_duplicates(edges))
        edges, mappings, edge_count = symmetrise_links(checkpoint), [], math.inf
        while edge_count > max_task_links:
            hashed = (
                F.struct(
                    F.xxhash64(end, F.lit(len(mappings))), F.col(end).alias("node")
                )
                for end in _ENDPOINT_COLUMNS
            )
            representative = F.min(F.least(*hashed))["node"].alias("component")
            mappings.append(
                scratch.keep(
                    edges.groupBy(F.col("source").alias("node")).agg(representative)
                )
            )
            for end in _ENDPOINT_COLUMNS:
                edges = (
                    edges.join(mappings[-1].toDF(end, "merged"), end)
                    .drop(end)
                    .withColumnRenamed("merged", end)
                )
            edges = checkpoint = scratch.keep(
                drop_loops_and_duplicates(edges), replacing=checkpoint
            )
            edge_count = edges.count()

        components = _local_components(edges)
        while mappings:
            joined = mappings.pop().join(
                components.toDF("component", "final"), "component", "left"
            )
            persist = scratch.keep if mappings else materialize
            components = persist(
                joined.select(
                    "node", F.coalesce("final", "component").alias("component")
                )
            )
        return components


def _local_components(edges: DataFrame) -> DataFrame:
    """Compute connected components with union-find. The edges must fit in a single task."""

    def label_components(batches):
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for batch in batches:
            for source, target in zip(*batch.to_pydict().values()):
                parent[find_root(source)] = find_root(target)
        if parent:
            columns = [list(parent), [find_root(node) for node in parent]]
            yield pa.record_batch(columns, schema=batch.schema).rename_columns(
                ["node", "component"]
            )

    return edges.coalesce(1).mapInArrow(
        label_components, edges.toDF("node", "component").schema
    )


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the cheapest path (source, target, cost, hops) for each connected pair, breaking ties by fewest hops.

    Costs must be non-negative. Each iteration extends only the paths improved by the previous one.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.select("source", "target", "cost"))
        next_hops = edges.toDF("target", "beyond", "extra")
        paths = edges.withColumns({"hops": F.lit(1), "improved": F.lit(True)})
        while not paths.filter("improved").isEmpty():
            extended = (
                paths.filter("improved")
                .join(next_hops, "target")
                .filter(F.col("source") != F.col("beyond"))
                .select(
                    "source",
                    "beyond",
                    F.col("cost") + F.col("extra"),
                    F.col("hops") + 1,
                    "improved",
                )
            )
            candidates = paths.withColumn("improved", F.lit(False)).union(extended)
            shortest = candidates.groupBy(*_ENDPOINT_COLUMNS).agg(
                F.min(F.struct("cost", "hops", "improved")).alias("path")
            )
            paths = scratch.keep(
                shortest.select(*_ENDPOINT_COLUMNS, "path.*"), replacing=paths
            )
        return materialize(paths.drop("improved"))


def solve_fixed_point(
    constants: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-11,
    max_cycles: int = 100,
) -> DataFrame:
    """Return (node, value) such that value(source) = constant + sum(weight * value(target)) over its outgoing edges.

    `constants` must contain (node, constant) for every node, and each node pair may have at most one edge.
    Fixed-point iteration must converge, as it does for any absorbing random walk.

    Plain iteration takes hundreds of steps when walks are long. Each cycle therefore runs a few iterations and
    combines their corrections with the coefficients that minimise the residual (reduced rank extrapolation). Only
    inner products are collected to the driver. Raises ArithmeticError if `tolerance` is not met within `max_cycles`.
    """
    with ScratchSpace(constants.sparkSession) as scratch:
        constants = scratch.keep(
            constants.select("node", F.col("constant").cast("double"))
        )
        # Zero-weight self-loops carry each node's other columns through to the next iteration.
        self_loops = constants.selectExpr("node", "node", "0D", "true")
        edges = scratch.keep(
            edges.selectExpr("source", "target", "weight", "false AS keeps").union(
                self_loops
            )
        )
        values, checkpoint, min_error = (
            constants.withColumn("value", F.col("constant")),
            None,
            math.inf,
        )
        terms = [f"term_{power}" for power in range(SUBSTITUTIONS + 1)]
        for _ in range(max_cycles):
            residual = (F.col("constant") + F.col("pulled") - F.col("value")).alias(
                terms[0]
            )
            state = _with_weighted_neighbour_sum(
                values, edges, "value", "pulled"
            ).select(*values.columns, residual)
            state = checkpoint = scratch.keep(state, replacing=checkpoint)
            if state.filter(F.abs(terms[0]) > tolerance * F.abs("value")).isEmpty():
                return materialize(state.select("node", "value"))
            for current_term, next_term in pairwise(terms):
                state = _with_weighted_neighbour_sum(
                    state, edges, current_term, next_term
                )
            checkpoint = scratch.keep(state, replacing=checkpoint)
            coeffs, error = _least_squares_coefficients(checkpoint, terms)
            # Extrapolation can stall, so fall back to plain iteration, which cannot, when the improvement is small.
            if error >= min_error / 2:
                coeffs = [1.0] * SUBSTITUTIONS
            min_error = min(error, min_error)
            correction = sum(coeff * F.col(term) for coeff, term in zip(coeffs, terms))
            values = checkpoint.select(
                "node", "constant", (F.col("value") + correction).alias("value")
            )
    raise ArithmeticError(f"no fixed point within {max_cycles} cycles")


def _with_weighted_neighbour_sum(
    nodes: DataFrame, edges: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the weighted sum of `input_col` over the targets of each node's outgoing edges."""
    passthrough_cols = (
        F.max(F.when(F.col("keeps"), F.col(name))).alias(name)
        for name in nodes.columns[1:]
    )
    grouped = edges.join(nodes.withColumnRenamed("node", "target"), "target").groupBy(
        F.col("source").alias("node")
    )
    return grouped.agg(
        *passthrough_cols, F.sum(F.col("weight") * F.col(input_col)).alias(output_col)
    )


def _least_squares_coefficients(
    df: DataFrame, terms: list[str]
) -> tuple[list[float], float]:
    """Return the least-squares coefficients that minimise the residual `terms[0]`, and the resulting residual norm.

    Adding `terms[i]` to the values reduces the residual by `terms[i] - terms[i + 1]`.
    """
    vectors = [
        *(F.col(term) - F.col(next_term) for term, next_term in pairwise(terms)),
        F.col(terms[0]),
    ]
    inner_products = df.agg(
        *(F.sum(a * b) for a, b in combinations_with_replacement(vectors, 2))
    ).collect()[0]
    gram = np.zeros((len(vectors), len(vectors)))
    gram[np.triu_indices_from(gram)] = gram.T[np.triu_indices_from(gram)] = (
        inner_products
    )
    norms = np.sqrt(gram.diagonal()[:-1]).clip(min=1e-150)
    scaled_gram = gram[:-1, :-1] / np.outer(norms, norms)
    coeffs = np.linalg.lstsq(scaled_gram, gram[:-1, -1] / norms, rcond=1e-14)[0] / norms
    return coeffs.tolist(), math.sqrt(
        max(gram[-1, -1] - coeffs @ gram[:-1, -1], 1e-14 * gram[-1, -1])
    )
