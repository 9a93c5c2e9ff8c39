"""Modularity-based community detection that groups areas into zones that visitors mostly move within.

Areas are reassigned and zones are merged until neither improves modularity. For total edge weight m,
merging two nodes with weighted degrees d and e, connected by an edge of weight w, gives a modularity gain of
w / m - d * e / (2 * m * m). For every area, this gain summed over all zones is positive, so moving an area
to a new singleton zone is never the best option.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.graph import symmetrise_links
from footfall.session import ScratchSpace, materialize

MIN_MODULARITY_GAIN = 1e-7


def find_zones(trips: DataFrame) -> DataFrame:
    """Return (area_id, moves, zone_id) from (from_area, to_area, trips). A zone's ID is its minimum area ID."""
    directed_edges = trips.selectExpr(
        "from_area AS source", "to_area AS target", "trips AS weight"
    )
    with ScratchSpace(trips.sparkSession) as scratch:
        edges = scratch.keep(_sum_edge_weights(symmetrise_links(directed_edges)))
        nodes = edges.groupBy(F.col("source").alias("part")).agg(
            F.sum("weight").alias("moves")
        )
        membership = scratch.keep(nodes.withColumn("zone", F.col("part")))
        total_weight = (membership.agg(F.sum("moves")).collect()[0][0] or 0) / 2
        while total_weight:
            updates, join_key = (
                scratch.keep(
                    _select_compatible_reassignments(edges, membership, total_weight)
                ),
                "part",
            )
            if updates.isEmpty():
                # Merge zones by reassigning nodes of the contracted graph.
                updates, join_key = (
                    scratch.keep(
                        _select_compatible_reassignments(
                            *_contract_graph(edges, membership), total_weight
                        ),
                        updates,
                    ),
                    "zone",
                )
                if updates.isEmpty():
                    break
            joined = membership.join(
                updates.withColumnRenamed("part", join_key), join_key, "left"
            )
            membership = scratch.keep(
                joined.selectExpr("part", "moves", "coalesce(new_zone, zone) AS zone"),
                membership,
            )
            scratch.free(updates)
        zone_ids = membership.groupBy("zone").agg(F.min("part").alias("zone_id"))
        return materialize(
            membership.join(zone_ids, "zone").selectExpr(
                "part AS area_id", "moves", "zone_id"
            )
        )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _contract_graph(
    edges: DataFrame, membership: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each zone into a single node and return the resulting edges and nodes."""
    for endpoint in ("source", "target"):
        edges = (
            edges.join(membership.selectExpr(f"part AS {endpoint}", "zone"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("zone", endpoint)
        )
    nodes = (
        membership.groupBy("zone")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("part", F.col("zone"))
    )
    return _sum_edge_weights(edges.filter("source != target")), nodes


def _select_compatible_reassignments(
    edges: DataFrame, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Return (part, new_zone) reassignments that are guaranteed to increase modularity when applied together.

    Each node proposes its best zone. Proposals conflict if they enter or leave the same zone, or if a node enters
    the zone that a neighbour leaves. A proposal is accepted if its gain exceeds the worst-case penalty from all
    higher-ranked proposals, so the top-ranked one is always accepted.
    """
    proposals = _propose_reassignments(edges, nodes, total_weight)

    def sum_higher_ranked_degrees(zone_col: str) -> Column:
        window = (
            Window.partitionBy(zone_col)
            .orderBy(F.desc("strength"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("moves").over(window), F.lit(0))

    conflicting_degree = sum_higher_ranked_degrees("zone") + sum_higher_ranked_degrees(
        "new_zone"
    )
    same_zone_penalty = (
        F.col("moves") / total_weight * conflicting_degree / total_weight / 2
    )
    neighbour_proposals = proposals.selectExpr(
        "part AS target",
        "zone AS left",
        "new_zone AS entered",
        "strength AS their_strength",
    )
    conflicting_weight = F.expr(
        "if(their_strength > strength, weight * (int(left = new_zone) + int(entered = zone)), 0)"
    )
    return (
        proposals.withColumn("spare", F.col("strength.gain") - same_zone_penalty)
        .join(edges.withColumnRenamed("source", "part"), "part")
        .join(neighbour_proposals, "target", "left")
        .groupBy("part", "new_zone")
        .agg(
            (F.max("spare") - F.sum(conflicting_weight) / total_weight).alias(
                "sure_gain"
            )
        )
        .filter(F.col("sure_gain") > MIN_MODULARITY_GAIN)
        .select("part", "new_zone")
    )


def _propose_reassignments(
    edges: DataFrame, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Return (part, moves, zone, new_zone, strength) for each node whose reassignment alone increases modularity."""
    # Add zero-weight self-loops so that each node's current zone is always a candidate.
    edges_with_loops = edges.union(nodes.selectExpr("part", "part", "0"))
    zone_degrees = nodes.groupBy(F.col("zone").alias("new_zone")).agg(
        F.sum("moves").alias("zone_moves")
    )
    is_current_zone = F.col("zone") == F.col("new_zone")
    other_nodes_degree = F.col("zone_moves") - F.when(
        is_current_zone, F.col("moves")
    ).otherwise(0)
    gain = (
        F.col("tie") / total_weight
        - F.col("moves") / total_weight * other_nodes_degree / total_weight / 2
    )
    return (
        edges_with_loops.join(
            nodes.selectExpr("part AS target", "zone AS new_zone"), "target"
        )
        .groupBy(F.col("source").alias("part"), "new_zone")
        .agg(F.sum("weight").alias("tie"))
        .join(nodes, "part")
        .join(zone_degrees, "new_zone")
        .groupBy("part", "moves", "zone")
        .agg(
            F.max(F.struct(gain.alias("pull"), "new_zone")).alias("best"),
            F.max(F.when(is_current_zone, gain)).alias("home"),
        )
        .selectExpr(
            "part",
            "moves",
            "zone",
            "best.new_zone",
            "struct(best.pull - home AS gain, part) AS strength",
        )
        .filter(F.col("strength.gain") > MIN_MODULARITY_GAIN)
    )
