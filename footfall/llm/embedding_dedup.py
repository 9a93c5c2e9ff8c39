"""Near-duplicate detection by cosine similarity, with cross-polytope LSH candidates verified in double precision.

Candidate pairs are never shuffled. Each is verified in a *tile* of bounded size and counted only in the first bucket
where it collides; a tile emits a count and one edge per vector. Two optimisations skip pairwise comparisons:
exact duplicates are merged first, and vectors within half the threshold angle of a common leader form a *core*,
which is a clique by the triangle inequality.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import to_list_array, map_batches, flatten_lists
from footfall.llm.classes import find_component_roots, with_component_min
from footfall.llm.cross_polytope import CrossPolytope, first_matching_bucket
from footfall.llm.ordering import fingerprint
from footfall.session import ScratchSpace, materialize

_HASH_BATCH_SIZE = 1024


def find_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    lsh: CrossPolytope | None = None,
    part_rows: int = 128,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Vectors with the same label and dimension match if their cosine similarity is at least `min_cosine`; there are
    no false positives. The default LSH parameters scale with the input, giving over 99.9% recall at similarity 0.98
    for any input size, and higher recall for closer pairs.
    `n_links` is the number of other rows matched directly, `component_id` is the smallest id in the connected
    component, and `kept` is true if that is the row's own id.
    Each bucket is split into parts of about `part_rows` vectors, and each tile compares two parts.

    A vector never matches if it is null, empty or all zeros, has a null or non-finite element, or has a null label.
    Rows with duplicate ids count as separate vectors, and `component_id` is null only if every id in the component
    is null. Other columns are ignored.
    """
    lsh = lsh or CrossPolytope.for_size(vectors.count())
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    dedup_key = F.when(is_valid, fingerprint("label", "embedding")).alias("key")
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long"), "label", "embedding", dedup_key
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        nodes = scratch.keep(_with_buckets(_distinct_vectors(keyed_vectors), lsh))
        cores = scratch.keep(
            _find_dense_cores(nodes, lsh, min_cosine, part_rows, scratch)
        )
        tiles = _build_tiles(nodes, cores, lsh, part_rows, scratch)
        matches = scratch.keep(_verify_candidates(tiles, lsh, min_cosine))

        core_sizes = scratch.keep(
            cores.groupBy("core").agg(F.sum("copies").alias("clique"))
        )
        node_degrees = (
            nodes.select("node", "key", "copies", "first_id")
            .join(
                cores.join(core_sizes, "core").select("node", "clique"), "node", "left"
            )
            .join(
                matches.groupBy("node").agg(F.sum("n_links").alias("verified")),
                "node",
                "left",
            )
            .selectExpr(
                "node",
                "key",
                "first_id",
                "coalesce(clique, copies) - 1 + coalesce(verified, 0) AS n_links",
            )
        )
        edges = (
            matches.select("node", "anchor")
            .union(cores.select("node", "core"))
            .toDF("source", "target")
        )
        components = with_component_min(node_degrees, edges, "first_id", scratch)
        results = (
            keyed_vectors.filter(is_valid)
            .join(components, "key")
            .select("vec_id", "n_links", F.col("least").alias("component_id"))
            .union(
                keyed_vectors.filter(F.col("key").isNull()).select(
                    "vec_id", F.lit(0), "vec_id"
                )
            )
        )
        return materialize(
            results.withColumn(
                "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
            )
        )


def _distinct_vectors(keyed_vectors: DataFrame) -> DataFrame:
    return (
        keyed_vectors.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            *(F.first(name).alias(name) for name in ("label", "embedding")),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "dimension": F.size("embedding")}
        )
    )


def _matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two to prevent overflow."""
    matrix = flatten_lists(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_buckets(nodes: DataFrame, lsh: CrossPolytope) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["dimension"].to_numpy()
            for dimension_batch in (
                batch.filter(dimensions == dimension)
                for dimension in np.unique(dimensions)
            ):
                for chunk in pa.table(dimension_batch).to_batches(_HASH_BATCH_SIZE):
                    buckets = lsh.buckets(_matrix(chunk["embedding"]))
                    offsets = np.arange(len(chunk) + 1) * buckets[0].size
                    yield chunk.append_column(
                        "buckets", to_list_array(buckets.ravel(), offsets)
                    )

    return map_batches(
        nodes,
        add_buckets,
        nodes.withColumn("buckets", F.lit(None).cast("array<long>")).schema,
    )


def _explode_probes(
    nodes: DataFrame, lsh: CrossPolytope, *extra_cols: str
) -> DataFrame:
    """Return one row per vector and probed bucket. `cell` is a hash of the label, dimension and bucket."""
    probes = nodes.select(
        "node",
        "label",
        "dimension",
        *extra_cols,
        F.posexplode("buckets").alias("probe", "bucket"),
    )
    is_primary = (F.col("probe") % lsh.probes == 0).alias("at_home")
    return probes.select(
        "node",
        *extra_cols,
        "bucket",
        is_primary,
        F.xxhash64("label", "dimension", "bucket").alias("cell"),
    )


def _cosine(left: str, right: str) -> Column:
    def dot(a: str, b: str) -> Column:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: x.cast("double") * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    squared_norm_product = dot(left, left) * dot(right, right)
    return F.when(
        squared_norm_product.between(1e-200, 1e200),
        dot(left, right) / F.sqrt(squared_norm_product),
    )


def _find_dense_cores(
    nodes: DataFrame,
    lsh: CrossPolytope,
    min_cosine: float,
    part_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (node, copies, core) for vectors within half the threshold angle of their leader.

    A vector's leader is the smallest node among the primary members of the oversized buckets it probes.
    """
    probes = _explode_probes(nodes, lsh)
    cell_stats = (
        probes.filter("at_home")
        .groupBy("cell")
        .agg(F.min("node").alias("core"), F.count("*").alias("count"))
    )
    leaders = scratch.keep(cell_stats.filter(F.col("count") > part_rows))
    assignments = scratch.keep(
        probes.join(leaders, "cell").groupBy("node").agg(F.min("core").alias("core"))
    )
    min_core_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
    return (
        assignments.join(nodes, "node")
        .join(
            nodes.select(
                F.col("node").alias("core"), F.col("embedding").alias("leader")
            ),
            "core",
        )
        .filter(_cosine("embedding", "leader") >= min_core_cosine)
        .select("node", "copies", "core")
    )


def _build_tiles(
    nodes: DataFrame,
    cores: DataFrame,
    lsh: CrossPolytope,
    part_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a (bucket, low, high, members) tile for each pair of bucket parts that must be compared.

    A bucket's largest core gets dedicated parts, which are not compared with each other. Embeddings are joined
    only for buckets that contain candidate pairs.
    """
    probes = _explode_probes(
        nodes.join(cores.drop("copies"), "node", "left"), lsh, "core"
    )
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("count", "core")))
    largest_core_size = F.coalesce(largest_core["count"], F.lit(0))
    cells = scratch.keep(
        probes.groupBy("cell", "core")
        .agg(F.count("*").alias("count"), F.bool_or("at_home").alias("inhabited"))
        .groupBy("cell")
        .agg(
            (F.bool_or("inhabited") & (F.sum("count") > 1)).alias("has_meeting"),
            largest_core["core"].alias("main_core"),
            F.ceil(largest_core_size / part_rows).alias("core_parts"),
            F.ceil((F.sum("count") - largest_core_size) / part_rows).alias(
                "loose_parts"
            ),
        )
        .filter("has_meeting AND loose_parts > 0")
    )
    part_expr = "if(core = main_core, loose_parts + pmod(hash(node), core_parts), pmod(hash(node), loose_parts))"
    other_part_expr = (
        "explode(sequence(0, loose_parts + if(core = main_core, 0, core_parts) - 1))"
    )
    # Assign a unique negative core id to each vector that is not in a core.
    core_id = F.coalesce("core", -1 - F.col("node")).alias("core")
    return (
        probes.join(cells, "cell")
        .join(nodes, "node")
        .selectExpr("*", f"{part_expr} AS part", f"{other_part_expr} AS opposite")
        .selectExpr(
            "*", "least(part, opposite) AS low", "greatest(part, opposite) AS high"
        )
        .groupBy("label", "dimension", "bucket", "low", "high")
        .agg(
            F.collect_list(
                F.struct("node", "copies", core_id, "part", "buckets", "embedding")
            ).alias("members")
        )
        .select("bucket", "low", "high", "members")
    )


def _verify_candidates(
    tiles: DataFrame, lsh: CrossPolytope, min_cosine: float
) -> DataFrame:
    """Return (node, n_links, anchor) for each vector matched in a tile. `anchor` is its tile-local component root."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].values
            nodes, copies, cores, parts = (
                members.field(name).to_numpy()
                for name in ("node", "copies", "core", "part")
            )
            buckets = flatten_lists(members.field("buckets")).reshape(
                -1, lsh.tables, lsh.probes
            )
            embeddings = members.field("embedding")
            n_links = np.zeros_like(nodes)
            roots = nodes.copy()
            tile_slices = itertools.starmap(
                slice, itertools.pairwise(batch["members"].offsets.to_pylist())
            )
            for tile, bucket, low, high in zip(
                tile_slices,
                *batch.select(["bucket", "low", "high"]).to_pydict().values(),
            ):
                src, dst = _find_similar_pairs(
                    _matrix(embeddings[tile]),
                    parts[tile] == low,
                    parts[tile] == high,
                    min_cosine,
                )
                if not len(src):
                    continue
                src, dst = np.where(
                    nodes[tile][src] < nodes[tile][dst], [src, dst], [dst, src]
                )
                keep_mask = (cores[tile][src] != cores[tile][dst]) & (
                    first_matching_bucket(buckets[tile][src], buckets[tile][dst])
                    == bucket
                )
                src, dst = src[keep_mask], dst[keep_mask]
                np.add.at(
                    n_links[tile],
                    np.append(src, dst),
                    copies[tile][np.append(dst, src)],
                )
                roots[tile] = find_component_roots(nodes[tile], src, dst)
            yield pa.record_batch(
                {"node": nodes, "n_links": n_links, "anchor": roots}
            ).filter(n_links > 0)

    return map_batches(tiles, verify_tiles, "node long, n_links long, anchor long")


def _find_similar_pairs(
    vectors: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, ...]:
    """Return the row indices of left/right pairs with cosine similarity of at least `min_cosine`.

    Each pair is returned once, even if both masks select the same rows.
    """
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cosines = (
        vectors[left_mask]
        @ vectors[right_mask].T
        / np.sqrt(np.outer(squared_norms[left_mask], squared_norms[right_mask]))
    )
    src, dst = np.nonzero(cosines >= min_cosine)
    src = np.flatnonzero(left_mask)[src]
    dst = np.flatnonzero(right_mask)[dst]
    dedup_mask = (src < dst) | ~right_mask[src]
    return src[dedup_mask], dst[dedup_mask]
