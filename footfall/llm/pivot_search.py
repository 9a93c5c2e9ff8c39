"""Exact top-k inner product search on a pivot-distance index (iDistance; Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Consecutive keys form *annuli* around the
pivots. By the triangle inequality, the gap between an annulus and a query's distance to its pivot is a lower bound
on the query's distance to any vector in the annulus, which gives an upper bound on their inner product.

Each query first probes its home annulus, the one that contains it. Its k-th best score there becomes its minimum
score (`floor`), and it then probes only annuli whose upper bound reaches that score. Tasks scan an annulus ring by
ring, raising the minimum scores as they go. Nearby queries are batched (`wave`), so each task holds one annulus and
one query batch, and neither table is broadcast. Bounds are checked per batch before they are checked per query, and
a large group of duplicate vectors requires probing at most three annuli.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import to_list_array, map_batches, flatten_lists
from footfall.llm.ordering import with_range_bucket, with_prefix_sum
from footfall.session import ScratchSpace, materialize

_RINGS_PER_ANNULUS = 16
_LLOYD_STEPS = 8
_ROWS_AT_ONCE = 2048
_ANNULUS = ["pivot", "page"]
_INT64 = np.iinfo(np.int64)
# Far from a pivot, rounding error can exceed the gap between two distances. Scale the larger one down to compensate.
_SHRINK = 1 - 1e-10


@dataclass(frozen=True)
class PivotIndex:
    """An index of vectors by nearest pivot and distance to that pivot.

    `rows` has columns (vec_id, vector, square, pivot, distance, page), and `annuli` has one row per pivot and page.

    An annulus spans distances `inner` to `outer` and is the home annulus for distances in (`after`, `up_to`]. If it
    and the previous annulus contain only copies of one vector, `outranked_by` is the number of distinct ids in the
    previous annulus.
    """

    pivots: np.ndarray
    rows: DataFrame
    annuli: DataFrame
    page_rows: int


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return (vec_id, vector), quantising each component x of `embedding` to floor(scale * x) so scores are exact.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Components are integers
    stored as doubles, since large values would overflow a long. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    floored = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x),
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_embeddings.select(
        F.col("vec_id").cast("long"), floored.alias("vector")
    )


def build_index(
    vectors: DataFrame,
    page_rows: int = 4096,
    max_pivots: int = 1024,
    sample_rows: int = 20_000,
) -> PivotIndex:
    """Build an index over all rows of `vectors`, as returned by `quantise`. Shorter vectors are treated as zero-padded.

    Pivots are k-means centroids fitted on at most `sample_rows` rows. They affect pruning but never the results.
    """
    n_rows, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    row_hash = F.xxhash64("vec_id", "vector")
    sample = (
        vectors.filter(F.pmod(row_hash, F.lit(max(n_rows, 1))) < sample_rows)
        .orderBy(row_hash)
        .limit(sample_rows)
    )
    n_pivots = min(max_pivots, math.ceil(2 * n_rows / page_rows))
    pivots = _fit_centroids(
        _matrix(sample.toArrow()["vector"], dimension or 1).astype(float), n_pivots
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        index_rows = materialize(
            _assign_pages(vectors, pivots, page_rows, scratch).drop("serial")
        )
        return PivotIndex(
            pivots,
            index_rows,
            materialize(_build_annuli(index_rows, scratch)),
            page_rows,
        )


def top_k(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` highest inner products, or all if there are fewer.

    `queries` has columns (vec_id, vector). Rows with the query's own id are excluded, and ties go to the smaller id.
    Query rows are deduplicated, but duplicate indexed rows can occupy several ranks.
    The result is empty if there are no queries or no indexed rows. The search fails if a score that belongs in the
    result reaches the int64 limits.
    """
    with ScratchSpace(queries.sparkSession) as scratch:
        paged = _assign_pages(
            queries.select("vec_id", "vector").distinct(),
            index.pivots,
            index.page_rows,
            scratch,
        )
        queries = scratch.keep(
            paged.withColumnsRenamed(
                {"vec_id": "query_id", "serial": "query", "page": "wave"}
            )
        )

        no_threshold = {"floor": F.lit(_INT64.min), "floor_id": F.lit(_INT64.max)}
        home_probes = scratch.keep(
            _select_probes(
                queries.withColumns(no_threshold),
                index.annuli,
                _is_home_annulus,
                scratch,
            )
        )
        home_hits = scratch.keep(
            _keep_top_k(
                _search(index, home_probes, queries.withColumns(no_threshold), k), k
            )
        )

        min_scores = home_hits.filter(F.col("rank") == k).selectExpr(
            "query", "score AS floor", "vec_id AS floor_id"
        )
        queries = queries.join(min_scores, "query", "left")
        queries = queries.withColumns(
            {name: F.coalesce(name, default) for name, default in no_threshold.items()}
        )
        # One of the ids that outrank an annulus may be the query's own, so pruning it requires k + 1 of them.
        candidate_annuli = index.annuli.filter(F.col("outranked_by") <= k)
        probes = _select_probes(
            _pivot_distances(queries, index.pivots),
            candidate_annuli,
            _may_reach_min_score,
            scratch,
        )
        other_hits = _search(
            index,
            scratch.keep(probes.join(home_probes, ["query", *_ANNULUS], "left_anti")),
            queries,
            k,
        )
        top_hits = _keep_top_k(home_hits.drop("rank").union(other_hits), k)
        score = F.col("score")
        overflow_error = F.raise_error(
            F.format_string(
                "the score of %d and %d overflows 64 bits", "query_id", "vec_id"
            )
        )
        checked_score = F.when(
            score.isin(_INT64.min, _INT64.max), overflow_error
        ).otherwise(score)
        return materialize(
            top_hits.select("query_id", "rank", "vec_id", checked_score.alias("score"))
        )


def _score_upper_bound(
    query_sq_norm: Column | np.ndarray,
    sq_norm: Column | float,
    gap: Column | np.ndarray,
):
    """Return an upper bound on the inner product of two vectors with these squared norms, at least `gap` apart.

    The bound includes a margin for rounding error.
    """
    return ((query_sq_norm + sq_norm) * (1 + 1e-8) - gap * gap) / 2 + 1


def _is_home_annulus(near: Column, far: Column) -> Column:
    return (far > F.col("after")) & (near <= F.col("up_to"))


def _may_reach_min_score(near: Column, far: Column) -> Column:
    gap = F.greatest(
        F.lit(0.0), F.col("inner") * _SHRINK - far, near * _SHRINK - F.col("outer")
    )
    return (
        _score_upper_bound(F.col("square"), F.col("max_square"), gap) >= F.col("floor")
    ) | (F.col("floor") == _INT64.min)


def _select_probes(
    queries: DataFrame,
    annuli: DataFrame,
    predicate: Callable[[Column, Column], Column],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (query, pivot, distance, page) for each annulus where the query's pivot distance satisfies `predicate`.

    `predicate` takes a distance range. Annuli are first filtered on each query batch's bounds, then per query.
    """
    distance = F.col("distance")
    batch_bounds = queries.groupBy("wave", "pivot").agg(
        F.min(distance).alias("near"),
        F.max(distance).alias("far"),
        F.max("square").alias("square"),
        F.min("floor").alias("floor"),
    )
    batch_probes = (
        scratch.keep(batch_bounds)
        .join(annuli, "pivot")
        .filter(predicate(F.col("near"), F.col("far")))
    )
    return (
        queries.join(
            scratch.keep(batch_probes.select("wave", *annuli.columns)),
            ["wave", "pivot"],
        )
        .filter(predicate(distance, distance))
        .select("query", "pivot", "distance", "page")
    )


def _build_annuli(index_rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    annulus_stats = scratch.keep(
        index_rows.groupBy(*_ANNULUS).agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("square").alias("max_square"),
            F.when(F.min("vector") == F.max("vector"), F.min("vector")).alias("copied"),
            F.size(F.collect_set("vec_id")).alias("n_ids"),
        )
    )
    prev_annuli = annulus_stats.selectExpr(
        "pivot",
        "page + 1 AS page",
        "outer AS after",
        "copied AS copied_before",
        "n_ids",
    )
    next_annuli = annulus_stats.selectExpr(
        "pivot", "page - 1 AS page", "true AS enclosed"
    )
    return (
        annulus_stats.drop("n_ids")
        .join(prev_annuli, _ANNULUS, "left")
        .join(next_annuli, _ANNULUS, "left")
        .select(
            *(*_ANNULUS, "inner", "outer", "max_square"),
            F.coalesce("after", F.lit(-math.inf)).alias("after"),
            F.when(F.col("enclosed"), F.col("outer"))
            .otherwise(math.inf)
            .alias("up_to"),
            F.when(F.col("copied") == F.col("copied_before"), F.col("n_ids"))
            .otherwise(0)
            .alias("outranked_by"),
        )
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    lengths = np.asarray(pc.list_value_length(vectors))
    values = flatten_lists(vectors)
    padded = np.zeros((len(lengths), lengths.max(initial=dimension)), values.dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded[:, :dimension]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(points, range(_ROWS_AT_ONCE, len(points), _ROWS_AT_ONCE))
    return np.concatenate(
        [(half_sq_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    centroids = (
        np.unique(sample[:count], axis=0)
        if len(sample)
        else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(sample, centroids)
        sums = centroids.copy()
        np.add.at(sums, assignments, sample)
        centroids = (
            sums / (1 + np.bincount(assignments, minlength=len(centroids)))[:, None]
        )
    return centroids.round()


def _assign_pages(
    vectors: DataFrame, pivots: np.ndarray, page_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each vector's squared norm, index key (pivot, distance), row number in key order (`serial`) and `page`."""

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"], pivots.shape[1]).astype(float)
            pivot_ids = _nearest_centroids(points, pivots)
            index_cols = [
                (points**2).sum(axis=1),
                pivot_ids,
                np.linalg.norm(points - pivots[pivot_ids], axis=1),
            ]
            if (index_cols[0] > 1e300).any():
                raise OverflowError(
                    "a vector is too long for its distances to fit a double"
                )
            yield pa.record_batch(
                [*batch.columns, *index_cols],
                ["vec_id", "vector", "square", "pivot", "distance"],
            )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = (
        f"vec_id long, vector {vector_type}, square double, pivot long, distance double"
    )
    sort_cols = ["pivot", "distance", "vector", "vec_id"]
    keyed = scratch.keep(
        map_batches(vectors.select("vec_id", "vector"), assign_pivots, schema)
    )
    bucketed = scratch.keep(with_range_bucket(keyed, *sort_cols), replacing=keyed)
    return with_prefix_sum(bucketed, "serial", F.lit(1), sort_cols).withColumn(
        "page", F.expr(f"serial div {page_rows}")
    )


def _pivot_distances(queries: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Return (query, wave, square, floor, pivot, distance) for every query-pivot pair."""

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(_ROWS_AT_ONCE)
        ):
            points = _matrix(batch["vector"], pivots.shape[1]).astype(float)
            distances = np.stack(
                [np.linalg.norm(points - pivot, axis=1) for pivot in pivots], axis=1
            )
            distance_lists = to_list_array(
                distances.ravel(), np.arange(len(batch) + 1) * len(pivots)
            )
            yield batch.drop_columns("vector").append_column(
                "distances", distance_lists
            )

    passthrough_cols = ["query", "wave", "square", "floor"]
    schema = "query long, wave long, square double, floor long, distances array<double>"
    query_distances = map_batches(
        queries.select(*passthrough_cols, "vector"), compute_distances, schema
    )
    exploded = query_distances.select(
        *passthrough_cols, F.posexplode("distances").alias("pivot", "distance")
    )
    return exploded.withColumn("pivot", F.col("pivot").cast("long"))


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search(
    index: PivotIndex, visits: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Return (query, query_id, vec_id, score) for each probe's top `k` hits that reach the query's minimum score."""
    group_keys = [*_ANNULUS, "wave"]
    dimension = index.pivots.shape[1]
    ring_rows = math.ceil(index.page_rows / _RINGS_PER_ANNULUS)
    probe_queries = visits.join(queries.drop("pivot", "distance"), "query")
    candidates = index.rows.join(probe_queries.select(*group_keys).distinct(), _ANNULUS)

    def search_group(query_batch: pa.Table, annulus: pa.Table) -> pa.Table:
        return _search_annulus(query_batch, annulus, dimension, ring_rows, k)

    grouped = (
        df.toDF(*df.columns).groupBy(*group_keys) for df in (probe_queries, candidates)
    )
    return (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(
            search_group, "query long, query_id long, vec_id long, score long"
        )
    )


def _inner_products(
    points: np.ndarray,
    candidates: np.ndarray,
    query_sq_norms: np.ndarray,
    sq_norms: np.ndarray,
) -> np.ndarray:
    """Compute exact pairwise inner products. Scores that overflow are clamped to the int64 range, preserving order."""
    # Multiplying doubles is much faster, and is exact as long as no sum of products can exceed 2 ** 53.
    if query_sq_norms.max(initial=0) * sq_norms.max() < 2.0**104:
        return (np.asarray(points, float) @ np.asarray(candidates, float).T).astype(
            np.int64
        )
    left, right = (
        matrix.clip(-(2**62), 2**62).astype(np.int64) for matrix in (points, candidates)
    )
    scores = left @ right.T
    for row, column in np.argwhere(np.outer(query_sq_norms, sq_norms) >= 2.0**124):
        score = sum(int(x) * int(y) for x, y in zip(points[row], candidates[column]))
        scores[row, column] = min(max(score, _INT64.min), _INT64.max)
    return scores


def _search_annulus(
    query_batch: pa.Table, annulus: pa.Table, dimension: int, ring_rows: int, k: int
) -> pa.Table:
    annulus = annulus.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
    ids, radii, sq_norms = (
        annulus[name].to_numpy() for name in ("vec_id", "distance", "square")
    )
    query_ids, distances, query_sq_norms, min_scores, tiebreak_ids = (
        query_batch[name].to_numpy().copy()
        for name in ("query_id", "distance", "square", "floor", "floor_id")
    )
    points, candidates = (
        _matrix(table["vector"], dimension) for table in (query_batch, annulus)
    )

    hits = np.empty((3, 0), np.int64)
    median_distance = np.median(distances)
    rings = [slice(start, start + ring_rows) for start in range(0, len(ids), ring_rows)]
    for ring in sorted(
        rings, key=lambda ring: abs(radii[ring.start] - median_distance)
    ):
        gap = np.maximum(
            radii[ring][0] * _SHRINK - distances, distances * _SHRINK - radii[ring][-1]
        ).clip(0)
        active = np.flatnonzero(
            (
                _score_upper_bound(query_sq_norms, sq_norms[ring].max(), gap)
                >= min_scores
            )
            | (min_scores == _INT64.min)
        )
        scores = _inner_products(
            points[active], candidates[ring], query_sq_norms[active], sq_norms[ring]
        )
        meets_min_score = scores >= min_scores[active, None] + (
            ids[ring] > tiebreak_ids[active, None]
        )
        row, column = np.nonzero(
            meets_min_score & (ids[ring] != query_ids[active, None])
        )
        hits = np.concatenate(
            [hits, [active[row], ~scores[row, column], ids[ring][column]]], axis=1
        )
        hits = hits[:, np.lexsort(hits[::-1])]
        rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
        query_idx, inverted_scores, kth_ids = hits[:, rank == k]
        hits, min_scores[query_idx], tiebreak_ids[query_idx] = (
            hits[:, rank <= k],
            ~inverted_scores,
            kth_ids,
        )
    result = query_batch.select(["query", "query_id"]).take(hits[0])
    return result.append_column("vec_id", pa.array(hits[2])).append_column(
        "score", pa.array(~hits[1])
    )
