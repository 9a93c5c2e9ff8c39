"""Test vector deduplication and search against brute-force implementations."""

import math

import numpy as np
import pytest

from footfall.llm import pivot_search
from footfall.llm.cross_polytope import (
    CrossPolytope,
    first_matching_bucket,
    hadamard_transform,
)
from footfall.llm.embedding_dedup import find_duplicate_vectors
from footfall.llm.pivot_search import build_index, quantise, top_k
from tests.llm.support import (
    sort_rows,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def create_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<float>, label int")


def make_embedding_rows(vectors: np.ndarray, labels) -> list[tuple]:
    return list(
        zip(range(len(vectors)), vectors.astype(np.float32).tolist(), map(int, labels))
    )


def generate_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine
) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= (orthogonal * unit).sum(axis=1, keepdims=True) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def find_duplicates_brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = updated_ids
    return sort_rows(
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids.tolist(),
            (component_ids == ids).tolist(),
        )
    )


def find_top_k_brute_force(rows, every, k):
    ids = np.array([vec_id for vec_id, _, _ in rows])
    vectors = np.array(
        [[math.floor(256 * x) for x in vector] for _, vector, _ in rows], object
    )
    results = []
    for query in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[query]
        top_indices = [
            row
            for _, _, row in sorted(zip(-scores, ids, range(len(ids))))
            if row != query
        ][:k]
        results += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_indices, 1)
        ]
    return sort_rows(results)


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(columns), matrix @ columns)


@pytest.mark.parametrize("dimension", [3, 64, 300])
def test_lsh_has_high_recall_at_threshold_and_few_false_positives(dimension):
    rng = np.random.default_rng(dimension)
    lsh = CrossPolytope()
    vectors = rng.normal(size=(4000, dimension))
    buckets = lsh.buckets(vectors)
    assert (
        first_matching_bucket(
            buckets, lsh.buckets(generate_vectors_at_cosine(rng, vectors, 0.98))
        )
        >= 0
    ).mean() > 0.999
    assert (
        first_matching_bucket(
            buckets, lsh.buckets(generate_vectors_at_cosine(rng, vectors, 0.3))
        )
        >= 0
    ).mean() < 0.01


@pytest.mark.parametrize(("n_vectors", "hashes"), [(0, 3), (10**9, 4), (10**11, 5)])
def test_lsh_scales_buckets_with_dataset_size_and_preserves_recall(n_vectors, hashes):
    rng = np.random.default_rng(hashes)
    lsh = CrossPolytope.for_size(n_vectors)
    vectors = rng.normal(size=(4000, 64))
    shares_bucket = (
        first_matching_bucket(
            lsh.buckets(vectors),
            lsh.buckets(generate_vectors_at_cosine(rng, vectors, 0.98)),
        )
        >= 0
    )
    assert lsh.hashes == hashes and shares_bucket.mean() > 0.999


@pytest.mark.parametrize("part_rows", [128, 16])
def test_dedup_matches_brute_force_with_dense_clusters(
    spark, many_partitions, part_rows
):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(150, 64))
    centre = rng.normal(size=(1, 64))
    vectors = np.concatenate(
        [
            base_vectors,
            7
            * generate_vectors_at_cosine(
                rng, base_vectors, rng.uniform(0.97, 0.999, (150, 1))
            ),
            generate_vectors_at_cosine(rng, centre.repeat(500, axis=0), 0.9995),
            generate_vectors_at_cosine(
                rng, centre.repeat(100, axis=0), rng.uniform(0.975, 0.995, (100, 1))
            ),
            centre.repeat(60, axis=0),
        ]
    )
    rows = make_embedding_rows(rng.permutation(vectors), rng.random(len(vectors)) < 0.2)
    result_df = find_duplicate_vectors(
        add_conflicting_columns(
            create_embeddings_df(spark, rows), "key", "node", "kept"
        ),
        part_rows=part_rows,
    )
    assert collect_sorted_rows(result_df) == find_duplicates_brute_force(rows)


def test_invalid_zero_and_unlabelled_vectors_have_no_duplicates(spark):
    edge_cases = [(vector, 0) for vector in [*INVALID_VECTORS, [], [0.0, 0.0]]] + [
        ([1.0, 2.0], None)
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(edge_cases * 2)]
    # Vectors 20 and 21 have a cosine similarity of exactly 49 / 50, which is the threshold.
    rows += [
        (20, [7.0, 1.0, 0.0], 0),
        (21, [7.0, 0.0, 1.0], 0),
        (22, [7.0, 1.0], 0),
        (23, [7.0, 1.0, 0.0], 1),
    ]
    rows += [(30, [3e38, -3e38], 0), (30, [3e38, -3e38], 0), (None, [1e-40, -1e-40], 0)]
    assert collect_sorted_rows(
        find_duplicate_vectors(create_embeddings_df(spark, rows))
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        *((20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True), (23, 0, 23, True)),
        *((30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)),
    ]


@pytest.mark.parametrize(
    ("spread", "page_rows"), [(1.0, 4096), (1.0, 32), (0.004, 32), (1e6, 64)]
)
def test_search_matches_brute_force_with_ties_and_duplicates(
    spark, many_partitions, spread, page_rows
):
    rng = np.random.default_rng(2)
    vectors = spread * rng.normal(size=(400, 6)) * rng.uniform(0.1, 1.5, (400, 1))
    rows = make_embedding_rows(
        rng.permutation(np.concatenate([vectors, vectors[:1].repeat(200, axis=0)])),
        [0] * 600,
    )
    vectors = quantise(
        add_conflicting_columns(create_embeddings_df(spark, rows), "vector", "pivot")
    )
    result_df = top_k(
        build_index(vectors, page_rows), vectors.filter("vec_id % 7 = 0"), k=5
    )
    assert collect_sorted_rows(result_df) == find_top_k_brute_force(rows, every=7, k=5)


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of (query, annulus) pairs probed in each search pass."""
    counts, original_search = [], pivot_search._search
    monkeypatch.setattr(
        pivot_search,
        "_search",
        lambda *args: counts.append(args[1].count()) or original_search(*args),
    )
    return counts


def test_search_over_identical_vectors_probes_at_most_three_annuli_per_query(
    spark, visits
):
    rows = make_embedding_rows(np.ones((2010, 4)), [0] * 2010)
    vectors = quantise(create_embeddings_df(spark, rows))
    index = build_index(vectors, page_rows=16)
    assert collect_sorted_rows(
        top_k(index, vectors.filter("vec_id % 20 = 0"), k=5)
    ) == find_top_k_brute_force(rows, every=20, k=5)
    assert (
        index.rows.count() == 2010
        and index.annuli.count() > 100
        and sum(visits) <= 3 * 101
    )


def test_duplicates_with_query_id_do_not_displace_other_matches(spark):
    rows = [(0, [1.0], 0)] * 20 + [(vec_id, [1.0], 0) for vec_id in range(1, 30)]
    vectors = quantise(create_embeddings_df(spark, rows))
    result_df = top_k(
        build_index(vectors, page_rows=4), vectors.filter("vec_id = 0"), k=3
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 1), (2, 2), (3, 3)]


def test_unindexed_queries_probe_one_annulus_each_in_first_pass(spark, visits):
    rng = np.random.default_rng(4)
    points = rng.integers(-9, 9, (300, 3))
    query_points = rng.integers(-40, 40, (50, 3))
    vectors, queries = (
        table(
            spark,
            list(enumerate(matrix.tolist(), first_id)),
            "vec_id long, vector array<long>",
        )
        for matrix, first_id in ((points, 0), (query_points, 1000))
    )
    expected_ids = np.argsort(-query_points @ points.T, axis=1, kind="stable")[:, :12]
    actual = collect_sorted_rows(
        top_k(build_index(vectors, page_rows=8, max_pivots=3), queries, k=12)
    )
    assert [
        vec_id for _, _, vec_id, _ in actual
    ] == expected_ids.ravel().tolist() and visits[0] == 50


def test_search_prunes_most_annuli_for_clustered_vectors(spark, visits):
    rng = np.random.default_rng(3)
    rows = make_embedding_rows(
        generate_vectors_at_cosine(
            rng, rng.normal(size=(10, 32)).repeat(200, axis=0), 0.99
        ),
        [0] * 2000,
    )
    vectors = quantise(create_embeddings_df(spark, rows))
    index = build_index(vectors, page_rows=64)
    assert collect_sorted_rows(
        top_k(index, vectors.filter("vec_id % 20 = 0"), k=5)
    ) == find_top_k_brute_force(rows, every=20, k=5)
    assert sum(visits) < 0.2 * 100 * index.annuli.count()


def test_search_with_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate([*INVALID_VECTORS, [3e38, 1.0]], 10)
    ]
    rows += [(0, [1.0, -0.001], 0)] * 2 + [
        (1, [0.5], 0),
        (2, [], 0),
        (3, [0.0, 1.0], 0),
        (None, [9.0], 0),
    ]
    vectors = quantise(create_embeddings_df(spark, rows))
    with pytest.raises(Exception, match="the score of 0 and 14 overflows 64 bits"):
        top_k(build_index(vectors), vectors.filter("vec_id % 10 = 0"), k=5)
    vectors = vectors.filter("vec_id <> 14")
    result_df = top_k(build_index(vectors), vectors.filter("vec_id % 10 = 0"), k=5)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]


@pytest.mark.parametrize("page_rows", [4096, 8])
def test_search_supports_large_norm_queries_and_candidates(spark, page_rows):
    points = np.random.default_rng(5).normal(size=(60, 4)) * [1, 1, 1, 0]
    points[0, 0], points[1, 1], points[10, 3] = 1e8, -3e9, 3e38
    rows = make_embedding_rows(points, [0] * 60)
    vectors = quantise(create_embeddings_df(spark, rows))
    result_df = top_k(
        build_index(vectors, page_rows), vectors.filter("vec_id % 5 = 0"), k=5
    )
    assert collect_sorted_rows(result_df) == find_top_k_brute_force(rows, every=5, k=5)


def test_negative_score_overflow_raises_only_within_top_k(spark):
    vectors = quantise(
        create_embeddings_df(spark, [(0, [1.0], 0), (1, [2.0], 0), (2, [-3e38], 0)])
    )
    index = build_index(vectors, page_rows=1)
    queries = vectors.filter("vec_id = 0")
    assert collect_sorted_rows(top_k(index, queries, k=1)) == [(0, 1, 1, 256 * 512)]
    with pytest.raises(Exception, match="the score of 0 and 2 overflows 64 bits"):
        top_k(index, queries, k=2)


def test_empty_tables(spark):
    assert find_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
    vectors = quantise(create_embeddings_df(spark, []))
    assert top_k(build_index(vectors), vectors, k=5).collect() == []
