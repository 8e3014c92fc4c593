import math
import tracemalloc
from unittest import mock

import numpy as np
import pytest

from marketlake.llm import top_k
from marketlake.llm.centroids import CentroidGraph, fit_balanced_centroids
from marketlake.llm.corpus import read_corpus
from marketlake.llm.neighbours import build_index, cosine_neighbours
from marketlake.llm.top_k import inner_product_top_k, read_until_certain, top_k_search
from marketlake.llm.vectors import TILE_ROWS, Block, filter_finite_vectors, search_cells
from tests.llm.samples import with_clashing_columns

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [-math.inf]),
    (None, [1.0]),
]
EDGE_CASE_VECTORS = [
    *[(n, [0.3, -0.7, 0.1]) for n in (-4, 1, 2, 3, 5, 8, 13)],
    (20, [0.6, -1.4, 0.2]),
    (21, [-0.001]),
    (22, [0.5] * 3_000),
    (23, [4e6, 1.0]),
    (24, [4e6, 1.01]),
    (25, [4e6, 0.99]),
    (26, [0.0, 0.0]),
    (27, []),
]


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def quantised_product(a, b):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def cosine(a, b):
    return round(sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b), 12)


def brute_force_search(queries, rows, score_fn):
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(queries)
        for ranked in [
            sorted((-score_fn(query, vector), n) for n, vector in rows if n != query_id)
        ]
        for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
    ]


def found(df):
    return sorted(map(tuple, df.collect()))


def generate_random_block(count, dim=32):
    vectors = np.random.default_rng(count).normal(size=(count, dim))
    return Block(np.arange(count), np.floor(32 * vectors))


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("component", ["float", "double"])
def test_drops_invalid_vectors_without_higher_order_functions(spark, capsys, component):
    mixed = [
        (94, [None, math.inf]),
        (95, [1.0, math.inf]),
        (96, [None]),
        (97, [0.0, math.nan]),
    ]
    df = embeddings(spark, [*EDGE_CASE_VECTORS, *INVALID_VECTORS, *mixed])
    valid_df = filter_finite_vectors(
        df.withColumn("embedding", df[1].cast(f"array<{component}>"))
    )
    assert sorted(row.vec_id for row in valid_df.collect()) == [
        n for n, _ in EDGE_CASE_VECTORS
    ]
    valid_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_excludes_only_vectors_whose_squared_norm_reaches_limit(spark):
    limit = 2.0**31 / 256
    valid_rows = [
        (0, [limit - 1, 0.0, 1.0]),
        (1, [-limit / 2] * 3),
        (2, []),
        (3, [1.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, (4, [limit]), (5, [1.0, -limit]), (6, [limit / 2] * 4)]
    )
    assert found(top_k_search(df, df)) == brute_force_search(
        valid_rows, valid_rows, quantised_product
    )


@pytest.mark.parametrize("tile_rows", [3, 4_096])
def test_top_k_handles_edge_case_vectors(spark, tile_rows):
    df = embeddings(
        spark,
        [
            *EDGE_CASE_VECTORS,
            *INVALID_VECTORS,
            EDGE_CASE_VECTORS[1],
            (2, [-9.0]),
            (94, [1e30]),
        ],
    )
    df = with_clashing_columns(df)
    expected = brute_force_search(
        EDGE_CASE_VECTORS, EDGE_CASE_VECTORS, quantised_product
    )
    assert found(top_k_search(df, df, tile_rows=tile_rows)) == expected


def test_scan_terminates_early_when_top_rows_rank_first_in_every_list():
    rng = np.random.default_rng(0)
    vectors = np.floor(
        rng.normal(size=(2_000, 1)) * 200 + rng.normal(size=(2_000, 4)) * 5
    )
    queries = np.array([[3.0, 1, 2, 5], [-1, -2, -1, 0], [1, -1, 1, -1]])
    blocks = Block(-np.ones(3), queries), Block(np.arange(2_000), vectors)
    top_k_mask, depths = read_until_certain(*blocks, k=5)
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :5]
    assert [set(np.flatnonzero(row)) for row in top_k_mask] == list(map(set, expected))
    assert depths[:2].tolist() == [125, 125]


def test_skips_full_update_when_bounds_are_too_loose_to_terminate(monkeypatch):
    queries = generate_random_block(1_000)
    rows = generate_random_block(2_000)
    update_sizes, original_fn = [], top_k._contenders

    def record_update_size(lower, *args):
        update_sizes.append(len(lower))
        return original_fn(lower, *args)

    monkeypatch.setattr(top_k, "_contenders", record_update_size)
    top_k_mask, _ = read_until_certain(queries, rows, k=5)
    scores = queries.vectors @ rows.vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert [set(np.flatnonzero(row)) for row in top_k_mask] == list(map(set, expected))
    assert sum(update_sizes) < 2.5 * 1_000


def test_does_not_materialise_full_bounds_matrix():
    assert (
        measure_peak_bytes(
            read_until_certain,
            generate_random_block(1_000),
            generate_random_block(2_000),
            5,
        )
        < 8 * 1_000 * 2_000
    )


@pytest.mark.parametrize("large", [2**11, 2**12, 2**13, 2**26, 2**30])
def test_distinguishes_scores_differing_by_one_at_any_magnitude(large):
    query = Block(np.array([-1]), np.array([[large, 1.0]]))
    rows = Block(np.arange(5), np.array([[large, last] for last in (0.0, 1, 0, 1, 1)]))
    top_k_mask, _ = read_until_certain(query, rows, k=2)
    assert np.flatnonzero(top_k_mask).tolist() == [1, 3]


def test_batches_thousand_queries_without_replicating_rows(spark):
    def create_vectors_df(count):
        return spark.range(count).selectExpr(
            "0 AS cell", "id AS vec_id", "array(1D) AS embedding"
        )

    def count_tile_queries(queries, rows):
        return [0], [0], [len(queries.ids)]

    tiles_df = search_cells(
        create_vectors_df(1_000),
        create_vectors_df(10),
        count_tile_queries,
        "long",
        1,
        TILE_ROWS,
    )
    assert [tile.score for tile in tiles_df.collect()] == [1_000]


def test_top_k_and_cosine_search_are_exact_across_query_batches(spark):
    vectors = list(enumerate(np.random.default_rng(2).normal(size=(500, 4)).tolist()))
    df = embeddings(spark, [*vectors, *INVALID_VECTORS, vectors[7]])
    assert found(top_k_search(df, df)) == brute_force_search(
        vectors, vectors, quantised_product
    )
    single_list_index = build_index(df, list_rows=500)
    expected = brute_force_search(vectors, vectors, cosine)
    assert found(single_list_index.search(df)) == list(map(pytest.approx, expected))


def test_sample_top_k_matches_brute_force(spark, data_dir):
    rows = (
        read_corpus(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_search(
        [row for row in rows if row[0] % 50 == 0], rows, quantised_product
    )
    assert found(inner_product_top_k(spark, data_dir)) == expected


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20_000, 8)) + 4 * (rng.random((20_000, 1)) < 0.7)
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    graph = CentroidGraph.over(fit_balanced_centroids(points, 500, rng))
    nearest = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest).max() < 3 * 40
    distances = graph.distances(points[:1_000])
    assert (distances.argmin(axis=1) == nearest[:1_000]).mean() > 0.99
    assert np.isfinite(distances).mean() < 0.6


@pytest.fixture(scope="module")
def graph_and_points():
    points = generate_random_block(1_000).vectors.astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return CentroidGraph.over(generate_random_block(2_000).vectors), points


def test_graph_traversal_uses_far_fewer_array_operations_than_centroids(
    graph_and_points,
):
    graph, points = graph_and_points
    with mock.patch.object(np, "einsum", wraps=np.einsum) as einsum_spy:
        graph.distances(points[:200])
    assert 0 < einsum_spy.call_count < len(graph.centroids) / 10


def test_distances_are_independent_of_batching(graph_and_points):
    graph, points = graph_and_points
    batch_distances = graph.distances(points, 1.05)
    for i in range(0, len(points), 37):
        assert np.array_equal(
            graph.distances(points[i : i + 1], 1.05)[0], batch_distances[i]
        )
    visited = np.isfinite(batch_distances)
    assert np.allclose(
        batch_distances[visited],
        np.sqrt(2 - 2 * points @ graph.centroids.T)[visited],
        atol=1e-5,
    )
    assert graph.distances(points[:0]).shape == (0, 2_000)


def test_neighbour_search_handles_edge_case_vectors(spark):
    valid_rows = [
        *EDGE_CASE_VECTORS[:11],
        (30, [1e200, 1e200]),
        (31, [1e-200, 0.0, -2e-200]),
    ]
    df = with_clashing_columns(
        embeddings(
            spark,
            [
                *valid_rows,
                *EDGE_CASE_VECTORS[13:],
                *INVALID_VECTORS,
                EDGE_CASE_VECTORS[1],
            ],
        )
    )
    results = found(build_index(df).search(df, tile_rows=4))
    scaled = [
        (n, [x / max(map(abs, vector)) for x in vector]) for n, vector in valid_rows
    ]
    assert results == list(
        map(pytest.approx, brute_force_search(scaled, scaled, cosine))
    )


def test_recall_with_small_sample_and_one_third_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=9_000)]
    vectors += 0.7 * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, sample_rows=3_000, list_rows=50)
    assert index.residents.sum() == 9_000 < index.postings.count()
    assert index.recall(df.filter("vec_id % 30 = 1")) >= 0.9
    assert [row[2] for row in found(index.search(df.filter("vec_id = 6")))] == [
        0,
        3,
        9,
        12,
        15,
    ]


def test_vector_in_multiple_posting_lists_is_stored_once(spark):
    vectors = list(enumerate(generate_random_block(80).vectors.tolist()))
    index = build_index(
        embeddings(spark, [*vectors, *INVALID_VECTORS, vectors[3]]), list_rows=8
    )
    postings = index.postings.collect()
    assert (
        spark.read.parquet(*index.postings.inputFiles()).count() == 80 < len(postings)
    )
    assert (
        sorted((row.vec_id, row.embedding) for row in postings if row.home) == vectors
    )


def test_sample_neighbours_meet_recall_target_against_brute_force(
    spark, larger_data_dir
):
    rows = (
        read_corpus(spark, larger_data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_search(
        [row for row in rows if row[0] % 50 == 0], rows, cosine
    )
    results = found(cosine_neighbours(spark, larger_data_dir))
    vectors = dict(rows)
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    hits = {row[::2] for row in results} & {row[::2] for row in expected}
    assert len(hits) >= 0.9 * len(expected)
    for query_id, _, vec_id, score in results:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[vec_id]), abs=1e-11
        )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_rows(spark, count):
    df = embeddings(spark, EDGE_CASE_VECTORS[6 : 6 + count])
    assert top_k_search(df, df).count() == count * (count - 1)
    assert build_index(df).search(df).count() == count * (count - 1)
