"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

Based on Chen et al., "SPANN", 2021. Centroids of balanced clusters are stored in an in-memory
graph. Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to adjacent lists. A query probes the lists whose centroid distance is within a ratio of
the distance to its nearest few centroids, and scores the vectors in those lists exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from marketlake.llm.arrays import Batches, as_lists, as_matrix, lengths_to_offsets
from marketlake.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    reference_distance,
)
from marketlake.llm.corpus import read_corpus
from marketlake.llm.staging import materialize_result, working_tables
from marketlake.llm.vectors import (
    NEIGHBOURS,
    TILE_ROWS,
    Block,
    filter_finite_vectors,
    deduplicate_by_id,
    search_cells,
    standard_queries,
)

SAMPLE_ROWS = 32_768
LIST_ROWS = 64
REPLICAS = 6
BOUNDARY_RATIO = 1.15
TARGET_RECALL = 0.98

_SAMPLE_ROWS_PER_LIST = 8
_TRIALS = 512
_DISTANCES_PER_BATCH = 1 << 20
_COSINES_PER_BATCH = 1 << 17
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PostingIndex:
    """An index of `postings` (`cell`, `vec_id`, `embedding`, `home`) and its query routing state.

    A vector's `home` cell is that of its nearest centroid. `residents` counts the vectors by home
    cell, excluding replicas.
    """

    postings: DataFrame
    graph: CentroidGraph
    residents: np.ndarray
    probe_ratio: float

    def search(
        self, queries: DataFrame, k: int = NEIGHBOURS, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Find each query's `k` nearest neighbours (all if fewer exist), excluding its own id.

        Returns `query_id`, 1-based `rank`, `vec_id`, and `score`, the double-precision cosine
        similarity of the original vectors. Ties go to the smaller `vec_id`. Queries are filtered
        and deduplicated like indexed rows. Neither the number nor the length of probed lists is
        capped.
        """
        select_cells = partial(
            _probe_mask, ratio=self.probe_ratio, residents=self.residents, k=k
        )
        routed = _route_to_cells(
            _filter_valid_vectors(queries), self.graph, self.probe_ratio, select_cells
        )
        probes = _explode_cells(materialize_result(routed))
        return search_cells(
            probes, self.postings, partial(_find_nearest, k=k), "double", k, tile_rows
        )

    def recall(self, queries: DataFrame, k: int = NEIGHBOURS) -> float:
        """Return the recall@k of `search` against an exact brute-force search."""
        sides = _filter_valid_vectors(queries), self.postings.filter("home")
        sides = (side.withColumn("cell", F.lit(0)) for side in sides)
        ground_truth = search_cells(
            *sides, partial(_find_nearest, k=k), "double", k, TILE_ROWS
        )
        retrieved = self.search(queries, k).selectExpr("query_id", "vec_id", "1 AS hit")
        hits = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        return hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def build_index(
    embeddings: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    list_rows: int = LIST_ROWS,
    target_recall: float = TARGET_RECALL,
) -> PostingIndex:
    """Build an index over a table of `vec_id` and `embedding`.

    Centroids are fitted on a random sample of at most `sample_rows` vectors, with one centroid per
    `list_rows` table rows, capped at an eighth of the sample size. The same sample is used to tune
    the probe ratio to reach `target_recall`.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other
    columns are ignored, and searching the index of an empty table returns no rows.
    """
    with working_tables(embeddings.sparkSession) as stage:
        vectors = stage(_filter_valid_vectors(embeddings))
        sample_ids = vectors.select("vec_id", F.xxhash64("vec_id").alias("lot"))
        sample_ids = F.broadcast(sample_ids.orderBy("lot").limit(sample_rows))
        sample = (
            vectors.join(sample_ids, "vec_id").toArrow().sort_by("lot")["embedding"]
        )
        points = _l2_normalize(as_matrix(sample) if len(sample) else np.ones((1, 1)))

        num_lists = min(
            math.ceil(vectors.count() / list_rows), len(points) // _SAMPLE_ROWS_PER_LIST
        )
        centroids = fit_balanced_centroids(
            points, max(1, num_lists), np.random.default_rng(0)
        )
        graph = CentroidGraph.over(centroids)
        postings = _explode_cells(
            materialize_result(_route_to_cells(vectors, graph, 1.0, _posting_mask))
        )
    cell_sizes = np.zeros(len(graph.centroids), np.int64)
    for cell, count in postings.filter("home").groupBy("cell").count().collect():
        cell_sizes[cell] = count
    return PostingIndex(
        postings, graph, cell_sizes, _tune_probe_ratio(points, graph, target_recall)
    )


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of every fiftieth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return build_index(embeddings).search(standard_queries(embeddings))


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    is_nonzero = "array_max(embedding) > 0 OR array_min(embedding) < 0"
    return deduplicate_by_id(filter_finite_vectors(embeddings).filter(is_nonzero))


def _route_to_cells(
    vectors: DataFrame,
    graph: CentroidGraph,
    ratio: float,
    select_cells: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add each vector's `nearest` cell and the `cells` that `select_cells` picks by distance."""
    broadcast_graph = vectors.sparkSession.sparkContext.broadcast(
        (graph.centroids, graph.links)
    )

    def route(batches: Batches) -> Batches:
        graph = CentroidGraph(*broadcast_graph.value)
        num_cells, dim = graph.centroids.shape
        chunk_size = max(1, _DISTANCES_PER_BATCH // num_cells)
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                rows = batch.slice(start, chunk_size)
                points = np.pad(
                    _l2_normalize(as_matrix(rows["embedding"])), [(0, 0), (0, dim)]
                )
                distances = graph.distances(points[:, :dim], ratio)
                mask = select_cells(distances)
                cell_ids = as_lists(
                    np.flatnonzero(mask) % num_cells,
                    lengths_to_offsets(mask.sum(axis=1)),
                )
                nearest = pa.array(distances.argmin(axis=1))
                yield rows.append_column("cells", cell_ids).append_column(
                    "nearest", nearest
                )

    schema = (
        vectors.schema.toNullable()
        .add("cells", ArrayType(LongType()))
        .add("nearest", "long")
    )
    return vectors.mapInArrow(route, schema)


def _explode_cells(routed: DataFrame) -> DataFrame:
    """Explode to one row per cell, so a vector is stored once and replicated only on read."""
    exploded = routed.withColumn("cell", F.explode("cells"))
    return exploded.selectExpr("vec_id", "embedding", "cell", "cell = nearest AS home")


def _posting_mask(distances: np.ndarray) -> np.ndarray:
    nearest = np.sort(distances, axis=1)[:, :REPLICAS]
    return distances <= np.minimum(nearest[:, -1:], BOUNDARY_RATIO * nearest[:, :1])


def _probe_mask(
    distances: np.ndarray, ratio: float, residents: np.ndarray, k: int
) -> np.ndarray:
    """Select cells within the ratio, adding the next nearest until they hold `k` other vectors."""
    order = np.argsort(distances, axis=1)
    sorted_distances = np.take_along_axis(distances, order, axis=1)
    cutoff_idx = (residents[order].cumsum(axis=1)[:, :-1] <= k).sum(
        axis=1, keepdims=True
    )
    min_radius = np.take_along_axis(sorted_distances, cutoff_idx, axis=1)
    return distances <= np.maximum(
        ratio * reference_distance(sorted_distances), min_radius
    )


def _tune_probe_ratio(
    points: np.ndarray, graph: CentroidGraph, target_recall: float
) -> float:
    """Return the smallest probe ratio that reaches `target_recall` within the sample."""
    queries = points[:_TRIALS]
    k = min(NEIGHBOURS, len(points) - 1)
    if not k:
        return 1.0
    neighbours = []
    for query_idx, query in enumerate(queries):
        cosines = points @ query
        cosines[query_idx] = -np.inf
        neighbours.append(np.argpartition(-cosines, k - 1)[:k])
    in_cell = _posting_mask(graph.distances(points[np.ravel(neighbours)])).reshape(
        len(queries), k, -1
    )
    distances = graph.distances(queries, np.inf)
    ratios = distances / reference_distance(np.sort(distances, axis=1))
    required_ratios = np.where(in_cell, ratios[:, None], np.inf).min(axis=2)
    return max(1.0, float(np.quantile(required_ratios, target_recall, method="higher")))


def _find_nearest(queries: Block, rows: Block, k: int) -> tuple[np.ndarray, ...]:
    rows = Block(rows.ids, _rescale(rows.vectors))
    row_norms = _l2_norms(rows.vectors)
    chunk_size = max(1, _COSINES_PER_BATCH // len(rows.ids))
    results = []
    for start in range(0, len(queries.ids), chunk_size):
        ids, vectors = (field[start : start + chunk_size] for field in queries)
        query_idx, row_idx, scores = _best_pairs(
            Block(ids, _rescale(vectors)), rows, row_norms, k
        )
        results.append((start + query_idx, row_idx, scores))
    return tuple(map(np.concatenate, zip(*results)))


def _best_pairs(
    queries: Block, rows: Block, row_norms: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Shortlist the top `k` by matrix product, then rescore in fixed order so equal vectors tie."""
    query_vectors = queries.vectors
    row_vectors = rows.vectors
    norm_products = np.outer(_l2_norms(query_vectors), row_norms)
    ids_differ = queries.ids[:, None] != rows.ids
    approx_scores = np.where(
        ids_differ, query_vectors @ row_vectors.T / norm_products, -np.inf
    )
    kth = np.partition(approx_scores, -min(k, len(row_vectors)), axis=1)[
        :, -min(k, len(row_vectors)), None
    ]
    query_idx, row_idx = np.nonzero(
        ids_differ & (approx_scores >= kth - _ROUNDING_TOLERANCE)
    )

    scores = sum(
        q[query_idx] * r[row_idx] for q, r in zip(query_vectors.T, row_vectors.T)
    )
    scores /= norm_products[query_idx, row_idx]
    order = np.lexsort((-scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], row_idx[top_k], scores[top_k]


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).cumsum(axis=1)[:, -1])


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two so that squares stay in double range. Cosines are unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
