"""Exact top-k inner product search using No Random Access (NRA; Fagin, Lotem and Naor, 2001).

Each block of rows is stored as two sorted lists per dimension, one for positive query components
and one for negative ones. The lists are scanned in lockstep, in descending order. A row's lower
bound fills in its unseen values with each list's minimum, and its upper bound with the last value
scanned. A query terminates once no other row's upper bound reaches the lower bounds of its top k,
and only those k rows get exact scores. The bounds for a batch of queries take two matrix products.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus
from marketlake.llm.staging import materialize_result
from marketlake.llm.vectors import (
    NEIGHBOURS,
    TILE_ROWS,
    Block,
    filter_finite_vectors,
    deduplicate_by_id,
    search_cells,
    standard_queries,
)

SCALE = 256

# Scan depths at which the bounds are updated, as fractions of the list length.
_DEPTHS = (1 / 16, 1 / 4, 1 / 2, 3 / 4, 15 / 16, 1)
_QUERIES_PER_BATCH = 32


def top_k_search(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    scale: int = SCALE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top `k` rows by integer inner product, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. Each component x is quantised to floor(`scale` * x).
    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`; ties go to the smaller `vec_id`.

    A row is dropped if its id or vector is null, a component is null or non-finite, or its inner
    product with itself is at least 2^62. Shorter vectors are zero-padded. Rows are deduplicated by
    id, keeping the greatest vector. Other columns are ignored. If a query has fewer than `k`
    candidates, all are returned; if it has none, it produces no rows.
    """
    quantised = (
        materialize_result(_quantise(df, scale)) for df in (queries, embeddings)
    )
    return search_cells(*quantised, partial(_search_block, k=k), "long", k, tile_rows)


def inner_product_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for every fiftieth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return top_k_search(embeddings, standard_queries(embeddings))


def read_until_certain(
    queries: Block, rows: Block, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the NRA scan and return a query-by-row top-k mask and each query's scan depth.

    Bounds are updated one query batch at a time. If they are too loose for any query in a batch to
    terminate, the remaining batches skip their update and move on to the next depth.
    """
    size, k = len(rows.ids), min(k, len(rows.ids))
    query_vectors, row_vectors = _cast_to_exact_dtype(queries.vectors, rows.vectors)
    weights = np.maximum(np.hstack([query_vectors, -query_vectors]), 0)
    list_rows, list_values = _sorted_lists(row_vectors)
    self_idx = np.where(
        np.isin(queries.ids, rows.ids), np.searchsorted(rows.ids, queries.ids), -1
    )

    min_values = np.repeat(list_values[:, -1:], size, axis=1)
    max_values = np.empty_like(min_values)
    top_k_mask = np.zeros((len(weights), size), bool)
    depths = np.zeros(len(weights), int)
    active, start = np.arange(len(weights)), 0
    for depth in np.unique(np.ceil(np.multiply(_DEPTHS, size)).astype(int)):
        np.put_along_axis(
            min_values, list_rows[:, start:depth], list_values[:, start:depth], axis=1
        )
        np.maximum(min_values, list_values[:, depth - 1 : depth], out=max_values)
        for batch_start in range(0, len(active), _QUERIES_PER_BATCH):
            batch = active[batch_start : batch_start + _QUERIES_PER_BATCH]
            lower = weights[batch] @ min_values
            upper = weights[batch] @ max_values if depth < size else lower
            candidates = _contenders(lower, upper, self_idx[batch], k)
            for query, mask, bounds in zip(batch, candidates, upper):
                if depth == size or np.count_nonzero(mask) <= k:
                    (
                        top_k_mask[query, _top_k_indices(mask, bounds, k)],
                        depths[query],
                    ) = (True, depth)
            if not depths[batch].any():
                break
        active, start = np.flatnonzero(depths == 0), depth
        if not len(active):
            break
    return top_k_mask, depths


def _search_block(queries: Block, rows: Block, k: int) -> tuple[np.ndarray, ...]:
    top_k_mask, _ = read_until_certain(queries, rows, k)
    query_idx, row_idx = np.divmod(np.flatnonzero(top_k_mask), len(rows.ids))
    scores = np.zeros(len(query_idx), np.int64)
    for query_values, row_values in zip(queries.vectors.T, rows.vectors.T):
        scores += (
            query_values.astype(np.int64)[query_idx]
            * row_values.astype(np.int64)[row_idx]
        )
    return query_idx, row_idx, scores


def _sorted_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and values, sorted descending, for each dimension then each negation."""
    rows = np.argsort(vectors.T, axis=1)
    values = np.sort(vectors.T, axis=1)
    return np.vstack([rows[:, ::-1], rows]), np.vstack([values[:, ::-1], -values])


def _contenders(
    lower: np.ndarray, upper: np.ndarray, self_idx: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the rows whose upper bound reaches each query's k-th highest lower bound.

    Self-matches are excluded. `self_idx` holds each query's own row index, or -1 if it has none.
    """
    self_matches = np.flatnonzero(self_idx >= 0), self_idx[self_idx >= 0]
    lower[self_matches] = -np.inf
    candidates = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
    candidates[self_matches] = False
    return candidates


def _top_k_indices(mask: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest-scoring rows in `mask`; ties go to the lower index."""
    (rows,) = mask.nonzero()
    return (
        rows if len(rows) <= k else rows[np.argsort(-scores[rows], kind="stable")[:k]]
    )


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to the cheapest dtype that represents all score bounds exactly."""
    max_bound = (np.abs(queries) @ np.abs(vectors).max(axis=0)).max()
    if max_bound >= 2**52:
        return _to_python_integers(queries), _to_python_integers(vectors)
    dtype = np.float32 if max_bound < 2**24 else np.float64
    return queries.astype(dtype, copy=False), vectors.astype(dtype, copy=False)


def _to_python_integers(numbers: np.ndarray) -> np.ndarray:
    """Convert to Python integers, for bounds that float64 cannot represent exactly."""
    return numbers.astype(np.int64).astype(object)


def _quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    squared_norm = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale}D * x, 2))"
    )
    # Spark evaluates `aggregate` in interpreted mode, so only run it for vectors near the limit.
    squares = (f"pow({scale}D * array_{agg}(embedding), 2)" for agg in ("min", "max"))
    fast_check = f"size(embedding) * greatest({', '.join(squares)}) < {2**61}D"
    valid_df = filter_finite_vectors(embeddings).filter(
        f"{fast_check} OR {squared_norm} < {2**62}D"
    )
    return deduplicate_by_id(valid_df).select(
        F.lit(0).alias("cell"),
        "vec_id",
        F.expr(f"transform(embedding, x -> floor({scale}D * x))").alias("embedding"),
    )
