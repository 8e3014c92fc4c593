"""Shared helpers for embedding search: vector validation, tiling and top-k ranking."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import as_matrix

NEIGHBOURS = 5
QUERY_EVERY = 50
TILE_ROWS = 4096

# Candidate rows are shuffled and prepared once per query block, so keep query blocks large too.
_ROWS_PER_QUERY = 2


class Block(NamedTuple):
    """A matrix with one vector per row, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray


# Takes a query block and a candidate block; returns the top pairs' indices in each, and scores.
# It processes queries in batches to avoid holding the tile's full score matrix in memory.
TileSearch = Callable[[Block, Block], tuple[np.ndarray, np.ndarray, np.ndarray]]


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` where both are set and no component is null or non-finite."""
    # Unlike a lambda, `array_contains` supports codegen. A null component makes it null, not false.
    is_finite = " AND ".join(
        f"NOT array_contains(embedding, float('{value}'))"
        for value in ("NaN", "Infinity", "-Infinity")
    )
    valid_embeddings = embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_embeddings.select(F.col("vec_id").cast("long"), "embedding")


def standard_queries(embeddings: DataFrame) -> DataFrame:
    """Return the query vectors used by reports: rows whose id is a multiple of `QUERY_EVERY`."""
    return embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    search: TileSearch,
    score_type: str,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Rank the top `k` candidates in each query's cells; `score_type` is the score's SQL type.

    Both inputs have `cell`, `vec_id` and `embedding`, and the number of cells must be bounded. Both
    are split into blocks within each cell, and a task processes one pair of blocks at a time, so a
    cell can be any size. A pair that appears in several cells must get the same score in each.
    """
    tile_queries = max(1, tile_rows // _ROWS_PER_QUERY)
    block_counts = F.broadcast(
        _blocks(candidates, tile_rows, "row").join(
            _blocks(queries, tile_queries, "query"), "cell"
        )
    )

    def group_by_tile(vectors: DataFrame, side: str, other_side: str):
        return (
            vectors.join(block_counts, "cell")
            .selectExpr(
                f"cell AS {side}_cell",
                f"pmod(xxhash64(vec_id), {side}_blocks) AS {side}_block",
                f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
                "vec_id AS id",
                "embedding AS vector",
            )
            .groupBy(f"{side}_cell", "query_block", "row_block")
        )

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        matches = [], [], []
        if query_block.num_rows and row_block.num_rows:
            sides = query_block.sort_by("id"), row_block.sort_by("id")
            dimension = max(
                pc.max(pc.list_value_length(side["vector"])).as_py() for side in sides
            )
            query_block, row_block = (
                Block(s["id"].to_numpy(), as_matrix(s["vector"], dimension))
                for s in sides
            )
            query_indices, row_indices, scores = search(query_block, row_block)
            matches = query_block.ids[query_indices], row_block.ids[row_indices], scores
        types = (
            pa.int64(),
            pa.int64(),
            pa.int64() if score_type == "long" else pa.float64(),
        )
        return pa.table(
            list(map(pa.array, matches, types)), ["query_id", "vec_id", "score"]
        )

    tiles = group_by_tile(queries, "query", "row").cogroup(
        group_by_tile(candidates, "row", "query")
    )
    rank = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        tiles.applyInArrow(
            search_tile, f"query_id long, vec_id long, score {score_type}"
        )
        .selectExpr("query_id", rank, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically largest embedding for each `vec_id`."""
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _blocks(vectors: DataFrame, block_size: int, side: str) -> DataFrame:
    return vectors.groupBy("cell").agg(
        F.ceil(F.count("*") / block_size).alias(f"{side}_blocks")
    )
