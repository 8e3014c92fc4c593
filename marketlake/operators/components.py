"""Connected components by randomized graph contraction.

Each iteration assigns the nodes a new pseudo-random order and merges each node into the first node
it is known to be connected to. The graph shrinks by a constant fraction each time and completed
components drop out, so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020).

Before the shuffle, each task computes components over its local edges. A high-degree node's
neighbourhood therefore contracts to one node per task immediately, and is never collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import pickle_module_by_value
from marketlake.sources.scratch import broadcast_if_small, materialize_to_parquet

pickle_module_by_value(__name__)

# Number of Arrow batches a task processes at a time: half a million edges by default.
_BATCHES_PER_CHUNK = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the (`a`, `b`) edges with its component's `smallest` node and `size`."""
    edges = materialize_to_parquet(edges.hint("rebalance"))
    contractions = [_choose_leaders(edges, 0)]
    while not (edges := _contract_edges(edges, contractions[-1])).isEmpty():
        contractions.append(_choose_leaders(edges, len(contractions)))

    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = contraction.join(
            labels.toDF("leader", "later"), "leader", "left"
        ).select("node", F.coalesce("later", "leader").alias("leader"))
    if contractions:
        labels = materialize_to_parquet(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return labels.join(broadcast_if_small(components), "leader").drop("leader")


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    hashed_edges = edges.selectExpr(
        "*", *[f"xxhash64({end}, {iteration}) AS lot_{end}" for end in "ab"]
    )
    schema = hashed_edges.selectExpr(
        "a AS node", "lot_a AS lot", "a AS leader"
    ).schema.toNullable()
    candidates = hashed_edges.mapInArrow(_local_leaders, schema)
    lowest_hash_leader = F.expr("min(struct(lot, leader)).leader AS leader")
    return materialize_to_parquet(candidates.groupBy("node").agg(lowest_hash_leader))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def _local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest hash (`lot`) in its component within each chunk."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = [
            pa.table({"lot": edges[f"lot_{end}"], "node": edges[end]}) for end in "ab"
        ]
        nodes = (
            pa.concat_tables(endpoints)
            .group_by(["lot", "node"])
            .aggregate([])
            .sort_by("lot")
        )
        a, b = (pc.index_in(edges[end], nodes["node"]).to_numpy() for end in "ab")
        leaders = nodes.take(_connected_component_labels(a, b, nodes.num_rows))
        assignments = {
            "node": nodes["node"],
            "lot": leaders["lot"],
            "leader": leaders["node"],
        }
        yield from pa.table(assignments).to_batches()


def _connected_component_labels(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with its root, using a vectorized union-find."""
    parents = np.arange(num_nodes)
    while (a != b).any():
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        a, b = parents[a], parents[b]
    return parents
