"""Build word shingle sets and find the shingles shared between documents.

Each shingle is identified by a 63-bit hash, and each set by a 128-bit digest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from marketlake.llm.arrays import (
    Batches,
    as_binary,
    rebatch_by_bytes,
    rebatch_by_key,
    concat_text_bytes,
    run_start_mask,
    splitmix64,
    split_words,
)
from marketlake.llm.corpus import DOCUMENT_KEYS
from marketlake.llm.staging import repartition_round_robin

_SHINGLES_IN_A_BUCKET = 1 << 19
# During the shuffle, the lowest bit of a shingle hash flags a duplicate found on the map side.
_SEEN_TWICE = np.uint64(1)


def fingerprint_shingle_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return the `size` and `digest` of each text's shingle set."""

    def fingerprint(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            sets = _shingle_sets(batch["text"], shingle_size)
            yield (
                batch.select(DOCUMENT_KEYS)
                .append_column("size", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
                )
            )

    schema = "doc_id long, variant int, size long, digest binary"
    return texts.select(*DOCUMENT_KEYS, "text").mapInArrow(fingerprint, schema)


def shared_shingles(texts: DataFrame, shingle_size: int, total: int) -> DataFrame:
    """Return the (`doc_id`, `shingle`) pairs whose shingle also occurs in another text.

    All `total` shingles must be shuffled once, so they are packed into binary blocks and routed to
    fixed-size buckets. A task sends only the first occurrence of a shingle to that shingle's
    bucket. Later occurrences are known duplicates and are bucketed by document instead, which
    prevents skew from frequent shingles.
    """
    num_buckets = max(1, math.ceil(total / _SHINGLES_IN_A_BUCKET))

    def pack_by_bucket(batches: Batches) -> Batches:
        frequent = np.empty(0, np.uint64)
        for batch in rebatch_by_bytes(batches):
            sets = _shingle_sets(batch["text"], shingle_size)
            shingles = np.concatenate(sets)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))
            seen_before, has_duplicate = _duplicate_masks(
                np.concatenate([frequent, shingles]), len(frequent)
            )
            frequent = shingles[has_duplicate]
            bucket_ids = (
                np.where(
                    seen_before, splitmix64(doc_ids.view(np.uint64)), shingles >> 1
                )
                % num_buckets
            )
            order = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
            lengths = 8 * np.diff(starts, append=len(order))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[starts]].astype(np.int64),
                    "owners": as_binary(doc_ids[order], lengths),
                    "shingles": as_binary((shingles | has_duplicate)[order], lengths),
                }
            )

    def find_shared(batches: Batches) -> Batches:
        for bucket in rebatch_by_key(batches, "bucket", 1):
            doc_ids = concat_text_bytes(bucket["owners"])[0].view(np.int64)
            flagged = concat_text_bytes(bucket["shingles"])[0].view(np.uint64)
            shingles = (flagged >> 1).view(np.int64)
            order = np.argsort(shingles)
            is_start = run_start_mask(shingles[order])
            shared = order[
                ~(is_start & np.roll(is_start, -1)) | (flagged & _SEEN_TWICE > 0)[order]
            ]
            yield pa.record_batch(
                {"doc_id": doc_ids[shared], "shingle": shingles[shared]}
            )

    # Sort for determinism: a retried task must pick the same first occurrences.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    packed = sorted_texts.mapInArrow(
        pack_by_bucket, "bucket long, owners binary, shingles binary"
    )
    partitioned = repartition_round_robin(
        packed, "bucket", num_buckets
    ).sortWithinPartitions("bucket")
    return partitioned.mapInArrow(find_shared, "doc_id long, shingle long")


def _duplicate_masks(values: np.ndarray, skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks for `values[skip:]`: occurs earlier, and occurs elsewhere, in `values`."""
    order = np.argsort(values)
    is_start = run_start_mask(values[order])
    in_duplicate_run = ~(is_start & np.roll(is_start, -1))
    order = order[in_duplicate_run]
    is_start = is_start[in_duplicate_run]
    has_duplicate = np.zeros(len(values), bool)
    has_duplicate[order] = True
    seen_before = has_duplicate.copy()
    seen_before[np.minimum.reduceat(order, np.flatnonzero(is_start))] = False
    return seen_before[skip:], has_duplicate[skip:]


def _shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    vocab, codes, offsets = split_words(pc.ascii_lower(texts))
    words = vocab.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    padded = np.insert(word_hashes[codes], np.repeat(offsets[1:], shingle_size - 1), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift, multiplier in enumerate(
        splitmix64(np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    ):
        hashes += padded[shift : shift + len(hashes)] * multiplier
    hashes &= ~_SEEN_TWICE

    lengths = np.diff(offsets)
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    ordered = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[run_start_mask(shingles)] for shingles in ordered]
