"""Anchors (minimizers): short, content-defined substrings shared by identical text windows.

A window's anchor has the minimum hash among its `width` overlapping substrings of equal length
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually select the same
anchor, so a text splits into runs of about `width / 2` windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.arrays import (
    Batches,
    rebatch_by_bytes,
    concat_text_bytes,
    run_start_mask,
    splitmix64,
)
from marketlake.llm.corpus import DOCUMENT_KEYS

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_BITS = 16


def anchored_runs(docs: DataFrame, length: int, width: int) -> DataFrame:
    """Group each text's windows of `length` bytes into runs that share an `anchor`.

    A run covers `windows` windows from byte offset `start`, and `lead` is the anchor's byte offset
    within the first window. `width` must be a power of two.
    """

    def find_runs(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            data, offsets = concat_text_bytes(batch["text"])
            if len(data) >= length:
                yield _split_runs_by_text(
                    batch, offsets, length, *_find_anchors(data, length, width)
                )

    schema = "doc_id long, variant int, anchor long, start int, windows int, lead int"
    return docs.select(*DOCUMENT_KEYS, "text").mapInArrow(find_runs, schema)


def _find_anchors(data: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, with its new position and hash."""
    results = []
    for start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[start : start + _WINDOWS_PER_BATCH + length - 1]
        hashes = _rolling_hashes(chunk, length - width + 1)
        minima = hashes >> _POSITION_BITS << _POSITION_BITS
        minima |= np.arange(len(hashes), dtype=np.uint64)
        for level in range(width.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        run_starts = np.flatnonzero(run_start_mask(minima))
        positions = (minima[run_starts] % (1 << _POSITION_BITS)).astype(np.int64)
        results.append(
            (start + run_starts, start + positions, hashes[positions].view(np.int64))
        )
    run_starts, positions, hashes = map(np.concatenate, zip(*results))
    is_new_anchor = run_start_mask(positions)
    return run_starts[is_new_anchor], positions[is_new_anchor], hashes[is_new_anchor]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly combining hashes of half the length."""
    multipliers = iter(splitmix64(np.arange(1, 33, dtype=np.uint64)) | 1)
    hashes, span = data * next(multipliers), 1
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * next(multipliers) + hashes[step:]
        span = span + step
    return hashes


def _split_runs_by_text(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    length: int,
    run_starts: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    """Split runs at document boundaries and drop windows that cross into the next document."""
    ends = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    splits = np.sort(np.concatenate([run_starts, offsets, ends]))
    splits = splits[run_start_mask(splits)]
    doc_indices = np.searchsorted(offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < ends[doc_indices]
    starts, doc_indices = splits[:-1][in_bounds], doc_indices[in_bounds]
    run_indices = np.searchsorted(run_starts, starts, "right") - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_indices) for name in DOCUMENT_KEYS},
            "anchor": hashes[run_indices],
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "windows": np.diff(splits)[in_bounds].astype(np.int32),
            "lead": (positions[run_indices] - starts).astype(np.int32),
        }
    )
