"""Suffix sorting by bucket-pointer refinement.

See Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007.
"""

from __future__ import annotations

import numpy as np

from marketlake.llm.arrays import run_start_mask

# Each sort key packs a q-gram or two bucket pointers, followed by a position, into one integer.
_BITS = 21
_MASK = (1 << _BITS) - 1
_Q = 5
_SUFFIXES_AT_ONCE = 1 << 15

MAX_TEXT_BYTES = _MASK


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a byte string, sorted by at least the first `depth` bytes.

    Suffixes are initially bucketed by their first q bytes, and each holds a pointer to its bucket.
    A bucket is refined recursively by sorting on the pointers of the suffixes that start after its
    common prefix. Pointers are updated in place, so looking ahead into an already refined bucket
    gains that bucket's full depth in one step. The text is treated as zero-padded past its end.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"At most {MAX_TEXT_BYTES} bytes can be sorted at once.")
    order, is_start = _qgram_buckets(text)
    slots = np.arange(size)
    # Bucket 0 is the end-of-text sentinel; `prefix_len` is each bucket's known common prefix length.
    pointers = np.zeros(size + 1, np.int32)
    prefix_len = np.full(size + 1, _Q, np.int32)
    pointers[order], prefix_len[0] = _bucket_names(slots, is_start), depth

    unresolved = slots[~_singleton_mask(is_start)]
    starts = np.flatnonzero(is_start[unresolved])
    for slots in np.split(
        unresolved, starts[run_start_mask(starts // _SUFFIXES_AT_ONCE)]
    ):
        while len(slots):
            suffixes = order[slots]
            buckets = pointers[suffixes].astype(np.int64)
            offset = prefix_len[buckets]
            lookahead = pointers[np.minimum(suffixes + offset, size)]
            keys = np.sort((buckets << _BITS | lookahead) << _BITS | suffixes)
            suffixes, keys = keys & _MASK, keys >> _BITS
            new_depth = np.minimum(offset + prefix_len[keys & _MASK], depth)
            is_start = run_start_mask(keys)
            new_ids = _bucket_names(slots, is_start)
            order[slots], pointers[suffixes], prefix_len[new_ids] = (
                suffixes,
                new_ids,
                new_depth,
            )
            slots = slots[~_singleton_mask(is_start) & (new_depth < depth)]
    return order


def _qgram_buckets(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate([text, np.zeros(_Q, np.uint8)])
    qgrams = np.zeros(len(text), np.int64)
    for shift in range(_Q):
        qgrams <<= 8
        qgrams |= padded[shift : shift + len(text)]
    keys = np.sort(qgrams << _BITS | np.arange(len(text)))
    return keys & _MASK, run_start_mask(keys >> _BITS)


def _bucket_names(slots: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Use each bucket's first slot (1-based) as its id, so that ids sort in suffix order."""
    return np.maximum.accumulate((slots + 1) * is_start)


def _singleton_mask(is_start: np.ndarray) -> np.ndarray:
    return is_start & np.roll(is_start, -1)
