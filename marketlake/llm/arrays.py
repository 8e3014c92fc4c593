"""Small steps on Arrow batches and numpy arrays that the operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 1 << 21


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Batches:
    """The same rows, in batches with at most `PORTION_BYTES` of text or with a single row."""
    for batch in _with_memory_release(batches):
        ends = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        first = 0
        while first < batch.num_rows:
            fitting = np.searchsorted(ends, ends[first] + MAX_BATCH_BYTES, "right") - 1
            last = max(first + 1, int(fitting))
            yield batch.slice(first, last - first)
            first = last


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Batches:
    """Rows sorted by a key, in batches that end with the group which takes them to `rows`."""
    rest = None
    for batch in _with_memory_release(batches):
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        keys = rest[key].to_numpy()
        while len(keys) > rows and keys[rows - 1] != keys[-1]:
            end = int(np.searchsorted(keys, keys[rows - 1], "right"))
            yield rest.slice(0, end)
            rest, keys = rest.slice(end), keys[end:]
    if rest is not None and rest.num_rows:
        yield rest


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space.

    Gives the distinct words as bytes, the words of all texts as indexes into those, and the bounds
    of each text among them. So whatever is costly is done once for each distinct word.
    """
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    bounds = lengths_to_offsets(pc.list_value_length(lists).to_numpy())
    blanks = np.flatnonzero(codes == words.dictionary.index("").as_py())
    distinct = words.dictionary.cast(pa.binary())
    return distinct, np.delete(codes, blanks), bounds - np.searchsorted(blanks, bounds)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Consecutive stretches of values as a column of arrays."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def as_binary(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Consecutive stretches of bytes, of these lengths, as a binary column."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one to random-looking ones, as SplitMix64 does."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """A column of arrays as rows of doubles, padded with zeros to `width` or to the longest."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0) if width is None else width))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def partial_sum_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int = 1 << 18
) -> Batches:
    """Add up all other columns by a key ahead of a shuffle, holding about `rows` keys at a time."""

    def summed(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        names = held[0].schema.names
        sums = [(name, "sum") for name in names if name != key]
        table = (
            pa.Table.from_batches(held).group_by(key, use_threads=False).aggregate(sums)
        )
        return table.rename_columns(
            {f"{name}_sum": name for name, _ in sums}
        ).to_batches()

    held = []
    for batch in batches:
        held.append(batch)
        if (
            sum(map(len, held)) > 2 * rows
            and sum(map(len, held := summed(held))) > rows
        ):
            yield from held
            held = []
    yield from summed(held) if held else []


def _with_memory_release(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Arrow keeps freed memory for itself, where numpy and the worker's next task cannot use it."""
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch
