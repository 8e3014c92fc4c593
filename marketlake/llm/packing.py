"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. Documents are hashed into groups, and each
group is packed independently: Spark sorts its pieces by descending length, and a task streams over
them, placing each in the first sequence with enough free space. The token ids are shuffled once.
"""

from __future__ import annotations

import math
import os
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.arrays import (
    Batches,
    as_binary,
    rebatch_by_bytes,
    concat_text_bytes,
    split_words,
)
from marketlake.llm.corpus import DOCUMENT_KEYS, read_corpus, select_texts
from marketlake.llm.staging import repartition_round_robin, use_small_batches

SEQUENCE_TOKENS = 4096
GROUP_DOCUMENTS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_WORDS = 2_000_000
# ASCII and Latin-1 letters, and a pattern for words of only those plus any trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}]+)(?P<ending>[!#$%&*,.:;?]*)$"
_PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "copy", "start", "length", "doc_tokens")]
    + [("ids", pa.binary())]
)


@dataclass(frozen=True)
class Vocabulary:
    """The path to a `tokenizers` JSON file and the end-of-document token id.

    Set `by_word` for an uncased tokenizer that drops whitespace and treats each run of letters as
    one pre-token. Each distinct word is then encoded once per task, which produces the same ids
    many times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


class TournamentTree:
    """Tracks the free space in each bin. Each internal node holds the maximum of its children."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and offset."""
        if self._room[1] < length:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves, self._room = len(bins), [0] * len(bins) + bins
        for node in range(self._leaves - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the 49,408-token word-level BPE vocabulary in `folder` (default: `$TOKENIZER_DIR`)."""
    path = Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    return Vocabulary(str(path), end_id=2, by_word=True)


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Tokenise the documents and pack all their tokens into sequences of at most `capacity`.

    Returns one row per piece: `doc_id`, the document's token count `doc_tokens`, the piece's
    `start` and `length` in tokens, its `ids` as little-endian uint32 values, its `sequence_id`, and
    its `offset` in that sequence. Pieces in a sequence are contiguous; sequence ids may have gaps.

    A null or empty text yields only the end token. A long text fills whole sequences and its
    remainder is packed. Every row is packed, even with a null id, and duplicate rows are assigned
    to groups independently. Pieces of equal length are placed in `doc_id` order. Other columns are
    ignored, and empty input returns no rows.
    """
    use_small_batches(documents.sparkSession)
    num_groups = max(1, math.ceil(documents.count() / group_documents))
    doc_hash = F.xxhash64("doc_id", "copy", F.lit(seed))
    pieces = _tokenize_and_split(documents, vocabulary, capacity)
    pieces = pieces.withColumn("group", F.pmod(doc_hash, F.lit(num_groups))).drop(
        "copy"
    )
    sorted_pieces = repartition_round_robin(
        pieces, "group", num_groups
    ).sortWithinPartitions(
        "group", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
    )

    def pack_partition(batches: Batches) -> Batches:
        current_group, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    bins = TournamentTree(capacity)
                bin_idx, offset = bins.place(length)
                sequence_ids.append(bin_idx * num_groups + group)
                offsets.append(offset)
            yield (
                batch.drop_columns("group")
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    schema = (
        sorted_pieces.drop("group")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_pieces.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack` into rows of `sequence_id`, `length` and padded `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(parts, F.lit(b""), lambda acc, part: F.concat(acc, part)).alias(
            "ids"
        ),
    )
    padded = F.rpad(
        "ids",
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(padding_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    is_power_of_two = F.bit_count("length") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the pieces from `pack` with their token ids replaced by a CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the position of each piece."""
    return piece_manifest(
        pack(read_corpus(spark, data_dir, "documents"), load_word_vocabulary())
    )


def _tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenise the documents and split them into pieces of at most `capacity` tokens.

    `copy` numbers duplicate rows within a task, so the result does not depend on their order.
    """
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    end_token = np.array(vocabulary.end_id, _TOKEN_ID_DTYPE).tobytes()

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = _Encoder(tokenizer_json)
        copy_counts = Counter()
        encode = encoder.by_word if vocabulary.by_word else encoder.by_text
        for batch in rebatch_by_bytes(batches):
            rows = []
            keys = zip(*(batch[name].to_pylist() for name in DOCUMENT_KEYS))
            for key, encoded in zip(keys, encode(batch["text"])):
                ids = np.frombuffer(encoded + end_token, _TOKEN_ID_DTYPE)
                copy_counts[key] += 1
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    copy = key[1] + copy_counts[key]
                    rows.append(
                        (key[0], copy, start, len(piece), len(ids), piece.tobytes())
                    )
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)

    schema = (
        "doc_id long, copy long, start long, length long, doc_tokens long, ids binary"
    )
    return (
        select_texts(documents)
        .select(*DOCUMENT_KEYS, "text")
        .mapInArrow(tokenize_partition, schema)
    )


class _Encoder:
    """Encodes a text column as token ids serialised to bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _TokenCache()
        self._letters = _TokenCache()
        self._others = _TokenCache()

    def by_text(self, texts: pa.Array) -> list[bytes]:
        return self._encode_texts(texts).to_pylist()

    def by_word(self, texts: pa.Array) -> list[bytes]:
        distinct_words, codes, text_offsets = split_words(texts)
        ids = self._words.of_distinct(distinct_words, self._encode_words)
        data, word_offsets = concat_text_bytes(ids.take(codes))
        byte_offsets = word_offsets[text_offsets].tolist()
        return [
            data[start:end].tobytes()
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.view(pa.string())
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        letters = self._letters.of(
            pc.utf8_lower(letters.fill_null("")), self._encode_letters
        )
        remainder_ids = self._others.of(
            pc.coalesce(punctuation, words), self._encode_texts
        )
        return pc.binary_join_element_wise(letters, remainder_ids, b"")

    def _encode_letters(self, runs: pa.Array) -> pa.Array:
        """Encode letter runs directly. They need no pre-tokenisation, a tokenizer's main cost."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        return _encode_each(
            runs, lambda run: [token.id for token in tokenize(run.translate(char_map))]
        )

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return _encode_each(
            texts, lambda text: encode(text, add_special_tokens=False).ids
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """A translation table from each letter to its representation in the vocabulary."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS}


class _TokenCache:
    """Caches token ids by string. When full, keeps the older half, which tends to be more common."""

    def __init__(self):
        self._keys = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def of(self, keys: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        keys = keys.view(pa.binary()).dictionary_encode()
        return self.of_distinct(keys.dictionary, encode).take(keys.indices)

    def of_distinct(
        self, keys: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        if len(self._keys) > _REMEMBERED_WORDS:
            num_retained = _REMEMBERED_WORDS // 2
            self._keys, self._ids = self._keys[:num_retained], self._ids[:num_retained]
        key_idx = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        cache_idx = np.full(len(keys), -1)
        cache_idx[key_idx[key_idx >= 0]] = np.flatnonzero(key_idx >= 0)
        if len(misses := keys.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._keys) + np.arange(len(misses))
            self._keys = pa.concat_arrays([self._keys, misses])
            self._ids = pa.concat_arrays([self._ids, encode(misses)])
        return self._ids.take(cache_idx)


def _encode_each(texts: pa.Array, encode: Callable[[str], list[int]]) -> pa.Array:
    ids, end_offsets = [], []
    for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False):
        ids += encode(text.decode(errors="replace"))
        end_offsets.append(len(ids))
    return as_binary(
        np.array(ids, _TOKEN_ID_DTYPE),
        np.diff(end_offsets, prepend=0) * _TOKEN_ID_DTYPE.itemsize,
    )
