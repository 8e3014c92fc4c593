"""Feature extraction for the quality classifier's two co-training views.

The *content* view has word-level features: character classes, repetition and lexicon matches. The
*metadata* view ignores the words and uses only the source, language, length and layout.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    Batches,
    as_lists,
    rebatch_by_bytes,
    concat_text_bytes,
    offsets_to_segment_ids,
    run_start_mask,
    splitmix64,
    split_words,
    partial_sum_by_key,
)
from marketlake.llm.corpus import text_or_empty
from marketlake.llm.staging import Stage

DEFECT_LABELS = ("junk", "toxic")
LEXICON_STEMS = 20_000

# Stem lengths in bytes. A stem is a word prefix, and the end-of-word marker counts as one byte.
_STEM_BYTES = range(3, 13)
# Minimum log-likelihood ratio of a stem's defect rate against the base rate.
_MIN_EVIDENCE = 8.0
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_SLOTS = {"source": 32, "lang": 8}


class Lexicon(NamedTuple):
    """Sorted hashes of the stems that predict one defect label, with their log odds ratios."""

    stems: np.ndarray
    weights: np.ndarray


def learn_lexicons(labelled: DataFrame, stage: Stage) -> list[Lexicon]:
    """For each boolean column in `DEFECT_LABELS`, learn the stems found mostly in flagged texts."""
    labelled = stage(labelled.select("text", *DEFECT_LABELS).distinct())
    schema = ", ".join(f"{name} long" for name in ("stem", "votes", *DEFECT_LABELS))
    sums = [F.sum(name).alias(name) for name in ("votes", *DEFECT_LABELS)]
    counts = stage(
        labelled.mapInArrow(_count_stem_votes, schema).groupBy("stem").agg(*sums)
    )
    base_rates = labelled.agg(
        *[(F.count_if(label) + 0.5) / (F.count("*") + 1) for label in DEFECT_LABELS]
    ).first()
    return [
        _build_lexicon(counts, label, rate)
        for label, rate in zip(DEFECT_LABELS, base_rates)
    ]


def content_view(lexicons: list[Lexicon]) -> Column:
    """Return an array column of word-level features extracted from `text`."""

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        rows = np.vstack(
            [_content_features(batch["text"], lexicons) for batch in batches]
        )
        return as_lists(
            rows.astype(np.float32).ravel(), np.arange(len(rows) + 1) * rows.shape[1]
        )

    return extract_features(text_or_empty())


def metadata_view() -> Column:
    """Return an array column of features from `source`, `lang`, `n_chars` and `text` layout."""
    num_bytes = F.octet_length(text_or_empty())
    num_lines = 1 + num_bytes - F.octet_length(F.replace(text_or_empty(), F.lit("\n")))
    num_chars = F.greatest(F.col("n_chars").cast("double"), F.lit(0.0))
    log_features = F.array(
        F.log1p(num_chars), F.log(num_lines), F.log1p(num_bytes / num_lines)
    )
    features = [F.flatten(F.transform(log_features, lambda x: F.array(x, x * x)))]
    for name, size in _SLOTS.items():
        index = F.pmod(F.hash(name), F.lit(size))
        features.append(
            F.array_insert(F.array_repeat(F.lit(0.0), size - 1), index + 1, F.lit(1.0))
        )
    return F.concat(*features).cast("array<float>")


def _count_stem_votes(batches: Batches) -> Batches:
    """Count votes per stem: one per text containing it, or two if in multiple distinct words."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocab, codes, offsets = split_words(batch["text"])
        text_ids, word_ids, _ = _count_pairs(offsets_to_segment_ids(offsets), codes)
        stems, stem_codes = np.unique(_hash_stems(vocab), return_inverse=True)
        is_new = (np.diff(stem_codes, prepend=-1) != 0)[word_ids]
        text_ids, stem_ids, freqs = _count_pairs(
            text_ids.repeat(is_new.sum(1)), stem_codes[word_ids][is_new]
        )
        votes = np.minimum(freqs, 2)
        counts = {
            "stem": stems,
            "votes": np.bincount(stem_ids, votes, len(stems)).astype(np.int64),
        }
        for label in DEFECT_LABELS:
            has_defect = batch[label].to_numpy(zero_copy_only=False)[text_ids]
            counts[label] = np.bincount(
                stem_ids, votes * has_defect, len(stems)
            ).astype(np.int64)
        return pa.record_batch(counts).filter(counts["votes"] > 0)

    return partial_sum_by_key(map(count_batch, rebatch_by_bytes(batches)), "stem")


def _build_lexicon(counts: DataFrame, label: str, base_rate: float) -> Lexicon:
    positives = F.col(label)
    negatives = F.col("votes") - F.col(label)
    rate = (positives + 0.5) / (F.col("votes") + 1)
    evidence = positives * F.log(rate / base_rate) + negatives * F.log(
        (1 - rate) / (1 - base_rate)
    )
    weight = F.log(rate / (1 - rate) * (1 - base_rate) / base_rate)
    top_stems = (
        counts.filter((evidence >= _MIN_EVIDENCE) & (rate >= (2 + base_rate) / 3))
        .orderBy(evidence.desc(), "stem")
        .limit(LEXICON_STEMS)
        .select("stem", weight.alias("weight"))
        .toArrow()
        .sort_by("stem")
    )
    return Lexicon(top_stems["stem"].to_numpy(), top_stems["weight"].to_numpy())


def _hash_stems(words: pa.Array) -> np.ndarray:
    """Return a row of stem hashes per word, after lowercasing and trimming punctuation."""
    data, offsets = concat_text_bytes(
        pc.ascii_trim(pc.ascii_lower(words.view(pa.string())), string.punctuation)
    )
    max_length = _STEM_BYTES[-1]
    prefixes = sliding_window_view(np.pad(data, (0, max_length)), max_length)[
        offsets[:-1]
    ]
    past_end = np.arange(max_length) - np.diff(offsets)[:, None]
    prefixes[past_end == 0], prefixes[past_end > 0] = ord(" "), 0
    hashes = np.cumsum(
        prefixes * splitmix64(np.arange(1, max_length + 1, dtype=np.uint64)), axis=1
    )
    return hashes[:, _STEM_BYTES[0] - 1 :].astype(np.int64)


def _count_pairs(text_ids: np.ndarray, item_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the text id, item id and count of each distinct (text, item) pair."""
    pairs = np.sort(text_ids << 32 | item_ids, axis=None)
    starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )


def _content_features(texts: pa.Array, lexicons: list[Lexicon]) -> np.ndarray:
    vocab, codes, offsets = split_words(texts)
    segment_ids = offsets_to_segment_ids(offsets)
    lengths = np.diff(offsets)
    text_ids, word_ids, freqs = _count_pairs(segment_ids, codes)

    def sum_by_text(
        values: np.ndarray | None, group_ids: np.ndarray = text_ids
    ) -> np.ndarray:
        return np.bincount(group_ids, values, minlength=len(texts))

    def max_by_text(values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts), values.dtype)
        np.maximum.at(maxima, text_ids, values)
        return maxima

    data, word_offsets = concat_text_bytes(vocab)
    adjacent_repeats = sum_by_text(
        None, segment_ids[~run_start_mask(codes) & ~run_start_mask(segment_ids)]
    )
    counts = [adjacent_repeats, sum_by_text(freqs - 1), max_by_text(freqs - 1)]
    for char_class in _CHARACTER_CLASSES:
        cum_counts = np.append(
            0, np.cumsum(np.isin(data, list(char_class.encode()), kind="table"))
        )
        counts.append(
            sum_by_text(freqs * (np.diff(cum_counts[word_offsets]) > 0)[word_ids])
        )
    ratios = [count / (lengths + 2) for count in counts]
    mean_word_length = sum_by_text(
        freqs * np.diff(word_offsets)[word_ids]
    ) / np.maximum(lengths, 1)
    features = [
        np.log1p(lengths),
        np.log1p(mean_word_length),
        *ratios,
        *np.square(ratios),
    ]

    stems = _hash_stems(vocab)
    for lexicon in lexicons:
        indices = (
            pc.index_in(stems.ravel(), pa.array(lexicon.stems)).fill_null(-1).to_numpy()
        )
        weights = (
            np.append(lexicon.weights, 0.0)[indices]
            .reshape(stems.shape)
            .max(axis=1)[word_ids]
        )
        hits = sum_by_text(freqs * (weights > 0))
        features += [
            max_by_text(weights),
            np.log1p(sum_by_text(weights)),
            np.sqrt(hits / (lengths + 2)),
        ]
        features += [hits >= 2, hits >= 3]
    return np.column_stack(features)
