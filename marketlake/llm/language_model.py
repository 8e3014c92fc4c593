"""Document scoring with a log-bilinear language model trained on the corpus.

Spark counts all training tokens. The most frequent words each get their own model symbol. All
others share the *rare* symbol and split its probability by their smoothed counts, so the model is a
distribution over the full vocabulary plus one unknown word. Training runs for a single epoch: tasks
train model replicas in parallel, with a few rounds of parameter averaging
(McDonald, Hall and Mann, "Distributed training strategies", 2010).
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    Batches,
    as_lists,
    rebatch_by_bytes,
    offsets_to_segment_ids,
    split_words,
    partial_sum_by_key,
)
from marketlake.llm.corpus import read_corpus, text_or_empty
from marketlake.llm.log_bilinear import LogBilinear
from marketlake.llm.staging import materialize_result, working_tables

SYMBOLS = 128 * 128
MAX_VOCABULARY_WORDS = 1 << 17
CONTEXT_TOKENS = 3
DIMENSIONS = 16
AVERAGING_ROUNDS = 3

# The end-of-text token is empty, so it cannot collide with a real word.
_END_TOKEN = b""
_RARE_SYMBOL = 0
_SMOOTHING = 0.5
_MAX_WORD_BYTES = 64
_LEARNING_RATE = 0.1
_TOKENS_PER_TRAINER = 1_000_000
_BLOCK_SIZE = 1 << 11


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, all word `counts`, and an in-memory vocabulary of top words (`listed`)."""

    counts: DataFrame
    listed: pa.Table
    symbols: int
    tokens: int
    distinct: int
    network: LogBilinear

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute the log10 probability of each row's full text, including the end token.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), the model's `score`, and
        `base_score`, a unigram baseline with additive smoothing of 0.5.

        Null or empty text is scored as just the end token. Rows are scored independently, including
        duplicates and null ids. Other columns are ignored. Empty input returns no rows.
        """
        smoothed_total = self.tokens + _SMOOTHING * (self.distinct + 1)
        with working_tables(documents.sparkSession) as stage:
            scored = self._score_listed(documents, smoothed_total)
            scored = stage(scored.withColumn("row", F.monotonically_increasing_id()))
            smoothed = F.coalesce("count", F.lit(0)) + _SMOOTHING
            unlisted_stats = (
                scored.select("row", F.explode("unlisted").alias("word"))
                .join(self.counts, "word", "left")
                .groupBy("row")
                .agg(
                    F.count("count").alias("found"),
                    F.sum(F.log10(smoothed)).alias("rest"),
                )
            )
            unlisted_log_counts = F.coalesce("rest", F.lit(0.0))
            return materialize_result(
                scored.join(unlisted_stats, "row", "left").select(
                    "doc_id",
                    "n_tokens",
                    F.expr("n_listed + coalesce(found, 0) AS n_known"),
                    (F.col("base_score") + unlisted_log_counts).alias("base_score"),
                    (F.col("score") + unlisted_log_counts).alias("score"),
                )
            )

    def _score_listed(self, documents: DataFrame, smoothed_total: float) -> DataFrame:
        """Compute partial scores; a later join must add the log counts of `unlisted` words."""
        symbols, network = self.symbols, self.network
        rare_total = _symbol_counts(self.listed, symbols, smoothed_total)[_RARE_SYMBOL]
        broadcast_vocab = documents.sparkSession.sparkContext.broadcast(self.listed)

        def score_partition(batches: Batches) -> Batches:
            vocab = broadcast_vocab.value
            log_counts = np.append(
                np.log10(vocab["count"].to_numpy() + _SMOOTHING), 0.0
            )
            for batch in rebatch_by_bytes(batches):
                tokens = _Tokens(batch["text"])
                ranks = tokens.ranks(vocab)
                contexts, targets = tokens.examples(ranks, symbols, network.context)
                scores = network.log_probabilities(contexts, targets) / math.log(10)
                scores += (targets == _RARE_SYMBOL) * (
                    log_counts[ranks] - math.log10(rare_total)
                )
                unlisted_idx = np.flatnonzero(ranks < 0)
                words = tokens.words.take(tokens.codes[unlisted_idx])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(tokens.bounds),
                        "n_listed": tokens.sum_by_text((ranks >= 0).astype(np.int64)),
                        "base_score": tokens.sum_by_text(
                            log_counts[ranks] - math.log10(smoothed_total)
                        ),
                        "score": tokens.sum_by_text(scores),
                        "unlisted": as_lists(
                            words, np.searchsorted(unlisted_idx, tokens.bounds)
                        ),
                    }
                )

        schema = """doc_id long, n_tokens long, n_listed long, base_score double, score double,
            unlisted array<binary>"""
        texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
        return texts.mapInArrow(score_partition, schema)


def train_language_model(
    documents: DataFrame,
    symbols: int = SYMBOLS,
    listed_words: int = MAX_VOCABULARY_WORDS,
    context_size: int = CONTEXT_TOKENS,
    dimensions: int = DIMENSIONS,
    averagings: int = AVERAGING_ROUNDS,
) -> LanguageModel:
    """Train a language model on all texts, split on ASCII whitespace and with A-Z lowercased.

    The network uses at most `symbols` symbols and the previous `context_size` tokens. Counts for up
    to `listed_words` short words are broadcast and the rest are joined, which does not affect
    scores. With no training documents, every token is the unknown word and has probability 1.
    """
    texts = documents.select(text_or_empty())
    partial_counts = texts.mapInArrow(_count_tokens, "word binary, count long")
    counts = materialize_result(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    short_words = counts.filter(F.length("word") <= _MAX_WORD_BYTES)
    sort_keys = [F.length("word") > 0, F.desc("count"), "word"]
    vocab = (
        short_words.orderBy(*sort_keys)
        .limit(max(listed_words, symbols - 1))
        .toArrow()
        .combine_chunks()
    )

    symbols = min(symbols, vocab.num_rows + 1)
    symbol_counts = _symbol_counts(
        vocab, symbols, n_tokens + _SMOOTHING * (n_distinct + 1)
    )
    network = LogBilinear(symbol_counts, context_size, dimensions)
    for round_idx in range(averagings):
        n_partitions = max(1, math.ceil(n_tokens / averagings / _TOKENS_PER_TRAINER))
        shard = texts.filter(F.pmod(F.xxhash64("text"), F.lit(averagings)) == round_idx)
        network.parameters += _train_and_average_updates(
            shard.coalesce(n_partitions), vocab, symbols, network, round_idx
        )
    return LanguageModel(counts, vocab, symbols, n_tokens, n_distinct, network)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with 20% of the documents held out, then score all documents."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 1")
    model = train_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


class _Tokens:
    """Dictionary-encoded tokens: `codes` index the distinct `words`; `bounds` are text offsets."""

    def __init__(self, texts: pa.Array):
        words, codes, offsets = split_words(pc.ascii_lower(texts))
        self.words = pa.concat_arrays([words, pa.array([_END_TOKEN])])
        self.codes = np.insert(codes, offsets[1:], len(words))
        self.bounds = offsets + np.arange(len(offsets))

    def ranks(self, vocab: pa.Table) -> np.ndarray:
        """Return each token's index in `vocab`, or -1 if it is missing."""
        return (
            pc.index_in(self.words, vocab["word"]).fill_null(-1).to_numpy()[self.codes]
        )

    def examples(
        self, ranks: np.ndarray, symbols: int, context_size: int
    ) -> tuple[np.ndarray, ...]:
        """Return each token's context and target symbols, left-padding texts with end tokens."""
        targets = np.where(ranks + 1 < symbols, ranks + 1, _RARE_SYMBOL)
        shifted = np.append(targets[-1], targets)
        starts = self.bounds[offsets_to_segment_ids(self.bounds)]
        positions = np.arange(len(targets))
        contexts = [
            shifted[np.maximum(positions - lag, starts)] for lag in range(context_size)
        ]
        return np.column_stack(contexts), targets

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.bounds[:-1])


def _count_tokens(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _Tokens(batch["text"])
        counts = np.bincount(tokens.codes)
        return pa.record_batch({"word": tokens.words, "count": counts}).filter(
            counts > 0
        )

    return partial_sum_by_key(map(count_batch, rebatch_by_bytes(batches)), "word")


def _symbol_counts(vocab: pa.Table, symbols: int, smoothed_total: float) -> np.ndarray:
    """Return smoothed counts for the rare symbol, then for each word with its own symbol."""
    word_counts = vocab["count"].to_numpy()[: symbols - 1] + _SMOOTHING
    return np.append(smoothed_total - word_counts.sum(), word_counts)


def _train_and_average_updates(
    texts: DataFrame,
    vocab: pa.Table,
    symbols: int,
    base_model: LogBilinear,
    round_idx: int,
) -> np.ndarray:
    """Train a replica per partition and average the deltas by block, weighted by token count."""
    model_vocab = vocab.take(np.arange(symbols - 1))

    def train_partition(batches: Batches) -> Batches:
        token_batches = (_Tokens(batch["text"]) for batch in rebatch_by_bytes(batches))
        examples = (
            tokens.examples(tokens.ranks(model_vocab), symbols, base_model.context)
            for tokens in token_batches
        )
        replica = copy.copy(base_model)
        seed = TaskContext.get().partitionId() << 8 | round_idx
        if n_tokens := replica.train(examples, _LEARNING_RATE / (round_idx + 1), seed):
            weighted_delta = (replica.parameters - base_model.parameters) * n_tokens
            blocks = np.split(
                weighted_delta, range(_BLOCK_SIZE, len(weighted_delta), _BLOCK_SIZE)
            )
            yield _blocks(
                {block_id: (n_tokens, block) for block_id, block in enumerate(blocks)}
            )

    schema = "block long, tokens long, change binary"
    sums = (
        texts.mapInArrow(train_partition, schema)
        .repartition("block")
        .mapInArrow(_sum_blocks, schema)
    )
    means = [
        np.frombuffer(row.change, np.float32) / row.tokens
        for row in sorted(sums.collect())
    ]
    return np.concatenate(means) if means else np.zeros_like(base_model.parameters)


def _sum_blocks(batches: Batches) -> Batches:
    sums = {}
    for batch in batches:
        for block_id, n_tokens, delta in zip(*batch.to_pydict().values()):
            token_sum, delta_sum = sums.get(block_id, (0, np.float64(0)))
            sums[block_id] = (
                token_sum + n_tokens,
                delta_sum + np.frombuffer(delta, np.float32),
            )
    if sums:
        yield _blocks(sums)


def _blocks(sums: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    token_counts, deltas = zip(*sums.values())
    serialized = [delta.astype(np.float32).tobytes() for delta in deltas]
    return pa.record_batch(
        {"block": list(sums), "tokens": list(token_counts), "change": serialized}
    )
