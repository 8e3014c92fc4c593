import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from marketlake.llm.corpus import read_corpus
from marketlake.llm.language_model import language_model_scores, train_language_model
from marketlake.llm.log_bilinear import LogBilinear
from tests.llm.samples import documents, generate_text, with_clashing_columns


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def brute_force_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for token_counts in ([counts[token] for token in tokens(text)] for text in texts):
        score = sum(math.log10((count + 0.5) / total) for count in token_counts)
        yield len(token_counts), sum(map(bool, token_counts)), pytest.approx(score)


def test_log_bilinear_learns_normalized_conditional_distribution():
    rng = np.random.default_rng(0)
    contexts = rng.integers(11, size=(200_000, 2))
    symbols = np.where(
        rng.random(len(contexts)) < 0.7, contexts[:, 1], (contexts[:, 1] + 1) % 11
    )
    network = LogBilinear(np.bincount(symbols), context=2, dimensions=16)
    assert network.train([(contexts, symbols)] * 3, rate=0.1, seed=0) == 600_000
    probabilities = np.exp(
        network.log_probabilities(np.tile([9, 4], (11, 1)), np.arange(11))
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)
    assert probabilities[[4, 5]] == pytest.approx([0.7, 0.3], abs=0.05)


def test_untrained_model_matches_unigram_baseline(spark):
    df = documents(spark, [generate_text(n, 200, vocabulary=100) for n in range(20)])
    model = train_language_model(df, symbols=20, listed_words=50, averagings=0)
    for row in model.score(
        documents(spark, [generate_text("new", 300, vocabulary=120), ""])
    ).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_model_learns_word_order(spark):
    def make_cycle(start):
        return [f"n{(start + step) % 40}" for step in range(100)]

    model = train_language_model(
        documents(spark, [" ".join(make_cycle(n)) for n in range(3_000)])
    )
    shuffled_words = random.Random(0).sample(make_cycle(7), 100)
    df = documents(spark, [" ".join(make_cycle(7)), " ".join(shuffled_words)])
    ordered, shuffled = sorted(model.score(df).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 4 and shuffled.score < shuffled.base_score
    )


def test_scores_edge_case_rows_with_vocabulary_join(spark):
    training_texts = [
        None,
        "The the É",
        "x" * 500,
        generate_text("known", 5_000, vocabulary=900),
    ]
    texts = [
        None,
        "",
        "THE\x0cé É",
        "x" * 500,
        "twice",
        "twice",
        generate_text("long", 500_000, 1_000),
    ]
    df = with_clashing_columns(documents(spark, texts, ids=[None, 1, 2, 3, 4, 4, 5]))
    model = train_language_model(
        documents(spark, training_texts), symbols=9, listed_words=30
    )
    scored = model.score(df).orderBy("doc_id").collect()
    assert [row[1:4] for row in scored] == list(
        brute_force_unigram_scores(training_texts, texts)
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_handles_empty_inputs(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, ["a b"])).first() == pytest.approx(
        (0, 3, 0, 0, 0)
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = sorted(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 5 == 1 for row in rows]
    training_texts = [
        row.text for row, is_held_out in zip(rows, held_out) if not is_held_out
    ]
    scored = sorted(language_model_scores(spark, data_dir).collect())

    assert [row.held_out for row in scored] == held_out
    assert {row.train_tokens for row in scored} == {
        sum(len(tokens(text)) for text in training_texts)
    }
    expected = brute_force_unigram_scores(training_texts, [row.text for row in rows])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in scored] == list(
        expected
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
