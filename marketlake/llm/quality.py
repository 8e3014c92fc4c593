"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression uses content features and another uses metadata features. In each round,
both score all unlabelled documents, and each model's most confident predictions become
pseudo-labels for the other. Held-out labels are used to calibrate both and combine their scores.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import as_matrix
from marketlake.llm.corpus import WORD_PATTERN, read_corpus, text_or_empty
from marketlake.llm.logistic import fit_logistic
from marketlake.llm.quality_views import (
    Lexicon,
    content_view,
    learn_lexicons,
    metadata_view,
)
from marketlake.llm.staging import working_tables
from marketlake.operators.ranking import top_n_per_key

MAX_LABELS = 20_000
CO_TRAINING_ROUNDS = 3
PSEUDO_LABELS = 250
CONFIDENCE = 0.95

VIEWS = ("content", "metadata")
_FOLDS = 5
_LABELS_PER_PSEUDO_LABEL = 20
_RIDGE = 3.0
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class LinearView:
    """A linear model that predicts the log odds that a document is good from one feature view."""

    name: str
    weights: np.ndarray
    bias: float
    pseudo_labels: int = 0

    def odds(self) -> Column:
        """Return the log odds as a Spark column.

        The feature column is referenced only once, as filter pushdown inlines every reference.
        """
        terms = F.zip_with(
            self.name, F.lit(self.weights.tolist()), lambda x, weight: x * weight
        )
        return F.aggregate(terms, F.lit(float(self.bias)), lambda acc, term: acc + term)

    def odds_in(self, table: pa.Table) -> np.ndarray:
        """Return the log odds for each row of an Arrow table."""
        return as_matrix(table[self.name], len(self.weights)) @ self.weights + self.bias

    def rescaled(self, slope: float, intercept: float) -> LinearView:
        """Return a copy whose log odds are scaled by `slope` and shifted by `intercept`."""
        return replace(
            self, weights=slope * self.weights, bias=slope * self.bias + intercept
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier: the content lexicons and per-view models whose log odds are summed."""

    lexicons: list[Lexicon]
    views: list[LinearView]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score each row independently without a shuffle, including duplicates and null ids.

        Returns the input columns in the struct `row`, the `score` (the probability that the
        document is neither junk nor toxic), and `keep` (whether the score is at least `threshold`).

        Text that is null or has no words scores 0, and long text is not truncated. A null source
        or language is treated as another category. Empty input returns no rows.
        """
        features = documents.select(
            F.struct("*").alias("row"),
            text_or_empty().rlike(WORD_PATTERN).alias("has_words"),
            *_view_columns(self.lexicons),
        )
        log_odds = sum((view.odds() for view in self.views), F.lit(0.0))
        score = F.when(F.col("has_words"), 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
        scored = features.select("row", score.alias("score"))
        return scored.withColumn("keep", F.col("score") >= threshold)

    def filter(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the input rows that score at least `threshold`, unchanged."""
        return self.score(documents, threshold).filter("keep").select("row.*")


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    num_rounds: int = CO_TRAINING_ROUNDS,
    confidence: float = CONFIDENCE,
) -> QualityModel:
    """Co-train a quality model on partially labelled documents.

    `labels` has a `doc_id` column and the 0/1 columns `quality` and `toxic`. Training uses a random
    sample of at most `max_labels` labelled documents, with a fifth held out for calibration. In
    each round, a view may pseudo-label up to `PSEUDO_LABELS` additional documents per class,
    provided their calibrated probability is at least `confidence`.

    A document is bad if any of its labels has quality 0 or is toxic. Otherwise it is good if any
    has quality 1, and unlabelled if none does. With no labels, every document that contains words
    scores 0.5 and is kept.
    """
    labels = _aggregate_labels(labels)
    with working_tables(documents.sparkSession) as stage:
        sample = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        sample = F.broadcast(
            stage(sample.orderBy(F.xxhash64("doc_id")).limit(max_labels))
        )
        # Split by text hash so that duplicate texts land in the same fold.
        held_out = (F.pmod(F.hash(text_or_empty()), F.lit(_FOLDS)) == 0).alias(
            "held_out"
        )
        texts = documents.select("doc_id", text_or_empty()).join(sample, "doc_id")
        lexicons = learn_lexicons(texts.filter(~held_out), stage)

        features = stage(documents.select("doc_id", held_out, *_view_columns(lexicons)))
        labelled = top_n_per_key(features.join(sample, "doc_id"), ["doc_id"], VIEWS, 1)
        labelled = labelled.toArrow().sort_by("doc_id")
        train = labelled.filter(~pc.field("held_out")).select([*VIEWS, "good"])
        holdout = labelled.filter(pc.field("held_out"))
        if not train.num_rows:
            return QualityModel(lexicons, [])

        unlabelled = stage(features.join(labels, "doc_id", "left_anti"))
        step = min(PSEUDO_LABELS, 1 + train.num_rows // _LABELS_PER_PSEUDO_LABEL)
        views = [_fit_view(name, train, train[:0], holdout) for name in VIEWS]
        for round_num in range(1, num_rounds + 1):
            pseudo_labels = _select_pseudo_labels(
                unlabelled, views, confidence, round_num * step
            )
            views = [
                _fit_view(
                    name,
                    train,
                    pseudo_labels.filter(pc.field("teacher") != name),
                    holdout,
                )
                for name in VIEWS
            ]
    return QualityModel(lexicons, _combine_views(views, holdout))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being neither junk nor toxic, and a `keep` flag."""
    documents = read_corpus(spark, data_dir, "documents")
    model = train_quality_model(documents, read_corpus(spark, data_dir, "labels"))
    return model.score(documents).select("row.doc_id", "score", "keep")


def _view_columns(lexicons: list[Lexicon]) -> list[Column]:
    return [content_view(lexicons).alias("content"), metadata_view().alias("metadata")]


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.filter("quality IN (0, 1) OR toxic = 1")
        .groupBy("doc_id")
        .agg(F.expr("any(quality <=> 0) AS junk"), F.expr("any(toxic <=> 1) AS toxic"))
        .withColumn("good", F.expr("NOT (junk OR toxic)"))
    )


def _fit_view(
    name: str, train: pa.Table, pseudo_labels: pa.Table, holdout: pa.Table
) -> LinearView:
    """Fit on true labels and pseudo-labels, then calibrate on `holdout` with Platt scaling."""
    features = as_matrix(train[name])
    features = np.vstack([features, as_matrix(pseudo_labels[name], features.shape[1])])
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), _MIN_SPREAD)
    labels = np.concatenate([_label_vector(train), _label_vector(pseudo_labels)])
    *weights, bias = fit_logistic(
        _add_intercept((features - mean) / std), labels, _RIDGE
    )
    weights = np.array(weights) / std
    view = LinearView(name, weights, bias - weights @ mean, pseudo_labels.num_rows)
    log_odds = _add_intercept(view.odds_in(holdout))
    return view.rescaled(
        *fit_logistic(log_odds, _label_vector(holdout), _RIDGE, prior=[1, 0])
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, views: list[LinearView], confidence: float, limit: int
) -> pa.Table:
    """Return up to `limit` of the most confident predictions per `teacher` view and class."""
    predictions = [
        F.struct(F.lit(v.name).alias("teacher"), v.odds().alias("odds")) for v in views
    ]
    confident = (
        unlabelled.select("doc_id", *VIEWS, F.inline(F.array(*predictions)))
        .filter(F.abs("odds") >= float(np.log(confidence / (1 - confidence))))
        .withColumn("good", F.col("odds") > 0)
    )
    order = [F.abs("odds").desc(), "doc_id"]
    return (
        top_n_per_key(confident, ["teacher", "good"], order, limit)
        .toArrow()
        .sort_by("doc_id")
    )


def _combine_views(views: list[LinearView], holdout: pa.Table) -> list[LinearView]:
    """Fit ensemble weights for the calibrated views, with a prior that uses only content."""
    log_odds = np.column_stack([view.odds_in(holdout) for view in views])
    *slopes, intercept = fit_logistic(
        _add_intercept(log_odds), _label_vector(holdout), _RIDGE, prior=[1, 0, 0]
    )
    return [
        view.rescaled(slope, intercept / len(views))
        for view, slope in zip(views, slopes)
    ]


def _label_vector(table: pa.Table) -> np.ndarray:
    return table["good"].to_numpy().astype(float)


def _add_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
