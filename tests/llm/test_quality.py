import numpy as np
import pytest

from marketlake.llm.corpus import read_corpus
from marketlake.llm.logistic import fit_logistic, sigmoid
from marketlake.llm.quality import train_quality_model
from tests.llm.samples import documents, generate_text, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def shouting(seed):
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def insulting(seed):
    # "grumb" is a synthetic toxic stem that appears with many suffixes.
    return f"{generate_text(seed, 80)} grumb{seed % 50}, Grumb{seed % 7}x."


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a 25%-labelled corpus whose low-quality documents share one source."""
    classes = [n % 7 for n in range(1_600)]
    generators = {0: shouting, 1: insulting}
    texts = [
        generators.get(c, lambda n: generate_text(n, 80))(n)
        for n, c in enumerate(classes)
    ]
    sources = [{0: "spam", 1: "forum", 2: "forum"}.get(c, "books") for c in classes]
    labels = [(n, int(c != 0), int(c == 1)) for n, c in enumerate(classes[:400])]
    labels += [(2, None, None), (2, 1, None), (None, 0, 1), (9_999, 0, 0)]
    df = with_clashing_columns(documents(spark, texts, sources))
    return train_quality_model(
        df, spark.createDataFrame(labels, LABELS_SCHEMA), max_labels=350
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    labels = rng.random(len(features)) < sigmoid(features @ weights)
    assert fit_logistic(features, labels, ridge=1) == pytest.approx(weights, abs=0.1)


def test_co_training_adds_pseudo_labels_to_both_views(model):
    assert [view.name for view in model.views] == ["content", "metadata"]
    assert all(view.pseudo_labels > 0 for view in model.views)


def test_scores_and_filters_edge_case_rows(spark, model):
    cases = [
        (1, None, "books", False),
        (2, " \n", "books", False),
        (3, generate_text("new", 80), None, True),
        (3, generate_text("new", 80), None, True),
        (None, generate_text("other", 80), "forum", True),
        (4, shouting(5_000), "spam", False),
        (5, f"{generate_text('rude', 80)} grumbler grumbish", "forum", False),
        (6, "NO!! " * 500_000, "spam", False),
    ]
    ids, texts, sources, keep_mask = zip(*cases)
    df = with_clashing_columns(documents(spark, texts, sources, ids))
    scored = model.score(df).select("score", "keep").collect()
    assert [row.keep for row in scored] == list(keep_mask)
    assert scored[0].score == 0 and scored[2].score == scored[3].score
    assert model.filter(df).collect() == [
        row for row, keep in zip(df.collect(), keep_mask) if keep
    ]


def test_handles_empty_inputs(spark, model):
    assert model.score(documents(spark, [])).collect() == []
    df = documents(spark, ["some words", ""])
    untrained = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [row[1:] for row in untrained.score(df).collect()] == [
        (0.5, True),
        (0.0, False),
    ]


def test_keep_rates_on_held_out_labels(spark, larger_data_dir):
    df = read_corpus(spark, larger_data_dir, "documents")
    labels_df = read_corpus(spark, larger_data_dir, "labels")
    scored_df = train_quality_model(df, labels_df.filter("doc_id % 3 > 0")).score(df)
    eval_df = scored_df.select("row.doc_id", "keep").join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    kind_expr = "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END AS kind"
    keep_rates = dict(
        eval_df.selectExpr(kind_expr, "int(keep) AS keep")
        .groupBy("kind")
        .avg("keep")
        .collect()
    )
    assert (
        keep_rates["clean"] > 0.98
        and keep_rates["junk"] < 0.05
        and keep_rates["toxic"] < 0.1
    )
