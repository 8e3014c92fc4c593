import pytest

import corpus_pipeline
from marketlake.llm.staging import materialize_result
from tests.llm.samples import documents, generate_text, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PASSAGE = generate_text("passage", 60)
INJECTED_TEXTS = {
    900: None,
    901: "",
    902: generate_text(1, 150),
    903: f"{generate_text(2, 150)} more",
    904: f"{generate_text(904, 100)} |{PASSAGE}",
    905: f"{generate_text(905, 100)} {PASSAGE}",
    906: PASSAGE,
    None: generate_text("no id", 150),
}


@pytest.fixture
def folder(spark, tmp_path):
    """Return a data directory labelling every fifth of the first 200 documents as low quality."""
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 > 0), 0) for n in range(200)], LABELS_SCHEMA
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_applies_its_transformation(spark, folder):
    texts = [generate_text(n, 150) if n % 5 else f"BUY{n}!! " * 150 for n in range(300)]
    rows = [*enumerate(texts), *INJECTED_TEXTS.items(), (3, texts[3])]
    ids, texts = zip(*rows)
    sources = [("a", "b", None)[n % 3] for n in range(len(rows))]
    df = input_df = with_clashing_columns(documents(spark, texts, sources, ids))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize_result(stage(spark, df, folder))
        results.append(df.collect())
    filtered, deduped, span_deduped, mixed, _ = (
        {row.doc_id for row in result} for result in results
    )

    assert set(ids) - filtered == {*range(0, 300, 5), 900, 901}
    assert filtered - deduped == {902, 903} and len(results[1]) == len(deduped)
    assert deduped - span_deduped == {906}
    changed = set(results[2]) - set(results[1])
    prefix = f"{generate_text(905, 100)} "
    assert [(row.doc_id, row.text, row.n_chars) for row in changed] == [
        (905, prefix, len(prefix))
    ]
    assert mixed < span_deduped and len(results[3]) > len(mixed)
    assert sorted(str(row.doc_id) for row in results[4]) == sorted(
        str(row.doc_id) for row in results[3]
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
