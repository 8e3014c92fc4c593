import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus
from marketlake.llm.mixing import apply_mixture, plan_mixture, source_mixture
from tests.llm.samples import documents, sort_rows, with_clashing_columns


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[name] for name in names if name not in capped)
        targets = {
            name: budget * weights[name] / total_weight
            for name in names
            if name not in capped
        }
        over_cap = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def assert_meets_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in brute_force_targets(sizes).items():
        rows, rate = by_source[name], target / max(sizes[name], 1)
        assert {row.source_size for row in rows} == {sizes[name]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        assert {row.copies for row in rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert all(row.taken == row.copies * row.size for row in rows)


def test_deep_tree_meets_capped_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 900 + ["B", "a", "é", "\uffee", "🙂", "", None] * 40 + ["tiny"]
    df = documents(
        spark, ["w " * (1 + n * 7 % 23) for n in range(len(sources))], sources
    )
    plan = plan_mixture(df, fan_in=6).collect()
    assert len(plan) == len(sources)
    assert_meets_targets(plan)
    assert sort_rows(plan_mixture(df.repartition(5), fan_in=6).collect()) == sort_rows(
        plan
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    lengths, num_sources = [1, 2, 5, 20, 60], 1_500
    texts = ["w " * length for length in lengths] * num_sources
    df = documents(spark, texts, [f"s{n // len(lengths)}" for n in range(len(texts))])
    plan_df = plan_mixture(df, weights=F.lit(1), share=1.3, fan_in=2)
    for _, avg_copies in plan_df.groupBy("size").avg("copies").collect():
        assert avg_copies == pytest.approx(1.3, abs=0.04)


def test_edge_case_rows_are_planned_and_replicated_unchanged(spark):
    texts = [None, " \t\r", "a\u00a0b\x0bc", "x y", "x y", "no id", "w " * 200_000, ""]
    sources = ["a", "a", None, "b", "b", "b", "c", "empty"]
    df = with_clashing_columns(
        documents(spark, texts, sources, [0, 1, 2, 3, 3, None, 6, 7])
    )
    plan_df = plan_mixture(df)
    plan = plan_df.collect()
    short_docs = sort_rows(
        (row.doc_id, row.size, row.taken) for row in plan if row.doc_id != 6
    )
    assert short_docs == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 2, 6),
        (3, 2, 6),
        (3, 2, 6),
        (7, 0, 0),
        (None, 2, 6),
    ]
    mixed_df = apply_mixture(df, plan_df)
    assert mixed_df.columns == df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["only one"]])
def test_handles_empty_and_minimal_inputs(spark, texts):
    plan = plan_mixture(documents(spark, texts)).collect()
    assert [row.taken for row in plan] == [len((text or "").split()) for text in texts]


def test_sample_corpus_meets_targets(spark, data_dir):
    rows = read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    plan = source_mixture(spark, data_dir).collect()
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text in rows}
    assert {row.doc_id: row.size for row in plan} == sizes
    assert_meets_targets(plan)
