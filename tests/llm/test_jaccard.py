import random
from itertools import combinations

import pytest

from marketlake.llm import jaccard, shingles
from marketlake.llm.corpus import read_corpus
from marketlake.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    near_duplicate_components,
)
from tests.llm.samples import documents, sort_rows, generate_text, with_clashing_columns


def shingle_set(text, size=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(b" ".join(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold_pct=80):
    return [
        (a, b, overlap, union_size)
        for a, b in combinations(sorted(shingle_sets), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_pct * (union_size := len(shingle_sets[a] | shingle_sets[b]))
    ]


def brute_force_components(shingle_sets, threshold_pct=80):
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _, _ in brute_force_similar_pairs(shingle_sets, threshold_pct):
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )


def generate_near_duplicates(seed, count):
    """Generate texts by mutating earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(n, 15 + 25 * n, vocabulary=300).split() for n in range(5)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = [
                f"w{rng.randrange(300)}"
            ] * rng.randrange(2)
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("words, percent", [(5, 80), (1, 95)])
def test_components_and_links_match_brute_force(spark, words, percent, monkeypatch):
    monkeypatch.setattr(shingles, "_SHINGLES_IN_A_BUCKET", 2_000)
    monkeypatch.setattr(jaccard, "_ENTRIES_IN_A_BLOCK", 3)
    texts = generate_near_duplicates(words, 400)
    shingle_sets = {
        doc_id: shingle_set(text, words) for doc_id, text in enumerate(texts)
    }
    df = documents(spark, texts)
    actual = jaccard_components(df, words, percent).collect()
    assert sorted(map(tuple, actual)) == brute_force_components(shingle_sets, percent)

    members_df, links_df = jaccard_links(df, words, percent)
    min_ids = {ngrams: doc_id for doc_id, ngrams in reversed(shingle_sets.items())}
    expected = [
        (doc_id, len(ngrams), min_ids[ngrams])
        for doc_id, ngrams in shingle_sets.items()
    ]
    assert sorted(map(tuple, members_df.collect())) == expected
    distinct = {doc_id: ngrams for ngrams, doc_id in min_ids.items()}
    assert sorted(map(tuple, links_df.collect())) == brute_force_similar_pairs(
        distinct, percent
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text("long", 400_000)
    rows = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "Two  WORDS", 1, 4),
        (5, "\ttwo\x0bwords ", 1, 4),
        (6, "two\xa0words", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (-9, "a b c d e f g h", 4, -9),
        (10, "a b c d e f g h i", 5, -9),
        (10, "a b c d e f g h i", 5, -9),
        (10, "another text", 5, -9),
        (11, "a b c d e f g", 3, 11),
        (12, long_text, 399_996, 12),
        (13, f"new {long_text}", 399_997, 12),
        (None, "two words", None, None),
    ]
    ids, texts, _, _ = zip(*rows)
    df = with_clashing_columns(documents(spark, texts, ids=ids))
    expected = sorted({(row[0], *row[2:]) for row in rows[:-1]})
    assert sorted(map(tuple, jaccard_components(df).collect())) == expected

    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        {row[3:] for row in rows}
    )


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    words = generate_text("family", 300).split()
    candidate_counts = []
    texts = [
        " ".join([*words[: n % 300], f"edit{n}", *words[n % 300 + 1 :]])
        for n in range(1_500)
    ]
    original_verified = jaccard._GroupedPrefixJoin.verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(jaccard._GroupedPrefixJoin, "verified", count_and_verify)
    actual = jaccard_components(documents(spark, texts)).collect()
    assert {row.component_id for row in actual} == {0}
    assert sum(candidate_counts) < 20 * len(texts)


def test_skewed_prefix_shingle_is_joined_in_small_tiles(spark):
    entries_df = spark.range(30_000).selectExpr(
        "7L AS shingle",
        "xxhash64(id) AS group",
        "id % 3 DIV 2 AS class",
        "9 AS size",
        "9 AS rest",
    )
    tiles = (
        jaccard._tile_prefix_entries(entries_df, lambda df: df)
        .groupBy("own", "other")
        .count()
        .collect()
    )
    assert max(tile["count"] for tile in tiles) < 1_200
    blocks = {tile.own for tile in tiles}
    expected_pairs = {
        (left, right) for left in blocks for right in blocks if max(left, right) >= 0
    }
    assert {tile[:2] for tile in tiles} == expected_pairs


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = brute_force_components(
        {doc_id: shingle_set(text) for doc_id, text in rows}
    )
    assert (
        sorted(map(tuple, near_duplicate_components(spark, data_dir).collect()))
        == expected
    )
