import hashlib
import random

import numpy as np
import pytest

from marketlake.llm import suffix_array as sorting
from marketlake.llm.corpus import read_corpus
from marketlake.llm.repeats import remove_repeats, suffix_dedup
from tests.llm.samples import documents, sort_rows, generate_text, with_clashing_columns


def brute_force_remove_repeats(texts, min_length=100):
    """Return the removed spans and remaining bytes of each text. Texts must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window not in seen:
                seen.add(window)
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + min_length)
            else:
                spans.append((start, start + min_length))
        deduped = bytearray(data)
        for start, end in reversed(spans):
            del deduped[start:end]
        results.append((spans, bytes(deduped)))
    return results


def found(df):
    rows = sorted(df.select("doc_id", "spans", "kept").collect())
    return [(list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


@pytest.mark.parametrize("alphabet", [b"\0", b"\0\xff", b"abc", bytes(range(256))])
@pytest.mark.parametrize("depth", [3, 40, 5_000])
def test_suffix_array_is_sorted_to_requested_depth(alphabet, depth, monkeypatch):
    monkeypatch.setattr(sorting, "_SUFFIXES_AT_ONCE", 64)
    rng = random.Random(depth)
    blocks = [bytes(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(6)]
    text = b"".join(rng.choices(blocks, k=30))
    offsets = sorting.suffix_array(np.frombuffer(text, np.uint8), depth).tolist()
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in offsets]
    assert sorted(offsets) == list(range(len(text)))
    assert prefixes == sorted(prefixes)


def test_edge_case_texts_match_brute_force(spark):
    passage = generate_text("passage", 60)
    texts = [
        None,
        "",
        "short",
        f"A{passage}B",
        f"C{passage[:99]}D",
        f"E{passage[:100]}F",
        f"{passage[:100]}{passage[150:250]}!{passage[200:300]}",
        passage[:60],
        passage[60:130],
        "a" * 101,
        "ab" * 3_000,
        "\0" * 250,
        generate_text("long", 450_000) + passage + generate_text("long", 40),
        f"A{passage}B",
    ]
    df = with_clashing_columns(documents(spark, texts))
    assert found(remove_repeats(df)) == brute_force_remove_repeats(texts)


@pytest.mark.parametrize(
    "length, group_bytes", [(100, 400), (30, 200), (7, 1_000), (1, 50)]
)
def test_splitting_oversized_groups_does_not_change_result(spark, length, group_bytes):
    rng = random.Random(length)
    lines = [
        generate_text(seed, rng.randrange(2, 30), vocabulary=4) for seed in range(8)
    ]
    texts = ["".join(rng.choices([*lines, "x", "é", "yz"], k=8)) for _ in range(150)]
    deduped_df = remove_repeats(documents(spark, texts), length, group_bytes)
    assert found(deduped_df) == brute_force_remove_repeats(texts, length)


def test_handles_split_utf8_characters_duplicate_rows_and_null_ids(spark):
    passage = generate_text("passage", 40)
    first = f"one é{passage}é"
    second = f"two ©{passage}è end"
    texts = [first, first, second, f"3{passage}", first]
    ids = [-5, -5, 2, 2, None]
    deduped_df = remove_repeats(documents(spark, texts, ids=ids)).select(
        "doc_id", "text"
    )
    expected = [(-5, first), (-5, first), (2, "two  end"), (2, "3"), (None, first)]
    assert sort_rows(deduped_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = sorted(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            row.doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for row, (spans, deduped) in zip(
            rows, brute_force_remove_repeats([row.text for row in rows])
        )
        for size in [len((row.text or "").encode())]
    ]
    assert sorted(map(tuple, suffix_dedup(spark, data_dir).collect())) == expected
