import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketlake.llm import packing
from marketlake.llm.corpus import read_corpus
from marketlake.llm.packing import (
    TournamentTree,
    Vocabulary,
    assemble_sequences,
    pack,
    sequence_packing,
    load_word_vocabulary,
)
from tests.llm.samples import documents, sort_rows, generate_text, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "It's 'LL we'VE  12,5%\u00a0x\u2003y \u0301e e\u0301 ΟΔΟΣ Σ İ \x1c \x85 \0 東京 🙂",
    "before<|endoftext|>after <|ENDOFTEXT|> \u00a0",
    "Àíß, ÿÞØ!!### a×b. a.b x's. Ǆ. <a. µª.",
    "x" * 3_000,
    generate_text("long", 3_000),
]


def first_fit(lengths, capacity):
    loads, placements = [], []
    for length in lengths:
        bin_id = next(
            (n for n, load in enumerate(loads) if load + length <= capacity), len(loads)
        )
        loads += [0] * (bin_id == len(loads))
        placements.append((bin_id, loads[bin_id]))
        loads[bin_id] += length
    return placements


def expected_pieces(vocabulary, rows, capacity):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [
            vocabulary.end_id
        ]
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), np.array(
                ids[start:][:capacity], "<u4"
            ).tobytes()


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_tournament_tree_matches_first_fit():
    lengths = random.Random(0).choices(range(1, 101), k=600)
    tree = TournamentTree(100)
    assert [tree.place(length) for length in lengths] == first_fit(lengths, 100)


@pytest.mark.parametrize("by_word", [True, False])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, by_word):
    byte_bpe = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50_256
    )
    vocabulary = load_word_vocabulary() if by_word else byte_bpe
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None]
    df = with_clashing_columns(documents(spark, texts, ids=doc_ids))
    pieces = pack(df, vocabulary, capacity=64, group_documents=4).collect()
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, bytes(piece.ids))
        for piece in pieces
    ]
    assert sort_rows(actual) == sort_rows(
        expected_pieces(vocabulary, zip(doc_ids, texts), 64)
    )
    assert max(sequence_lengths(pieces)) == 64


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 40)
    encoder = packing._Encoder(
        Path(load_word_vocabulary().path).read_text(encoding="utf-8")
    )
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x180)), *"theTHE.,  " * 60]
    for _ in range(20):
        texts = pa.array(["".join(rng.choices(alphabet, k=300)) for _ in range(20)])
        assert encoder.by_word(texts) == encoder.by_text(texts)


def test_group_is_packed_first_fit_decreasing_and_padded(spark):
    df = documents(spark, ["a " * (length - 1) for length in [2, 7, 4, 7, 6, 4]])
    pieces_df = pack(df, load_word_vocabulary(), capacity=10)
    placements = [
        tuple(row[1:])
        for row in sorted(pieces_df["doc_id", "sequence_id", "offset"].collect())
    ]
    assert placements == [(0, 7), (0, 0), (2, 6), (1, 0), (2, 0), (3, 0)]

    sequences = sorted(
        assemble_sequences(pieces_df, capacity=10, padding_id=9).collect()
    )
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    a_id = token_ids[0][0]
    assert [row.length for row in sequences] == [9, 7, 10, 4]
    assert token_ids[0] == [a_id, a_id, a_id, a_id, a_id, a_id, 2, a_id, 2, 9]
    assert token_ids[3] == [a_id, a_id, a_id, 2]


def test_empty_input_returns_no_rows(spark):
    assert pack(documents(spark, []), load_word_vocabulary()).collect() == []


def test_sample_corpus_is_packed_losslessly_with_little_padding(spark, data_dir):
    rows = read_corpus(spark, data_dir, "documents").select("doc_id", "text").collect()
    pieces = sequence_packing(spark, data_dir).collect()
    expected = expected_pieces(load_word_vocabulary(), rows, 4096)
    assert sorted(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == sorted(
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 4096
    assert sum(lengths) > 0.99 * 4096 * len(lengths)
