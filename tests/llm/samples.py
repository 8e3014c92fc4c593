"""Helpers for building small test corpora. All texts are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, which input columns could collide with.
CLASHING_COLUMNS = (
    "row variant spans kept start size copies count score keep rank host path rule verdict "
    "length offset ids group target label component_id n_tokens vector id"
).split()


def generate_text(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark, texts, sources=None, ids=None):
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *[f"'other' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"]]
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
