import html
import random
import re
from itertools import product

import pytest

from marketlake.llm.corpus import read_corpus
from marketlake.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    main_text,
    page_texts,
)
from marketlake.llm.min_cut import min_cut_labels
from tests.llm.samples import generate_text, with_clashing_columns

# All pages defined here are synthetic.
ONE, TWO, OTHER = (f"{generate_text(seed, 45)}." for seed in range(3))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
BODY = f"<h1>Title</h1><p>{ONE}<p>Yes<p>{TWO}</p>"
ARTICLE = f"Title {ONE} Yes {TWO}"

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{BODY}
        </article><section id="comments"><article><p>{OTHER}</article></section></main>
        <aside><p>{OTHER}</aside><form><label>Your mail.</label><input></form><footer>{OTHER}""",
    "class names": f"""<body class="has-sidebar"><div class=cookieNotice><p>{OTHER}</div>
        <div class="layout with-sidebar"><div class="post">{BODY}</div>
        <div class="side-bar"><p>{OTHER}</div></div>""",
    "no marks": f"""<div><ul>{LINKS}</ul></div><div>We use cookies.</div><div>{BODY}</div>
        <div><div><p>Nice one, thanks.</div></div><div>&copy; Me. All rights reserved.</div>""",
    "meaningless names": f"""<div class=c1><ul>{LINKS}</ul></div><div class=c2><div class=c3>{BODY}
        </div><div class=c4><h3>Opinions</h3><p>{OTHER}<p>{OTHER}</div></div><div>{OTHER}</div>""",
    "story in parts": f"""<div><h1>Title</h1></div><div><div class=t><p>{ONE}<ul><li>Yes</ul></div>
        <div class=u>Now on sale.</div><div class=t><p>{TWO}</div></div><div><p>{OTHER}</div>""",
    "line breaks": f"<div>Welcome.</div><div><h1>Title</h1>{ONE}<br>Yes<br>{TWO}</div><div>Bye.",
    "table in a form": f"<form><table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint</table>",
    "article in main": f"<main><article>{BODY}</article><section><p>{OTHER}</section></main>",
    "furniture inside": f"""<article><header><h1>Title</h1><p>By Somebody</header><p>{ONE}
        <div class="ad">{OTHER}</div><p>Yes<span class="sponsored">Buy</span><p hidden>{OTHER}
        <p style="display: none">x<p>{TWO}<button>Like</button><div><ul>{LINKS}</ul></div>
        </article><div>{OTHER}</div>""",
    "text that is none": f"""<!DOCTYPE html><title>a<b</title><style>p{{}}</style><ARTICLE a="x>y">
        <script>"</p></article>"</SCRIPT ><!-- <p>no --><![if x]><svg><path/><text>x</svg>{BODY}""",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def weights(request, spark, data_dir):
    if request.param == "prior":
        return list(PRIOR_WEIGHTS.values())
    return fit_block_classifier(read_corpus(spark, data_dir, "pages"))


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_minimizes_cost_then_true_label_count(seed):
    rng = random.Random(seed)
    scores = [rng.randint(-6, 6) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 4)) for _ in range(12)]

    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            cost for a, b, cost in edges if labels[a] != labels[b]
        ), sum(labels)

    optimal_labels = min(product([False, True], repeat=9), key=compute_cost)
    assert tuple(min_cut_labels(scores, edges)) == optimal_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(layout, weights):
    assert main_text(LAYOUTS[layout], weights) == ARTICLE


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{ONE}</footer>", ""),
        (ONE, ONE),
        (ONE, ONE),
        (
            "<main>a&amp;lt;<b>b</b>c<br>d\n\t&#x1F642;&nbsp;1 < 2</i></div>",
            "a&lt;bc d 🙂 1 < 2",
        ),
        (f"<main>&#{'9' * 5_000}; <p x='", "\N{REPLACEMENT CHARACTER}"),
        ("<article>" + "<div><b>Deep." * 20_000, " ".join(["Deep."] * 20_000)),
    ]
    rows = [
        (None if n < 1 else min(n, 3), None, page) for n, (page, _) in enumerate(cases)
    ]
    schema = "page_id long, text string, html string"
    df = with_clashing_columns(spark.createDataFrame(rows, schema))
    assert [row.text for row in extract_main_text(df).collect()] == [
        text for _, text in cases
    ]
    assert extract_main_text(df.limit(0)).collect() == []


def test_sample_page_texts_match_article_elements(spark, data_dir):
    expected = []
    for page_id, url, page in read_corpus(spark, data_dir, "pages").collect():
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(map(tuple, page_texts(spark, data_dir).collect())) == sorted(expected)
