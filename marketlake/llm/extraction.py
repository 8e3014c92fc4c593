"""Main text extraction from web pages using minimum-cut labelling.

A classifier assigns each text block its log odds of being content, which become the source and sink
capacities. Adjacent and sibling blocks are connected by smoothness edges whose weights decay with
DOM distance. The minimum cut therefore keeps a short line inside an article and drops a well-formed
sentence surrounded by menus. Pages are processed independently, so their text is never shuffled.

The classifier is weakly supervised and needs no manual labels. Semantic markup serves both as
direct evidence and as training labels, so the model also works on pages without such markup.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.arrays import as_matrix
from marketlake.llm.corpus import read_corpus, text_or_empty
from marketlake.llm.html_blocks import Block, Element, Landmark, split_blocks
from marketlake.llm.logistic import fit_logistic
from marketlake.llm.min_cut import min_cut_labels

SAMPLE_PAGES = 1_000
SAMPLE_BLOCKS = 20_000

# Block features and their prior weights, which training starts from and regularizes towards.
PRIOR_WEIGHTS = {
    "constant": -4.5,
    "log of its words": 0.5,
    "share in links": -4.0,
    "ends a sentence": 0.5,
    "is a paragraph": 0.8,
    "is a headline": 2.5,
    "text in its container, against the most on the page": 3.5,
    "is in the story under the headline": 1.0,
    "is beside that story": -1.5,
    "has a copyright sign": -2.0,
}

# Log odds contributed by the markup.
_IN_ARTICLE = 5.0
_MAYBE_IN_ARTICLE = 2.0
_BESIDE_ARTICLE = -5.0
_IN_FURNITURE = -12.0
_ARTICLE_LINK_WEIGHT = -3.0
_MAX_FEATURE_LOGIT = 4.0

# The lead paragraph's minimum size and maximum distance from the headline; the story text's weight.
_LEAD_SIZE = 80
_BLOCKS_TO_LEAD = 3
_STORY_WEIGHT = 4
_STORY = Element("#story")
_ELEMENT_SIGNATURE = attrgetter("parent", "tag", "classes")

_RIDGE_PER_BLOCK = 0.05
_ADJACENCY, _KINSHIP = 2.0, 0.5
_CAPACITY_UNITS = 1_000
_PARAGRAPH_TAGS = ("blockquote", "h2", "h3", "h4", "li", "p", "pre")
_HEADER_TAGS = ("div", "h1", "header")
_WRAPPER_TAGS = ("article", "div", "form", "section")


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_blocks: int = SAMPLE_BLOCKS,
) -> list[float]:
    """Fit the feature weights on blocks that the markup labels as article or boilerplate.

    The fit uses at most `sample_blocks` random blocks from at most `sample_pages` random pages.
    """

    @F.udf("array<struct<look: array<double>, is_content: boolean>>", useArrow=True)
    def extract_examples(page: str) -> list[tuple[list[float], bool]]:
        blocks = split_blocks(page)
        logits = _markup_logits(blocks)
        confident_logits = (_IN_ARTICLE, _IN_FURNITURE)
        return [
            (x, logit > 0)
            for x, logit in zip(_block_features(blocks, logits), logits)
            if logit in confident_logits
        ]

    sampled_ids = (
        pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(sample_pages)
    )
    sample = (
        pages.select("page_id", text_or_empty("html"))
        .join(F.broadcast(sampled_ids), "page_id", "left_semi")
        .select("page_id", F.posexplode(extract_examples("html")))
        .select(F.xxhash64("page_id", "pos").alias("lot"), "col.*")
        .orderBy("lot")
        .limit(sample_blocks)
        .toArrow()
    )
    features = as_matrix(sample["look"], len(PRIOR_WEIGHTS))
    labels = sample["is_content"].to_numpy().astype(float)
    ridge = 1 + _RIDGE_PER_BLOCK * len(labels)
    return fit_logistic(
        features, labels, ridge, np.array([*PRIOR_WEIGHTS.values()])
    ).tolist()


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Extract the article from each row's `html`, fitting `weights` on `pages` if none are given.

    Returns the input columns in the `row` struct, plus `text`: the content blocks in page order,
    with character references decoded and whitespace collapsed to single spaces.

    The text is empty if the HTML is null, empty or all boilerplate. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. A block is dropped if both labels cost the
    same. Rows are processed independently, including duplicates. Empty input returns no rows.
    """
    weights = fit_block_classifier(pages) if weights is None else weights
    extract = F.udf(lambda page: main_text(page, weights), "string", useArrow=True)
    return pages.select(
        F.struct("*").alias("row"), extract(text_or_empty("html")).alias("text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page in the corpus."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "row.page_id", "row.url", "text", "bigint(length(text)) AS n_chars"
    )


def main_text(page: str, weights: Sequence[float]) -> str:
    """Concatenate the page's blocks that fall on the content side of the minimum cut."""
    blocks = split_blocks(page.removeprefix("\N{BYTE ORDER MARK}"))
    markup_logits = _markup_logits(blocks)
    terminal_capacities = []
    for block, markup_logit, features in zip(
        blocks, markup_logits, _block_features(blocks, markup_logits)
    ):
        logit = markup_logit + max(
            -_MAX_FEATURE_LOGIT,
            min(_MAX_FEATURE_LOGIT, math.sumprod(weights, features)),
        )
        logit += _ARTICLE_LINK_WEIGHT * block.link_share * (markup_logit > 0)
        terminal_capacities.append(round(_CAPACITY_UNITS * logit))
    labels = min_cut_labels(terminal_capacities, _smoothness_edges(blocks))
    return " ".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _markup_logits(blocks: list[Block]) -> list[float]:
    """Return each block's log odds of being content, based on its enclosing markup.

    The strongest landmark counts as the article if it has a headline or enough of the text.
    """
    boilerplate_flags = _flag_boilerplate(blocks)
    candidates = [
        block for block, flagged in zip(blocks, boilerplate_flags) if not flagged
    ]
    strongest = max(
        (block.element.landmark for block in candidates), default=Landmark.NONE
    )
    landmark_blocks = [
        block for block in candidates if block.element.landmark == strongest
    ]
    is_large = 3 * sum(block.own_size for block in landmark_blocks) >= sum(
        block.own_size for block in candidates
    )
    has_article = strongest > Landmark.NAMED and (
        is_large or any(b.is_headline for b in landmark_blocks)
    )

    def to_logit(landmark: Landmark) -> float:
        if has_article:
            return _IN_ARTICLE if landmark == strongest else _BESIDE_ARTICLE
        return _MAYBE_IN_ARTICLE if landmark else 0.0

    landmarks = (block.element.landmark for block in blocks)
    return [
        _IN_FURNITURE if flagged else to_logit(landmark)
        for landmark, flagged in zip(landmarks, boilerplate_flags)
    ]


def _flag_boilerplate(blocks: list[Block]) -> list[bool]:
    """Flag the blocks that are inside an element marked as boilerplate.

    The marker is ignored on a wrapper that contains a headline and most of the page's text. A
    headline is not flagged just for being inside an article's header.
    """
    cum_sizes = [0, *accumulate(block.own_size for block in blocks)]
    cum_headlines = [0, *accumulate(block.is_headline for block in blocks)]

    def is_wrapper(element: Element) -> bool:
        has_most_text = (
            2 * (cum_sizes[element.last] - cum_sizes[element.first]) > cum_sizes[-1]
        )
        has_headline = cum_headlines[element.last] > cum_headlines[element.first]
        return element.tag in _WRAPPER_TAGS and has_most_text and has_headline

    @cache
    def is_boilerplate(ancestor: Element | None) -> bool:
        while ancestor and is_wrapper(ancestor):
            ancestor = ancestor.parent.furniture
        return ancestor is not None

    def find_boilerplate_ancestor(block: Block) -> Element | None:
        ancestor = block.element.furniture
        is_header = (
            ancestor and ancestor.tag in _HEADER_TAGS and ancestor.parent.landmark
        )
        return (
            ancestor.parent.furniture if is_header and block.is_headline else ancestor
        )

    return [is_boilerplate(find_boilerplate_ancestor(block)) for block in blocks]


def _block_features(
    blocks: list[Block], markup_logits: list[float]
) -> Iterator[list[float]]:
    """Yield each block's feature vector, in `PRIOR_WEIGHTS` order."""
    containers = _assign_containers(blocks, markup_logits)
    text_sizes = Counter()
    for block, container, logit in zip(blocks, containers, markup_logits):
        text_sizes[container] += block.own_size * (logit != _IN_FURNITURE)
    text_sizes[_STORY] *= _STORY_WEIGHT
    max_size = max(1.0, *text_sizes.values())
    for block, container in zip(blocks, containers):
        yield [
            1.0,
            math.log(2 + block.text.count(" ")),
            block.link_share,
            float(block.text[-1] in ".!?…。"),
            float(block.element.tag in _PARAGRAPH_TAGS),
            float(block.is_headline),
            text_sizes[container] / max_size,
            float(container is _STORY),
            float(container is not _STORY and text_sizes[_STORY] > 0),
            float("©" in block.text),
        ]


def _assign_containers(
    blocks: list[Block], markup_logits: list[float]
) -> list[Element]:
    """Return each block's container, or `_STORY` for the headline and its body text.

    The story extends to siblings of the lead paragraph's container with the same tag and classes.
    """
    containers = [block.element.container for block in blocks]
    candidate_indices = [
        i for i, logit in enumerate(markup_logits) if logit != _IN_FURNITURE
    ]
    headline_lead_pairs = (
        (i, lead_idx)
        for position, i in enumerate(candidate_indices)
        if blocks[i].is_headline
        for lead_idx in candidate_indices[position + 1 : position + 1 + _BLOCKS_TO_LEAD]
        if blocks[lead_idx].own_size >= _LEAD_SIZE
        or containers[lead_idx] is containers[i]
    )
    headline_idx, lead_idx = next(headline_lead_pairs, (None, None))
    if headline_idx is None:
        return containers
    lead_container = containers[lead_idx]
    headline_container = containers[headline_idx]
    match_siblings = (
        lead_container.classes
        or lead_container.tag == "section"
        or lead_container.parent is headline_container
    )
    for i, container in enumerate(containers):
        if (
            i == headline_idx
            or container is lead_container
            or match_siblings
            and _ELEMENT_SIGNATURE(container) == _ELEMENT_SIGNATURE(lead_container)
        ):
            containers[i] = _STORY
    return containers


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges connecting each block to the previous block and previous sibling."""
    last_child = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, round(
                _CAPACITY_UNITS * _ADJACENCY / max(1, block.steps - 1) ** 2
            )
        if block.element.parent in last_child:
            yield last_child[block.element.parent], i, round(_CAPACITY_UNITS * _KINSHIP)
        last_child[block.element.parent] = i
