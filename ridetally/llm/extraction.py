"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A classifier scores each block with its log-odds of being content, which become its source and sink
capacities. Adjacent and sibling blocks are connected by smoothness edges. The minimum cut
therefore keeps a one-word paragraph inside an article and drops an isolated sentence between menus.
"""

import math
import re
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
from pyspark.sql import DataFrame

from ridetally.llm.batches import map_text
from ridetally.llm.html_blocks import (
    ARTICLE,
    ASIDE,
    NAMED,
    PLAIN,
    WRAPPER,
    Block,
    parse_blocks,
)
from ridetally.llm.min_cut import label_by_min_cut
from ridetally.llm.training import collect_at_most, hash_uniform, sample, sigmoid

# Default classifier weights before any fitting, as log-odds per feature.
PRIOR_WEIGHTS = {
    "constant": -2.8,
    "log_words": 0.9,
    "link_share": -5.0,
    "ends_sentence": 0.9,
    "is_running_text": 0.7,
    "is_heading": 1.4,
    "has_notice_words": -2.5,
}
# Log-odds adjustment per markup region, and the penalty for blocks outside a marked-up article.
REGION_ODDS = {PLAIN: 0.0, NAMED: 1.5, ARTICLE: 4.0, WRAPPER: -9.0, ASIDE: -12.0}
OUTSIDE_ARTICLE_ODDS = -5.0
# Penalty for differing labels on adjacent blocks (divided by their DOM distance) and on siblings.
ADJACENCY_COST = 2.0
SIBLING_COST = 0.6

EXAMPLES_PER_PAGE = 16
_PRIOR_STRENGTH = 0.5
_CAPACITY_UNIT = 100
_BODY_TEXT_TAGS = ("p", "blockquote", "pre")
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_SENTENCE_ENDS = tuple('.!?…。！？"”')
_NOTICE_CHARS = 300
_NOTICE_WORDS = re.compile(
    "©|all rights reserved|advertisement|cookies|log in|newsletter|privacy policy|sign in|sign up"
    "|sponsored|subscribe|terms of"
)


def fit_block_classifier(pages: DataFrame, max_pages: int = 2000) -> tuple[float, ...]:
    """Fit the block feature weights on a sample of at most ``max_pages`` pages from a crawl.

    No manual labels are needed: pages that mark up their article and boilerplate provide weak
    labels for a logistic regression, which generalises to pages that do not. Each page contributes
    at most :data:`EXAMPLES_PER_PAGE` blocks. The weights are regularised towards
    :data:`PRIOR_WEIGHTS` to avoid overfitting to a single-template crawl, and equal the prior if
    there are no training examples.
    """

    def build_examples(htmls: list[str]) -> tuple[list[list[float]]]:
        return ([_weakly_labelled_examples(parse_blocks(html)) for html in htmls],)

    examples_col = map_text(build_examples, "examples array<double>", "html")[
        "examples"
    ]
    sampled_pages = sample(pages.select("page_id", "html"), "page_id", max_pages)
    table = collect_at_most(
        sampled_pages, hash_uniform("page_id", "html"), max_pages, examples=examples_col
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    rows = (
        table["examples"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 + len(prior))
    )
    is_content = rows[:, 0]
    features = rows[:, 1:]
    n_examples = max(len(rows), 1)
    # This is an upper bound on the Hessian of the logistic loss, so every step reduces the loss.
    hessian_bound = features.T @ features / (4 * n_examples) + _PRIOR_STRENGTH * np.eye(
        len(prior)
    )
    while True:
        gradient = features.T @ (sigmoid(features @ weights) - is_content) / n_examples
        step = np.linalg.solve(
            hessian_bound, gradient + _PRIOR_STRENGTH * (weights - prior)
        )
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return tuple(weights.tolist())


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Add ``text``: the content blocks of each page's full ``html``, one per line, in page order.

    ``weights`` come from :func:`fit_block_classifier` and default to :data:`PRIOR_WEIGHTS`. The
    text is empty if the HTML is null or has no content. Ties are resolved by dropping the block.
    Rows are processed independently without a shuffle, so null ids, duplicate rows and empty
    DataFrames pass through. An existing ``text`` column is overwritten.
    """
    weights = tuple(PRIOR_WEIGHTS.values() if weights is None else weights)

    def extract_batch(htmls: list[str]) -> tuple[list[str]]:
        return ([main_text(html, weights) for html in htmls],)

    return pages.withColumn(
        "text", map_text(extract_batch, "text string", "html")["text"]
    )


def main_text(html: str, weights: Sequence[float]) -> str:
    blocks = parse_blocks(html)
    has_article = any(
        block.region == ARTICLE and block.link_share < 0.5 for block in blocks
    )
    scores = []
    for block in blocks:
        log_odds = sum(map(mul, weights, _features(block))) + REGION_ODDS[block.region]
        if has_article and block.region != ARTICLE and block.tag != "h1":
            log_odds += OUTSIDE_ARTICLE_ODDS
        scores.append(round(_CAPACITY_UNIT * log_odds))
    is_content = label_by_min_cut(scores, _smoothness_edges(blocks))
    return "\n".join([block.text for block, keep in zip(blocks, is_content) if keep])


def _features(block: Block) -> tuple[float, ...]:
    """Return the block's features in :data:`PRIOR_WEIGHTS` order.

    For text without spaces, the word count is estimated from the character length.
    """
    text = block.text
    return (
        1.0,
        math.log1p(max(text.count(" ") + 1, len(text) / 8)),
        block.link_share,
        text.endswith(_SENTENCE_ENDS),
        block.tag in _BODY_TEXT_TAGS,
        block.tag in _HEADINGS,
        len(text) <= _NOTICE_CHARS and _NOTICE_WORDS.search(text.lower()) is not None,
    )


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges between adjacent or sibling blocks of the same region type.

    Siblings are connected even if another block, such as an advert, lies between them.
    """
    last_sibling: dict[tuple[int, int], int] = {}
    for i, block in enumerate(blocks):
        if i and blocks[i - 1].region == block.region:
            yield i - 1, i, round(_CAPACITY_UNIT * ADJACENCY_COST / max(block.steps, 2))
        sibling_key = block.parent, block.region
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], i, round(_CAPACITY_UNIT * SIBLING_COST)
        last_sibling[sibling_key] = i


def _weakly_labelled_examples(blocks: Sequence[Block]) -> list[float]:
    """Return flattened labels and features for a balanced sample of article and boilerplate blocks."""
    boilerplate = [block for block in blocks if block.region in (WRAPPER, ASIDE)]
    content = [block for block in blocks if block.region == ARTICLE]
    n_per_class = min(len(boilerplate), len(content), EXAMPLES_PER_PAGE // 2)
    return [
        float(value)
        for label, class_blocks in enumerate((boilerplate, content))
        for i in range(n_per_class)
        for value in (
            label,
            *_features(class_blocks[i * len(class_blocks) // n_per_class]),
        )
    ]
