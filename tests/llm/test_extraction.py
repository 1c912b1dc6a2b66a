"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from ridetally.llm import queries
from ridetally.llm.corpus import read_table
from ridetally.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    main_text,
)
from ridetally.llm.min_cut import label_by_min_cut
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_edge_case_documents,
    has_shuffle,
)

FIRST_PARAGRAPH = "The council met on Monday and argued for hours about the new bridge over the river."
SECOND_PARAGRAPH = (
    "In the end, a narrow majority voted to build it next spring, whatever it may cost."
)
READER_COMMENT = "I have lived here for thirty years and have never once needed a bridge of any kind."
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport"))
    + "</ul>"
)
ARTICLE_HTML = (
    f"<h1>Bridge vote</h1><p>{FIRST_PARAGRAPH}<p>Why<p>{SECOND_PARAGRAPH}</p>"
)
PAGES = {
    "semantic": f"<header>Daily Example</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>'
    f"<aside><p>{READER_COMMENT}</p></aside><footer>{READER_COMMENT}</footer>",
    "named": f'<body class="has-sidebar"><div class="cookie-notice"><p>{READER_COMMENT}</p></div>'
    f'<div class="post tag-social">{ARTICLE_HTML}</div><div id="rightSidebar"><p>{READER_COMMENT}</p></div>',
    "anonymous": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>{NAV_LINKS_HTML}"
    "<div>&copy; 2020 Example. All rights reserved.</div></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Contact</table>",
    "interrupted": f"<form><article><header><h1>Bridge vote</h1></header><p>{FIRST_PARAGRAPH}</p>"
    f'<div class="ad">{READER_COMMENT}</div><p>Why</p><script>write("<p>no</p>")</script>'
    f"<p hidden>{READER_COMMENT}</p><!-- <p>{READER_COMMENT}</p> --><p>{SECOND_PARAGRAPH}</p>{NAV_LINKS_HTML}"
    f"<form><label>{READER_COMMENT}</label></form></article></form>",
    "cut off": f"<head><title>{READER_COMMENT}</title><![if old]><article>{ARTICLE_HTML}<a href='/ne",
}


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_classifier(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout, fitted):
    assert fitted != tuple(PRIOR_WEIGHTS.values())
    for weights in (PRIOR_WEIGHTS.values(), fitted):
        assert (
            main_text(PAGES[layout], weights)
            == f"Bridge vote\n{FIRST_PARAGRAPH}\nWhy\n{SECOND_PARAGRAPH}"
        )


def test_keeps_short_block_only_next_to_content():
    assert main_text("<p>Why</p>", PRIOR_WEIGHTS.values()) == ""
    assert "Why" in main_text(ARTICLE_HTML, PRIOR_WEIGHTS.values())


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> a&amp;b\n\t&lt;i&gt; <b>bo</b>ld<br>caf&#233;&nbsp;&#x1F600;<p> <p>AT&T"
    assert main_text(page, PRIOR_WEIGHTS.values()) == "a&b <i> bold café 😀\nAT&T"


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"< > </ <![ <!-- <? & &# <p> </p> <li> <td> <svg> <a x= ' word".split(),
                "9" * 5000,
            ]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(main_text("".join(fragments), PRIOR_WEIGHTS.values()), str)


def test_long_deeply_nested_pages_are_not_truncated():
    page = "<div>" * 5000 + "<article>" + f"<p>{FIRST_PARAGRAPH}<p>Why" * 5000
    assert main_text(page, PRIOR_WEIGHTS.values()) == "\n".join(
        [FIRST_PARAGRAPH, "Why"] * 5000
    )


def test_min_cut_matches_brute_force():
    rng = random.Random(15)

    def score_labels(labels):
        cut_cost = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_cost, -sum(labels)

    for _ in range(200):
        gains = [rng.randint(-9, 9) for _ in range(8)]
        edges = [(*rng.sample(range(8), 2), rng.randint(0, 6)) for _ in range(11)]
        assert tuple(label_by_min_cut(gains, edges)) == max(
            product([False, True], repeat=8), key=score_labels
        )


def test_page_texts_query_extracts_sample_articles(spark, sample_dir):
    expected = []
    for page in read_table(spark, sample_dir, "pages").collect():
        parts = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].split(
            "<p>"
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)


def test_handles_edge_case_documents(spark):
    pages_df = make_edge_case_documents(spark).withColumns(
        {"page_id": col("doc_id"), "html": concat(lit("<article>"), "text")}
    )
    weights = fit_block_classifier(pages_df)
    assert weights == tuple(PRIOR_WEIGHTS.values())
    extracted_df = extract_main_text(pages_df, weights)
    rows = extracted_df.collect()
    assert len(rows) == pages_df.count() and not has_shuffle(extracted_df)
    assert_extra_columns_unchanged(rows)
    assert all(
        row.text == " ".join((row.html or "").removeprefix("<article>").split())
        for row in rows
    )
