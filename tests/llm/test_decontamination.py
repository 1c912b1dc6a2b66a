import math
import random

import numpy as np
import pytest

from ridetally.llm import queries
from ridetally.llm.bm25 import BlockMaxIndex, bm25_postings
from ridetally.llm.corpus import read_table
from ridetally.llm.decontamination import (
    LeakIndex,
    LeakRule,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    create_df,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_text,
    has_shuffle,
    words,
)


def test_bm25_weights_match_formula():
    term, item, weight = bm25_postings(np.array([0, 0, 0, 1]), np.array([0, 0, 1, 1]))
    assert list(zip(term, item)) == [(0, 0), (1, 0), (1, 1)]
    assert weight[0] == pytest.approx(
        math.log(2) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 1.5))
    )
    assert weight[2] == pytest.approx(
        math.log(1.2) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 0.5))
    )


@pytest.mark.parametrize("items", [1, 7, 203])
def test_block_max_search_matches_brute_force_scoring(items):
    rng = np.random.default_rng(items)
    item_ids = np.repeat(np.arange(items), rng.integers(3, 40, items))
    term_ids = np.unique(rng.zipf(1.3, len(item_ids)) % 400, return_inverse=True)[1]
    term, item, weight = bm25_postings(item_ids, term_ids)
    weight_matrix = np.zeros((term_ids.max() + 1, items))
    weight_matrix[term, item] = weight
    thresholds = weight_matrix.sum(axis=0) * rng.uniform(0.2, 0.7, items)
    query_matrix = rng.random((3000, len(weight_matrix))) < rng.uniform(
        0, 0.4, (3000, 1)
    )
    expected = query_matrix @ weight_matrix
    actual = np.zeros((3000, items))
    for query, hit, score in BlockMaxIndex(term, item, weight, thresholds).search(
        *np.nonzero(query_matrix)
    ):
        np.add.at(actual, (query, hit), score)
    off_threshold = np.abs(expected / thresholds - 1) > 1e-4
    assert actual.any() and np.allclose(
        actual[off_threshold], (expected * (expected >= thresholds))[off_threshold]
    )


def test_detects_13_gram_but_not_12_gram_overlap_at_any_offset():
    rng = random.Random(10)
    items = [words(rng, 60) for _ in range(50)]
    rows = [
        {"item_id": i, "text": " ".join(item), "question": None}
        for i, item in enumerate(items)
    ]
    index = LeakIndex(rows, LeakRule())
    for ngram_size, should_match in ((13, True), (12, False)):
        ngrams = [
            items[offset % 50][offset % 47 :][:ngram_size] for offset in range(140)
        ]
        texts = [
            f"{generate_text(rng, offset, 'bb')} {' '.join(ngram)} {generate_text(rng, offset % 3, 'bb')}"
            for offset, ngram in enumerate(ngrams)
        ]
        matches = [
            [(leak[0], leak[-1]) for leak in leaks] for leaks in index.leaks(texts)[0]
        ]
        assert matches == [[(offset % 50, 13)] * should_match for offset in range(140)]


@pytest.mark.parametrize("index_chars", [10_000, 120])
def test_verifies_question_and_answer_overlap(spark, index_chars):
    # The question and answer are synthetic test data.
    question = "Which river flows through the old capital of Examplia today"
    answer = "the slow green Varnel does"
    items = [
        (1, question, answer),
        (2, "Why?", "No."),
        (3, None, None),
        (4, "p q r s t u", None),
    ]
    items.append((5, generate_text(random.Random(11), 20), "kalo"))
    texts = [
        f"Quiz. {question.upper()}?\n{answer}.",
        f"{question}, he asked.",
        f"{question.replace('river', 'stream')} {answer}",
        " ".join(reversed(f"{question} {answer}".split())),
        f"As for rivers, {answer} flow. Why? No.",
        "p q r s t u",
    ]
    docs = documents(spark, texts)
    benchmark = create_df(spark, items, "item_id long, question string, answer string")
    leaks = find_leaks(docs, benchmark, index_chars=index_chars).drop("bm25").collect()
    assert sorted(leaks) == [
        (0, 1, 1, 1, 15),
        (1, 1, 1, 0, 10),
        (2, 1, 0.8, 1, 13),
        (5, 4, 1, None, 6),
    ]
    clean_rows = drop_contaminated(docs, benchmark, index_chars=index_chars).collect()
    assert sorted(row.doc_id for row in clean_rows) == [3, 4]


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        " ".join(row.text.split())
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    normalized = {doc_id: " ".join(text.split()) for doc_id, text in texts}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized.items()
    }
    flags = (
        queries.contamination(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(flags) == expected and any(expected.values())


def test_decontamination_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    last_line = make_edge_case_texts()[7].rsplit("\n", 1)[1]
    benchmark = create_df(
        spark, [(None, last_line), (2, None), (3, ""), (3, "")], "benchmark"
    )
    assert [row[:2] for row in find_leaks(docs, benchmark).collect()] == [(7, None)]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.count() == docs.count() - 1 and not has_shuffle(clean_df)
    assert_extra_columns_unchanged(clean_df.collect())
    assert (
        drop_contaminated(docs, create_df(spark, [], "benchmark")).count()
        == docs.count()
    )
