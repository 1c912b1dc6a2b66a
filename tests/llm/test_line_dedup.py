import random
import re
from fractions import Fraction

import pytest

from ridetally.llm import buckets, line_dedup
from ridetally.llm.line_dedup import duplicate_lines, remove_duplicate_lines
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    words,
)
from tests.llm.test_decisions import count_shuffled_rows


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def generate_near_duplicate_lines(rng):
    """Generate lines of varying length from a small vocabulary, mostly by editing earlier lines."""
    vocabulary = sorted(set(words(rng, 1500)))
    lines = [
        rng.sample(vocabulary[: 3 * size + 5], size)
        for size in (1, 2, 4, 5, 9, 20, 60, 300) * 3
    ]
    for _ in range(500):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 1 + len(line) // 3)):
            if rng.random() < 0.5 and len(line) > 1:
                line.pop(rng.randrange(len(line)))
            else:
                line.append(rng.choice(vocabulary[: 6 * len(line)]))
        lines.append(line)
    rng.shuffle(lines)
    return [" ".join(line) for line in lines]


@pytest.mark.parametrize(
    "threshold, block_rows", [("0.8", 4096), ("0.8", 8), ("0.55", 64)]
)
def test_similarity_join_matches_brute_force(spark, threshold, block_rows):
    rng = random.Random(block_rows)
    lines = generate_near_duplicate_lines(rng)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    ids = rng.sample(range(-300, 300), len(texts))
    word_sets = {
        (doc_id, line_no): set(re.findall(r"\w+", line))
        for doc_id, text in zip(ids, texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    min_similarity = Fraction(threshold)
    expected = [
        line_key
        for line_key, line_words in word_sets.items()
        if any(
            other_key < line_key and jaccard(line_words, other_words) >= min_similarity
            for other_key, other_words in word_sets.items()
        )
    ]
    rows = duplicate_lines(
        documents(spark, texts, ids), float(threshold), block_rows
    ).collect()
    assert 100 < len(expected) < len(word_sets) - 20
    assert sorted((row.doc_id, row.line_no) for row in rows) == sorted(expected)
    for row in rows:
        line_key, match_key = (row.doc_id, row.line_no), (
            row.match_doc_id,
            row.match_line_no,
        )
        assert match_key < line_key and row.jaccard == pytest.approx(
            jaccard(word_sets[line_key], word_sets[match_key])
        )


def test_similarity_join_shuffles_far_fewer_rows_than_indexed_words(spark, monkeypatch):
    """Each line has 2,000 words, 401 of them indexed. The last 100 lines are edits of the first 100."""
    starts = [*range(0, 1_400_000, 2000), *range(50, 200_000, 2000)]
    texts = [" ".join(map(str, range(start, start + 2000))) for start in starts]
    shuffled_row_counts = []

    def spy_compare_in_blocks(*args):
        matches_df = buckets.compare_in_blocks(*args)
        matches_df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(matches_df._jdf.queryExecution().executedPlan())
        )
        return matches_df

    monkeypatch.setattr(line_dedup, "compare_in_blocks", spy_compare_in_blocks)
    rows = (
        duplicate_lines(documents(spark, texts))
        .select("doc_id", "match_doc_id")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (700 + original_id, original_id) for original_id in range(100)
    ]
    assert 0 < sum(shuffled_row_counts) < len(texts) * 401 / 50


def test_removes_later_duplicates_and_preserves_other_lines(spark):
    texts = [
        "a b c d\n\n---\nMenu\r\nmenu!",
        "a b c d e\n\n---\na b c x\n",
        "a b c d e f",
        "D, c; B a a",
    ]
    rows = remove_duplicate_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.text, row.lines_removed) for row in rows] == [
        ("a b c d\n\n---\nMenu\r", 1),
        ("\n---\na b c x\n", 1),
        ("", 1),
        ("", 1),
    ]


def test_handles_edge_case_documents(spark):
    docs_df = make_edge_case_documents(spark)
    original_texts = dict(docs_df.select("doc_id", "text").collect())
    rows = remove_duplicate_lines(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert_extra_columns_unchanged(rows)
    for row in rows:
        assert (row.text, row.lines_removed) == (
            ("", 1) if row.doc_id == 8 else (original_texts[row.doc_id], 0)
        )
