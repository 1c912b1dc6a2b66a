import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ridetally.llm.fingerprints import (
    compare_revisions,
    edit_distance,
    fingerprint_documents,
    compute_fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    make_edge_case_documents,
    generate_text,
    has_shuffle,
)


def compute_similarity(left: str, right: str) -> float:
    return fingerprint_similarity(
        compute_fingerprint(left.encode()), compute_fingerprint(right.encode())
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=90), st.text("abcd", max_size=90))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i]
                if left_char == right_char
                else 1 + min(prev_row[i + 1], row[-1])
            )
    assert edit_distance(left, right) == row[-1]
    assert 0 <= compute_similarity(left, right) == compute_similarity(right, left) <= 1


def test_similarity_decreases_as_more_text_is_rewritten():
    rng = random.Random(13)
    for size in (30, 300, 30_000):
        text, unrelated_text = generate_text(rng, size), generate_text(rng, size, "bb")
        scores = [
            compute_similarity(text, unrelated_text[:offset] + text[offset:])
            for offset in (0, len(text) // 10, len(text) // 2)
        ]
        assert 1 == scores[0] > scores[1] > 0.7 > scores[2] > 0.3
        assert compute_similarity(text, unrelated_text) == 0


def test_similarity_stays_high_when_insertion_doubles_block_size():
    text = generate_text(random.Random(14), 2000)[:4096]
    before, after = (
        compute_fingerprint(version.encode())
        for version in (text, "A new start. " + text)
    )
    assert (before.split(":")[0], after.split(":")[0]) == ("64", "128")
    assert fingerprint_similarity(before, after) > 0.9
    assert fingerprint_similarity("64:ABCDEFGH:ABCD", "256:ABCDEFGH:ABCD") == 0


def test_handles_edge_case_documents(spark):
    docs_df = make_edge_case_documents(spark).withColumn("fingerprint", lit(0))
    compared_df = compare_revisions(fingerprint_documents(docs_df), lit("x"))
    rows = compared_df.collect()
    assert len(rows) == docs_df.count() and not has_shuffle(compared_df)
    assert_extra_columns_unchanged(rows)
    for row in rows:
        assert row.fingerprint == compute_fingerprint((row.text or "").encode())
        assert len(row.fingerprint) < 280 and row.likeness == (row.text == "x")
