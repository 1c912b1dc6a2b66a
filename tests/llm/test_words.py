import random
import sys

import numpy as np
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from ridetally.llm.batches import map_text, aggregate_counts
from ridetally.llm.words import as_written, hash_words, hash_words_by_line
from tests.llm.support import documents, generate_text


def assert_same_words(texts, expected, *alphabet):
    """Assert that each word has the right text index and that words map one-to-one to hashes."""
    text_indices, hashes = hash_words(texts, *alphabet)
    all_words = [word for text_words in expected for word in text_words]
    assert text_indices.tolist() == [
        i for i, text_words in enumerate(expected) for _ in text_words
    ]
    assert (
        len(set(all_words))
        == len(set(hashes.tolist()))
        == len(set(zip(all_words, hashes.tolist())))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abAB1é́数😀_-. \n", max_size=30)))
def test_tokenization_matches_reference_regex(texts):
    word_pattern = r"[\pL\pM\pN]+"
    symbol_pattern = r"[^\pL\pM\pN\s]+"
    assert_same_words(
        texts, [regex.findall(word_pattern, text.lower()) for text in texts]
    )
    assert_same_words(
        texts,
        [regex.findall(f"{word_pattern}|{symbol_pattern}", text) for text in texts],
        as_written,
    )


def test_splits_long_text_only_at_word_boundaries():
    texts = ["kalo", generate_text(random.Random(17), 90_000), "", "kalo"]
    assert_same_words(texts, [text.split() for text in texts])


def assert_same_words_by_line(texts):
    """Assert that both hash functions agree on line indices and on which words are equal."""
    expected_indices, expected_hashes = hash_words("\n".join(texts).split("\n"))
    line_indices, hashes = hash_words_by_line(texts)
    assert line_indices.tolist() == expected_indices.tolist()
    assert (
        len(set(hashes))
        == len(set(expected_hashes))
        == len(set(zip(hashes, expected_hashes)))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aiAİȺⱥ1éÉ́数😀—_. \r\n\0", max_size=30)))
def test_hash_words_by_line_matches_hash_words(texts):
    assert_same_words_by_line(texts)


def test_hash_words_by_line_handles_all_characters_and_long_words():
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint <= 0xDFFF
    ]
    single_char_variants = [
        "a" * left + "B" + "a" * right for left in range(26) for right in range(26)
    ]
    long_words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "y" * 300_000,
    ]
    assert_same_words_by_line(
        [
            " ".join(characters),
            *single_char_variants,
            *long_words,
            " ".join(single_char_variants).upper(),
        ]
    )


def test_aggregate_counts_is_exact_for_small_and_large_values(spark):
    increments = np.array(
        [1, -1, 127, 128, -128, -129, 2**15, 2**31 - 1, 2**31, -(2**60)]
    )
    step = 1 << 14

    def update_counts(counts, texts):
        counts[::step] += increments * len(texts)

    totals = aggregate_counts(
        documents(spark, ["a", "b", "c"]), update_counts, step * len(increments)
    )
    assert totals[::step].tolist() == (3 * increments).tolist()
    assert np.count_nonzero(totals) == len(increments)


def test_replaces_invalid_utf8_bytes(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_utf8_col = unhex(lit("61FF62")).cast("string")
    decoded_col = map_text(lambda texts: (texts,), "text string", invalid_utf8_col)[
        "text"
    ]
    assert spark.range(1).select(decoded_col).first()[0] == "a�b"
