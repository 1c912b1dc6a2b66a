import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ridetally.llm import queries
from ridetally.llm.corpus import read_table
from ridetally.llm.token_counts import count_tokens, load_encoder, encode_in_chunks
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    has_shuffle,
)

FRAGMENTS = [
    *"a b the 're 'll ' 7 2024 . ?! é é 数 😀 <| |> <|endoftext|> <|startoftext|>".split(),
    *(" ", "   ", "\n", " \n\n ", "\t", "z" * 30, " " * 30),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )


@pytest.fixture(
    scope="module",
    params=[queries.TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"],
)
def encoder(request):
    return load_encoder(request.param)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=150),
    st.integers(1, 30),
    st.integers(0, 40),
)
def test_chunked_encoding_matches_full_text_encoding(
    encoder, fragments, overlap, extra_chars
):
    text = "".join(fragments)
    chunks = encode_in_chunks(encoder, text, 2 * overlap + extra_chars, overlap)
    assert [token for chunk in chunks for token in chunk] == encoder.whole(text)


def test_cached_encoding_matches_reference_tokenizer_for_all_whitespace(library):
    encoder = load_encoder(queries.TOKENIZER)
    spaces = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    rng = random.Random(18)
    for _ in range(1500):
        text = "".join(rng.choices(FRAGMENTS + spaces, k=20))
        assert encoder.whole(text) == library.encode(text, add_special_tokens=False).ids


def test_overlap_expands_for_long_word_and_chunking_resumes(encoder):
    text = "one two " * 40 + "ab" * 2000 + " three four" * 400
    chunks = list(encode_in_chunks(encoder, text, 256, 64))
    assert [token for chunk in chunks for token in chunk] == encoder.whole(text)
    assert len(chunks) > 15 and sorted(map(len, chunks))[-2] < 256


def test_chunk_size_is_bounded_for_mixed_script_text(library):
    rng = random.Random(20)
    phrases = ["数据，", "one two, ", "a/b.c-", "it's  <|endoftext|> ", "x\n\n y "]
    text = "".join(rng.choice(phrases) * rng.randint(1, 200) for _ in range(60))
    chunks = list(encode_in_chunks(load_encoder(queries.TOKENIZER), text, 256, 64))
    assert [token for chunk in chunks for token in chunk] == library.encode(text).ids
    assert max(map(len, chunks)) < 4 * 512


def test_edge_case_token_ids_match_reference_tokenizer(spark, library):
    docs_df = make_edge_case_documents(spark).withColumn("n_tokens", lit("stale"))
    counts_df = count_tokens(docs_df, load_encoder(queries.TOKENIZER), with_ids=True)
    rows = counts_df.collect()
    assert len(rows) == docs_df.count() and not has_shuffle(counts_df)
    assert_extra_columns_unchanged(rows)
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.n_bytes) == (
            len(row.token_ids),
            len((row.text or "").encode()),
        )


def test_special_token_counts_as_one_token(spark):
    counts_df = count_tokens(
        documents(spark, ["<|endoftext|>"]), load_encoder(queries.TOKENIZER)
    )
    assert counts_df.first().n_tokens == 1


def test_token_counts_query_matches_reference_for_all_sample_documents(
    spark, sample_dir, library
):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    counts = map(
        len, library.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [(i, len(texts[i].encode()), n, n > 1024) for i, n in zip(texts, counts)]
    assert sorted(
        map(tuple, queries.token_counts(spark, sample_dir).collect())
    ) == sorted(expected)


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="json or a .model"):
        load_encoder("byte_bpe_50k.tiktoken")
    with pytest.raises(ValueError, match="half a chunk"):
        count_tokens(documents(spark, []), None, chunk_chars=10, overlap_chars=6)
