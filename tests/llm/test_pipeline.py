import inspect
import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ridetally.llm import queries
from ridetally.llm.corpus import SCHEMAS
from ridetally.workspace import stage
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_unchanged,
    create_df,
    generate_text,
)

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in SCHEMAS:
        create_df(spark, [], table).write.parquet(str(corpus_dir / f"{table}.parquet"))
    return str(corpus_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(16)
    benchmark_text = generate_text(rng, 30)
    languages = ["aa", "bb"] * 40
    texts = [
        f"{generate_text(rng, 60, lang)}\n{generate_text(rng, 60, lang)}"
        for lang in languages
    ]
    rows = [
        (i, text, languages[i], f"src{i % 20}", len(text))
        for i, text in enumerate(texts)
    ]
    injected_texts = {
        100: None,
        101: "1234 5678",
        102: texts[0],
        103: texts[2].replace("\n", " "),
        104: f"{generate_text(rng, 40)} {benchmark_text} {generate_text(rng, 40)}",
        105: f"{texts[4].splitlines()[0]}\n{(unique_line := generate_text(rng, 50))}",
        None: generate_text(rng, 50),
    }
    rows += [
        rows[6],
        *((i, text, None, None, None) for i, text in injected_texts.items()),
    ]
    extra_columns = {
        name: lit(name)
        for name in (*CONFLICTING_COLUMNS, "lines_removed", "score", "rejected")
    }
    docs_df = create_df(spark, rows, "documents").withColumns(extra_columns)
    create_df(spark, [(1, benchmark_text)], "benchmark").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected_ids = [row[0] for row in rows]
    for (_, apply_stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([100, 101], [102], [103, 6], [104])
    ):
        input_df, docs_df = docs_df, stage(apply_stage(spark, docs_df, str(tmp_path)))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected_ids, key=str
        )
    assert docs_df.filter("doc_id = 105").select("text", "n_chars").first() == (
        unique_line,
        len(unique_line),
    )
    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in mixed_rows} <= set(expected_ids) and {
        row.epoch for row in mixed_rows
    } == {0, 1}
    assert_extra_columns_unchanged(mixed_rows)
