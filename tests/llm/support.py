"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ridetally.llm.corpus import SCHEMAS
from ridetally.sources.frames import create_small_dataframe

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so ke".split(),
    "bb": "str ugh wy ck th ph zz qu".split(),
    "cc": "é çà ou vi ê ll eau ö".split(),
}
# Names that the operators use for their internal temporary columns.
CONFLICTING_COLUMNS = "row key size lines removed owner stop leaf count label order root turn band".split()


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def make_edge_case_texts() -> list[str | None]:
    """Return null, blank, non-alphabetic, non-ASCII, very long and duplicate texts."""
    long_text = "\n".join(
        generate_text(random.Random(seed), 60) for seed in range(1200)
    )
    return [
        None,
        "",
        " \t\n",
        "123 !!",
        "x",
        "数据 😀\x00 İß",
        "y" * 150_000,
        long_text,
        "x",
    ]


def create_df(spark, rows, schema: str):
    return create_small_dataframe(
        spark, rows, StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return create_df(spark, zip(ids, texts, strict=True), "doc_id long, text string")


def make_edge_case_documents(spark):
    """Build documents from :func:`make_edge_case_texts`.

    Also adds a duplicate row, a row with a null ID, and columns with conflicting names.
    """
    texts = [*make_edge_case_texts(), "x", "no id here"]
    docs = documents(spark, texts, [*range(len(texts) - 2), len(texts) - 3, None])
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_unchanged(rows) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def has_shuffle(df) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()
