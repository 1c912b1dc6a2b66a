import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, lit, shiftrightunsigned, xxhash64

from ridetally.llm.mixing import Recipe, mix_documents, plan_budgets
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_df,
    make_edge_case_documents,
)

SCHEMA = "doc_id long, domain string, lang string, source string, n long"
WEIGHTS = {
    "domain": {"web": 3, "spam": 0},
    "lang": {"en": 2, ("books", "en"): 1},
    "source": {},
}
AVAILABLE_TOKENS = {
    ("web", "en", "a"): 10,
    ("web", "en", "b"): 500,
    ("web", "de", "a"): 400,
    ("books", "en", "c"): 1000,
    ("books", None, "c"): 1000,
    ("spam", "en", "d"): 9000,
}


@pytest.mark.parametrize(
    "total, expected",
    [
        pytest.param(
            400, [10, 190, 100, 50, 50, 0], id="a sibling covers the shortage"
        ),
        pytest.param(1200, [10, 500, 390, 150, 150, 0], id="then the other language"),
        pytest.param(2000, [10, 500, 400, 545, 545, 0], id="then the other domain"),
        pytest.param(
            9999, [10, 500, 400, 1000, 1000, 0], id="never a branch of weight zero"
        ),
    ],
)
def test_reallocates_token_shortfall_to_nearest_branches(spark, total, expected):
    docs_df = create_df(
        spark,
        [(i, *leaf, n) for i, (leaf, n) in enumerate(AVAILABLE_TOKENS.items())],
        SCHEMA,
    )
    plan = plan_budgets(
        docs_df, Recipe(WEIGHTS, total, max_epochs=1), col("n")
    ).collect()
    assert {row[:3]: row.budget for row in plan} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


def test_fills_each_leaf_budget_in_epoch_and_seeded_hash_order(spark):
    rng = random.Random(12)
    leaves = rng.choices(list(AVAILABLE_TOKENS), [1, 6, 30, 2, 8, 1], k=600)
    docs_df = create_df(
        spark, [(i, *leaf, rng.randint(0, 50)) for i, leaf in enumerate(leaves)], SCHEMA
    )
    recipe = Recipe(WEIGHTS, 10_001, max_epochs=3, seed=5)
    sort_keys = [
        shiftrightunsigned(xxhash64(lit(5), lit(e), "doc_id"), 1) for e in range(3)
    ]
    candidates_by_leaf = defaultdict(list)
    for row in docs_df.withColumn("turns", array(*sort_keys)).collect():
        candidates_by_leaf[row[1:4]] += [
            (epoch, sort_key, row.doc_id, row.n)
            for epoch, sort_key in enumerate(row.turns)
        ]
    remaining_budget = {
        row[:3]: row.budget for row in plan_budgets(docs_df, recipe, col("n")).collect()
    }
    assert sum(remaining_budget.values()) == 10_001
    expected = []
    for leaf, candidates in candidates_by_leaf.items():
        for epoch, _, doc_id, token_count in sorted(candidates):
            if remaining_budget[leaf] > 0 and token_count:
                expected.append((doc_id, epoch))
                remaining_budget[leaf] -= token_count
    mixed_df = mix_documents(
        docs_df.repartition(5), recipe, col("n"), band_documents=16
    )
    assert sorted(
        mixed_df.filter("n > 0").select("doc_id", "epoch").collect()
    ) == sorted(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_uses_edge_case_documents_once_when_budget_equals_corpus_size(spark):
    docs_df = make_edge_case_documents(spark).withColumns(
        {"source": lit(None), "epoch": lit("stale")}
    )
    rows = mix_documents(docs_df, Recipe({"source": {}})).collect()
    assert [row.epoch for row in rows] == [0] * docs_df.count()
    assert_extra_columns_unchanged(rows)


def test_rejects_invalid_recipes():
    for settings in (
        {"weights": {"lang": {"en": -1}}},
        {"weights": WEIGHTS, "max_epochs": 0},
    ):
        with pytest.raises(ValueError, match="A recipe needs"):
            Recipe(**settings)
