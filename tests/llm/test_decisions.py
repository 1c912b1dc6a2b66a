"""Tests for decisions too large to broadcast: same results, shuffling only affected documents."""

import pytest
from pyspark.sql.functions import col, lit

from ridetally.llm import decisions
from ridetally.llm.line_dedup import remove_duplicate_lines
from ridetally.llm.simhash import drop_near_duplicates
from ridetally.sources.filesystem import list_names
from ridetally.workspace import get_shared_dir, stage
from tests.llm.support import documents

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(autouse=True)
def too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decisions, "is_small", lambda df: False)
    spark.conf.set(BROADCAST_THRESHOLD_SETTING, -1)
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_SETTING)


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_shuffles_only_affected_documents(spark):
    conflicting_columns = {
        name: lit(name) for name in ("_word", "_bits", "verdict_owner", "verdict_hash")
    }
    docs = spark.range(5000).withColumns(conflicting_columns)
    decisions_df = stage(spark.range(0, 5000, 100).selectExpr("id", "-id AS verdict"))
    joined_df = decisions.with_decisions(docs, col("id"), decisions_df, "verdict")
    assert sorted(map(tuple, joined_df.collect())) == [
        (i, *conflicting_columns, None if i % 100 else -i) for i in range(5000)
    ]
    # 50 rows each for the filter's bitmap words, the decisions and the matching documents.
    assert count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan()) == 150


@pytest.mark.parametrize(
    "operator, expected",
    [
        (
            remove_duplicate_lines,
            [(1, "a b c d"), (2, "z"), (2, "z"), (3, ""), (4, None), (None, "z")],
        ),
        (
            drop_near_duplicates,
            [(1, "a b c d"), (2, "a b c d e\nz"), (4, None), (None, "z")],
        ),
    ],
)
def test_removes_duplicates_and_leaves_one_staging_table(spark, operator, expected):
    texts = ["a b c d", "a b c d e\nz", "a b c d e\nz", "A B C D", None, "z"]
    entries_before = list_names(spark, get_shared_dir(spark))
    result = operator(documents(spark, texts, [1, 2, 2, 3, 4, None])).select(
        "doc_id", "text"
    )
    assert sorted(map(tuple, result.collect()), key=str) == expected
    assert len(list_names(spark, get_shared_dir(spark))) == len(entries_before) + 1
