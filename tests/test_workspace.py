"""Cleanup removes intermediate staging tables after use and leaves all other tables intact."""

import pytest

from ridetally.sources.filesystem import list_names
from ridetally.workspace import get_shared_dir, stage, stage_with_cleanup


def list_staged_tables(spark) -> set[str]:
    return set(list_names(spark, get_shared_dir(spark)))


def test_cleanup_keeps_only_result_and_existing_tables(spark):
    input_df = stage(spark.range(5))
    tables_before = list_staged_tables(spark)

    def compute():
        intermediate_df = stage_with_cleanup(
            spark, lambda: stage(input_df.filter("id > 0"))
        )
        return stage(intermediate_df.filter("id > 1"))

    result_df = stage_with_cleanup(spark, compute)
    assert (input_df.count(), result_df.count()) == (5, 3)
    assert len(list_staged_tables(spark) ^ tables_before) == 1


def test_cleans_up_staged_tables_on_failure(spark):
    tables_before = list_staged_tables(spark)

    def compute():
        stage(spark.range(5))
        raise InterruptedError

    with pytest.raises(InterruptedError):
        stage_with_cleanup(spark, compute)
    assert list_staged_tables(spark) == tables_before
