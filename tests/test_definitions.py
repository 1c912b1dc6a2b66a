"""Test that every query with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridetally.catalog import named_queries, sql_definition
from tests.support import assert_matches_definition

QUERIES = named_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if sql_definition(name)])
def test_query_matches_sql_definition(spark, name, sample_dir, awkward_dir, empty_dir):
    """Run all three datasets concurrently to also check isolation within a shared SparkSession."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, [sample_dir, awkward_dir, empty_dir]))
