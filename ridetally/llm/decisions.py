"""Join per-document decisions onto the corpus while minimising expensive text shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from ridetally.llm.corpus import unique_column_name
from ridetally.operators.joins import is_small
from ridetally.operators.sieve import flag_bloom_matches


def with_decisions(
    docs_df: DataFrame, key: Column, decisions_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join decisions on ``key`` as ``output_col``, which is null for unmatched rows.

    ``decisions_df`` is a staged table with two columns: a unique key and its decision. If small, it
    is broadcast. Otherwise a fixed-size Bloom filter of its keys is broadcast, and only documents
    that pass the filter are shuffled. Both strategies give the same result.
    """
    key_col, hash_col, match_col = (
        unique_column_name(docs_df, f"{output_col}_{x}")
        for x in ("owner", "hash", "likely")
    )
    decisions_df = decisions_df.toDF(key_col, output_col)
    join_condition = col(key_col) == key
    if is_small(decisions_df):
        return docs_df.join(broadcast(decisions_df), join_condition, "left").drop(
            key_col
        )
    key_hashes_df = decisions_df.select(xxhash64(key_col).alias(hash_col))
    flagged_df = flag_bloom_matches(
        docs_df.withColumn(hash_col, xxhash64(key)), key_hashes_df, hash_col, match_col
    )
    joined_df = (
        flagged_df.filter(col(match_col))
        .join(decisions_df, join_condition, "left")
        .drop(key_col)
    )
    unmatched_df = flagged_df.filter(~col(match_col)).withColumn(output_col, lit(None))
    return joined_df.union(unmatched_df).drop(hash_col, match_col)
