"""Five-stage pipeline that builds a training data mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory, which also contains the benchmark. Every stage except the last
preserves its input columns, regardless of their names. All stages accept empty input, nulls in any
column and duplicate rows; see the underlying operator for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridetally.llm.corpus import held_out, read_table, unique_column_name, with_lengths
from ridetally.llm.decontamination import drop_contaminated
from ridetally.llm.language import drop_rejected, fit_language_model
from ridetally.llm.line_dedup import remove_duplicate_lines
from ridetally.llm.mixing import mix_documents
from ridetally.llm.recipe import RECIPE, with_domains
from ridetally.llm.simhash import drop_near_duplicates
from ridetally.workspace import StagingTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, e.g. null text or text with no letters.

    The model is trained on the input's ``lang`` labels, so unlabelled input gives an empty result.
    """
    return drop_rejected(docs, fit_language_model(docs.filter(~held_out())))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    count_col = unique_column_name(docs, "lines_removed")
    cleaned = remove_duplicate_lines(docs, count_as=count_col)
    return with_lengths(
        cleaned.filter((col(count_col) == 0) | col("text").rlike(r"\S")).drop(count_col)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to the recipe weights. Sets ``domain`` and ``epoch``."""
    return mix_documents(with_domains(docs), RECIPE)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    recomputes at most part of one stage. Each staging table is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    staging = StagingTables(spark)
    for _, apply_stage in STAGES:
        docs = staging.write(apply_stage(spark, docs, sf_dir))
    return docs
