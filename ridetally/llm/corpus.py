"""Corpus tables and derived columns shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, xxhash64

from ridetally.sources.folder import DataFolder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in :data:`SCHEMAS`, keeping any extra columns in its files."""
    return spark.read.parquet(DataFolder(spark, data_dir).table_path(table_name))


def held_out() -> Column:
    """Flag a deterministic 20% of document IDs, held out from training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def with_lengths(docs_df: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after ``text`` has changed."""
    return docs_df.withColumn("n_chars", length("text").cast("long"))


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with the same ID but different content."""
    return xxhash64("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
