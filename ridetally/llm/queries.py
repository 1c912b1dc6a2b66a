"""Named queries that run each corpus operator on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    lower,
    lpad,
    struct,
    zeroifnull,
)

from ridetally.llm import (
    decontamination,
    extraction,
    language,
    quality,
    simhash,
    toxicity,
)
from ridetally.llm.corpus import held_out, read_table, with_lengths
from ridetally.llm.fingerprints import fingerprint_documents
from ridetally.llm.line_dedup import remove_duplicate_lines
from ridetally.llm.mixing import mix_documents, word_count
from ridetally.llm.recipe import RECIPE, with_domains
from ridetally.llm.token_counts import count_tokens, load_encoder
from ridetally.operators.joins import broadcast_if_small
from ridetally.workspace import stage

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUALITY_CUTOFF = 0.3


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_encoder(TOKENIZER)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, _training_labels(spark, data_dir))
    predicted = (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted")
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_duplicate_lines(read_table(spark, data_dir, "documents"))
    return with_lengths(deduplicated).select(
        "doc_id", "text", "n_chars", "lines_removed"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected severity and grade per document with a model fitted on training labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, _training_labels(spark, data_dir))
    is_toxic = (col("grade") > 0).alias("is_toxic")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", "severity", "grade", is_toxic, held_out().alias("held_out")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    scored = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and maximum match metrics."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    metrics = ("bm25", "question_overlap", "answer_overlap", "longest_run")
    leak_stats = leaks.groupBy(col("doc_id").alias("leaking_id")).agg(
        count_distinct(struct("item_id")).alias("items_leaked"),
        *[F.max(name).alias(name) for name in metrics],
    )
    join_condition = col("doc_id").eqNullSafe(col("leaking_id"))
    joined = docs.select("doc_id").join(
        broadcast_if_small(leak_stats), join_condition, "left"
    )
    return joined.select(
        "doc_id",
        isnotnull("items_leaked").alias("contaminated"),
        *[zeroifnull(name).alias(name) for name in ("items_leaked", *metrics)],
    )


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row per sampled document and epoch."""
    docs = with_domains(read_table(spark, data_dir, "documents"))
    counts = stage(
        docs.select("doc_id", *RECIPE.weights, word_count().alias("n_tokens"))
    )
    return mix_documents(counts, RECIPE, col("n_tokens"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fuzzy fingerprint for comparison with later revisions."""
    docs = read_table(spark, data_dir, "documents")
    return fingerprint_documents(docs).select("doc_id", "fingerprint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extraction.extract_main_text(
        pages, extraction.fit_block_classifier(pages)
    )
    return with_lengths(extracted).select("page_id", "url", "text", "n_chars")


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())
