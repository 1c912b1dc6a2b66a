"""Language, quality and toxicity classifier tests: held-out accuracy, calibration and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ridetally.llm import queries
from ridetally.llm.corpus import read_table
from ridetally.llm.language import (
    drop_rejected,
    fit_language_model,
    identify_languages,
    rejection_threshold,
)
from ridetally.llm.ordinal import SparseExamples, fit_cumulative_link
from ridetally.llm.quality import fit_quality_model, score_quality, word_vectors
from ridetally.llm.toxicity import fit_toxicity_model, score_toxicity
from ridetally.llm.training import fit_temperature, sample_labelled_docs, sigmoid
from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_unchanged,
    documents,
    create_df,
    make_edge_case_documents,
    generate_text,
    has_shuffle,
)

# Synthetic placeholders for toxic words, keyed by severity grade.
TOXIC_WORDS = {1: "blorf", 2: "grunzel", 3: "vexquid"}


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(4)
    rows = [
        (i, generate_text(rng, 40, lang), lang)
        for i, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 40)
    ]
    rows += [
        (900, None, "aa"),
        (901, "42", "zz"),
        (902, "kalo", None),
        (None, "kalo", "aa"),
    ]
    return fit_language_model(
        create_df(spark, rows, "doc_id long, text string, lang string"),
        max_examples=200,
    )


def collect_held_out_rows(spark, sample_dir, predictions, table_name):
    return (
        predictions.where("held_out")
        .join(read_table(spark, sample_dir, table_name), "doc_id")
        .toPandas()
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    rows = collect_held_out_rows(
        spark, sample_dir, queries.languages(spark, sample_dir), "documents"
    )
    assert (rows.lang == rows.lang_pred).mean() >= 0.98
    assert rows.rejected.mean() <= 0.02 and rows.score.between(0, 1).all()


def test_classifies_short_texts_and_rejects_unknown_scripts(language_model):
    rng = random.Random(5)
    expected = list(SYLLABLES) * 30
    predicted, _, rejected = language_model.predict(
        [generate_text(rng, 4, lang).upper() for lang in expected]
    )
    assert predicted == expected and not rejected.any()
    predicted, _, rejected = language_model.predict(
        ["это совсем другой язык", "这是另一种语言"]
    )
    assert rejected.all() and set(predicted) <= set(SYLLABLES)


@pytest.mark.parametrize(
    ("wrong", "rejected"), [([], 0), ([0, 1, 2], 3), ([0, 1, 2, 90], 0), (range(20), 0)]
)
def test_rejects_predictions_only_if_error_target_is_achievable(wrong, rejected):
    confidence = np.linspace(0.6, 1, 100)
    is_wrong = np.isin(np.arange(100), wrong)
    threshold = rejection_threshold(
        confidence, is_wrong, max_error=0.005, max_rejected=0.05
    )
    assert threshold >= 0.5 and (confidence < threshold).sum() == rejected


def test_language_prediction_uses_full_text(language_model):
    rng = random.Random(6)
    assert language_model.predict(
        [generate_text(rng, 25_000) + generate_text(rng, 80_000, "bb")]
    )[0] == ["bb"]


def test_language_identification_handles_edge_cases(spark, language_model):
    docs = make_edge_case_documents(spark).withColumn("score", lit("stale"))
    predictions = identify_languages(docs, language_model)
    rows = predictions.collect()
    assert len(rows) == docs.count() and not has_shuffle(predictions)
    assert_extra_columns_unchanged(rows)
    assert {
        r.doc_id for r in rows if (r.lang_pred, r.score, r.rejected) == ("und", 0, True)
    } == {0, 1, 2, 3}
    accepted_df = drop_rejected(docs, language_model)
    assert accepted_df.dtypes == docs.dtypes and accepted_df.count() == sum(
        not row.rejected for row in rows
    )


def test_language_is_undetermined_without_training_examples(spark):
    model = fit_language_model(
        create_df(spark, [(1, "kalo", None, None, None)], "documents")
    )
    predicted, scores, rejected = model.predict(["kalo"])
    assert (predicted[0], scores[0], rejected[0]) == ("und", 0, True)


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    rows = collect_held_out_rows(
        spark, sample_dir, queries.quality_scores(spark, sample_dir), "labels"
    )
    assert (rows.predicted == rows.quality).mean() >= 0.95
    assert ((rows.score - rows.quality) ** 2).mean() <= 0.04
    assert (rows.predicted == (rows.score >= 0.3)).all()


def test_word_vectors_depend_on_context_not_partitioning(spark):
    docs = documents(spark, ["the cat sleeps", "the dog sleeps", "buy now !!!", None])
    vectors = word_vectors(docs.coalesce(1))
    nonzero_vectors = vectors[vectors.any(axis=1)]
    assert len(nonzero_vectors) == 7 and len(np.unique(nonzero_vectors, axis=0)) == 6
    assert np.array_equal(vectors, word_vectors(docs.repartition(3)))


def test_quality_scoring_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark).withColumn("score", lit("stale"))
    labels = [
        (0, 0, 0),
        (4, 1, 0),
        (4, 0, 0),
        (7, 1, 0),
        (8, None, 0),
        (None, 1, 0),
        (99, 0, 0),
    ]
    scored_df = score_quality(
        docs, fit_quality_model(docs, create_df(spark, labels, "labels"))
    )
    rows = scored_df.collect()
    assert len(rows) == docs.count() and not has_shuffle(scored_df)
    assert_extra_columns_unchanged(rows)
    scores = {row.doc_id: row.score for row in rows}
    assert 0 <= scores[0] == scores[1] < scores[4] == scores[8] <= 1


def test_defaults_to_neutral_quality_and_zero_toxicity_without_labels(spark):
    docs = documents(spark, ["some text", None])
    labels = create_df(spark, [], "labels")
    assert fit_quality_model(docs, labels).predict(["some text", ""])[0].tolist() == [
        0.5,
        0.5,
    ]
    assert np.array(
        fit_toxicity_model(docs, labels).predict(["some text"])
    ).tolist() == [[0], [0]]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(7)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(np.outer(3 * logits, [0, 1]), outcomes) == pytest.approx(
        3, rel=0.08
    )


def test_sample_respects_size_limit(spark):
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), lit("text").alias("text")
    )
    assert (
        70
        <= sample_labelled_docs(
            docs, docs.withColumn("good", lit(1)), "good", 100
        ).count()
        <= 100
    )


def test_ordinal_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(8)
    features = rng.random((8000, 4)) < 0.3
    latent = features @ [0, 1, 2, 3] + rng.logistic(size=len(features))
    examples = SparseExamples(
        *np.nonzero(features), np.searchsorted([1, 2.5, 4], latent)
    )
    weights, thresholds = fit_cumulative_link(examples, penalty=0.1)
    assert weights == pytest.approx([0, 1, 2, 3], abs=0.15)
    assert thresholds == pytest.approx([1, 2.5, 4], abs=0.15)


def test_severity_matches_grade_regardless_of_text_length(spark):
    rng = random.Random(9)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(600)]
    texts = [
        f"{generate_text(rng, 20)} {TOXIC_WORDS.get(grade, '')} {generate_text(rng, 20)}"
        for grade in grades
    ]
    labels = create_df(
        spark, [(i, None, grade) for i, grade in enumerate(grades)], "labels"
    )
    model = fit_toxicity_model(documents(spark, texts), labels)
    unseen_texts = [
        f"{generate_text(rng, 30_000)} {TOXIC_WORDS.get(grade, '').upper()}!"
        for grade in range(4)
    ]
    severity, grade = model.predict(unseen_texts)
    assert grade.tolist() == [0, 1, 2, 3] and severity == pytest.approx(
        range(4), abs=0.2
    )

    docs = make_edge_case_documents(spark).withColumn("severity", lit("stale"))
    scored_df = score_toxicity(docs, model)
    rows = scored_df.collect()
    assert len(rows) == docs.count() and not has_shuffle(scored_df)
    assert_extra_columns_unchanged(rows)
    assert all(row.grade == 0 and 0 <= row.severity < 0.2 for row in rows)


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    rng = random.Random(19)
    repeats = [3] * 8 + [1] * 100 + [0] * 50
    texts = [generate_text(rng, 20) + f" {TOXIC_WORDS[1]}" * count for count in repeats]
    labels = create_df(
        spark, [(i, None, int(count > 1)) for i, count in enumerate(repeats)], "labels"
    )
    model = fit_toxicity_model(documents(spark, texts), labels)
    _, grade = model.predict(
        [generate_text(rng, 20) + f" {TOXIC_WORDS[1]}" * count for count in (0, 1, 3)]
    )
    assert grade.tolist() == [0, 0, 1]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = collect_held_out_rows(
        spark,
        large_sample_dir,
        queries.toxicity_scores(spark, large_sample_dir),
        "labels",
    )
    assert rows.is_toxic[rows.toxic == 1].mean() >= 0.9
    assert rows.is_toxic[rows.toxic == 0].mean() <= 0.02
