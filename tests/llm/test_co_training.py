"""Evaluate co-training on documents whose labels are held out."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpora import collect_by_doc_id, generate_text
from wallglean.llm.co_training import (
    CoTrainingConfig,
    co_train,
    score_quality,
    with_views_and_labels,
)
from wallglean.llm.inputs import load

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def documents(spark):
    """Build synthetic documents: odd ids are high quality and even ids come from a spam source.

    From id 200 onward, some spam documents use a second style.
    """

    def make_document(doc_id):
        text = generate_text(doc_id, random.Random(doc_id).randrange(60, 90))
        if doc_id % 2:
            return doc_id, text, "en", "library"
        noise_char = "7" if doc_id >= 200 and doc_id % 4 else "$"
        return (
            doc_id,
            text.replace("k", noise_char).replace("l", noise_char, 3),
            "en",
            "spam",
        )

    return spark.createDataFrame(
        map(make_document, range(1200)),
        "doc_id bigint, text string, lang string, source string",
    )


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )


def test_co_training_learns_unlabelled_spam_style(documents, labels):
    def accuracy(scores_df, column):
        return (
            scores_df.where("doc_id >= 200")
            .agg(avg((F.round(column) == col("doc_id") % 2).cast("int")))
            .first()[0]
        )

    baseline_df, co_trained_df = (
        score_quality(documents, labels, CoTrainingConfig(rounds=rounds))
        for rounds in (0, 2)
    )
    assert accuracy(baseline_df, "content_score") < 0.9
    assert accuracy(co_trained_df, "content_score") > 0.95
    assert accuracy(co_trained_df, "score") > 0.98


def test_samples_are_bounded_and_independent_of_partitioning(documents, labels):
    config = CoTrainingConfig(rounds=1, max_labelled=180, max_pseudo_labels=20)
    features_df = with_views_and_labels(documents, labels, config)
    model, repartitioned_model = (
        co_train(df, config) for df in (features_df, features_df.repartition(5))
    )
    assert all(0 < count <= 40 for count in model.n_pseudo_labels.values())
    assert (
        model.combined.weights.tolist() == repartitioned_model.combined.weights.tolist()
    )


def test_invalid_labels_produce_neutral_scores(spark, documents):
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, None), (None, 1), (-9, 1)], LABELS_SCHEMA
    )
    assert set(
        collect_by_doc_id(score_quality(documents, labels_df), "score", "kept").values()
    ) == {(0.5, True)}


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    documents_df, labels_df = (
        load(spark, str(data_root / "sf0.1"), name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scores_df = score_quality(documents_df, labels_df.where(~is_held_out))
    held_out_pdf = scores_df.join(labels_df.where(is_held_out), "doc_id").toPandas()
    assert held_out_pdf[held_out_pdf.quality == 1].kept.mean() > 0.97
    assert (held_out_pdf.kept == held_out_pdf.quality).mean() > 0.93
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.03
    )
