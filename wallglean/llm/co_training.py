"""Semi-supervised document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other uses page metadata (see `quality_views`). In each round, both
score all unlabelled documents, and a sample of each one's high-confidence predictions is added to the other's training
set as pseudo-labels. Both are calibrated on held-out labels, so a weak view is rarely confident enough to pass noisy
labels to the other. A final model combines the two calibrated views.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wallglean.functions.values import alias_columns
from wallglean.llm.frames import column, materialize
from wallglean.llm.logistic import LogisticModel, probability
from wallglean.llm.quality_views import VIEWS, extract_view_features

# Hold out every Nth labelled example to calibrate the views and fit the combined model.
HELD_OUT_EVERY = 4

_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Training uses at most `max_labelled` labelled documents. In each of the `rounds` iterations, each view adds at most
    `max_pseudo_labels` per class, sampled by hash from all predictions with a probability of at least `confidence`.
    """

    label: str = "quality"
    categories: tuple[str, ...] = ("source", "lang")
    rounds: int = 3
    confidence: float = 0.9
    max_labelled: int = 20_000
    max_pseudo_labels: int = 1_000
    keep_from: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """The calibrated per-view classifiers, the combined model, and the number of pseudo-labels each view received."""

    views: dict[str, LogisticModel]
    combined: LogisticModel
    n_pseudo_labels: dict[str, int]


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return `doc_id`, `content_score`, `metadata_score`, the combined `score` and a `kept` flag for each document.

    Scores are probabilities of good quality. `labels` has `doc_id` and a 0/1 label column. Null labels, conflicting
    labels and labels for unknown documents are ignored; if fewer than two remain, every score is 0.5.
    Null text is treated as empty, and a null category as a distinct value. Texts are never truncated.
    Duplicate rows get the same scores, and a row with a null `doc_id` is scored as unlabelled.
    """
    features_df = with_views_and_labels(documents, labels, config)
    model = co_train(features_df, config)
    log_odds = {
        view: model.views[view].expression(col(view)) if model else lit(0.0)
        for view in VIEWS
    }
    combined_log_odds = model.combined.expression(array(*VIEWS)) if model else lit(0.0)
    scores = {f"{view}_score": probability(col(view)) for view in VIEWS}
    scored = features_df.select("doc_id", *alias_columns(**log_odds)).select(
        "doc_id", *alias_columns(**scores, score=probability(combined_log_odds))
    )
    return scored.withColumn("kept", col("score") >= config.keep_from)


def with_views_and_labels(
    documents: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> DataFrame:
    """Materialize each document's two feature views and nullable `label` to avoid rereading the texts each round."""
    label = (column(config.label).cast("double") > 0).cast("int")
    consistent_labels = labels.groupBy("doc_id").agg(
        when(F.min(label) == F.max(label), F.min(label)).alias("label")
    )
    return materialize(
        extract_view_features(documents, config.categories).join(
            consistent_labels, "doc_id", "left"
        )
    )


def co_train(features_df: DataFrame, config: CoTrainingConfig) -> QualityModel | None:
    """Fit a model on the output of `with_views_and_labels`, or return None if there are too few labels."""
    labelled = features_df.dropna(subset="label")
    labelled_sample = _stratified_sample(
        labelled.withColumn("stratum", lit("labelled")), config.max_labelled, seed=0
    )
    if len(labelled_sample) < 2:
        return None
    is_held_out = np.arange(len(labelled_sample)) % HELD_OUT_EVERY == 0
    held_out = labelled_sample.filter(is_held_out)
    seed_set = labelled_sample.filter(~is_held_out)
    train_sets = dict.fromkeys(VIEWS, seed_set)
    view_models = _fit_views(train_sets, held_out)
    for round_index in range(config.rounds):
        pseudo_labelled = _assign_pseudo_labels(
            features_df.filter(col("label").isNull()), view_models, config.confidence
        )
        candidates = _stratified_sample(
            pseudo_labelled, config.max_pseudo_labels, seed=round_index + 1
        )
        for teacher, student in (VIEWS, VIEWS[::-1]):
            teacher_examples = candidates.filter(
                pc.starts_with(candidates["stratum"], teacher)
            )
            is_new = pc.invert(
                pc.is_in(teacher_examples["doc_id"], train_sets[student]["doc_id"])
            )
            train_sets[student] = pa.concat_tables(
                [train_sets[student], teacher_examples.filter(is_new)],
                promote_options="default",
            )
        view_models = _fit_views(train_sets, held_out)
    log_odds = np.column_stack(
        [
            view_models[view].log_odds(_to_feature_matrix(held_out, view))
            for view in VIEWS
        ]
    )
    combined_model = LogisticModel.fit(log_odds, held_out["label"].to_numpy())
    return QualityModel(
        view_models,
        combined_model,
        {view: len(train_sets[view]) - len(seed_set) for view in VIEWS},
    )


def _to_feature_matrix(examples: pa.Table, view: str) -> np.ndarray:
    return (
        pc.list_flatten(examples[view])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(examples), -1)
    )


def _fit_views(
    train_sets: dict[str, pa.Table], held_out: pa.Table
) -> dict[str, LogisticModel]:
    models = {
        view: LogisticModel.fit(
            _to_feature_matrix(examples, view), examples["label"].to_numpy()
        )
        for view, examples in train_sets.items()
    }
    return {
        view: models[view].calibrated(
            _to_feature_matrix(held_out, view), held_out["label"].to_numpy()
        )
        for view in VIEWS
    }


def _assign_pseudo_labels(
    unlabelled: DataFrame, view_models: dict[str, LogisticModel], confidence: float
) -> DataFrame:
    """Return the predicted `label` per document and view that meets `confidence`, with `stratum` as view and label."""
    predictions = (
        struct(
            *alias_columns(
                teacher=lit(view), odds=view_models[view].expression(col(view))
            )
        )
        for view in VIEWS
    )
    return (
        unlabelled.select("doc_id", *VIEWS, inline(array(*predictions)))
        .filter(F.abs("odds") >= math.log(confidence / (1 - confidence)))
        .withColumn("label", (col("odds") > 0).cast("int"))
        .withColumn("stratum", concat_ws(" ", "teacher", col("label").cast("string")))
    )


def _stratified_sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample up to `max_rows` per stratum in hash order, independent of partitioning. Assumes few strata."""
    threshold = lit(0)
    for stratum, n_rows in df.groupBy("stratum").count().collect():
        threshold = when(
            col("stratum") == stratum, _HASH_RANGE * min(max_rows, n_rows) // n_rows
        ).otherwise(threshold)
    sample_hash = pmod(xxhash64("doc_id", *VIEWS, lit(seed)), lit(_HASH_RANGE)).alias(
        "draw"
    )
    sampled = df.select("stratum", sample_hash, "doc_id", "label", *VIEWS).filter(
        col("draw") < threshold
    )
    sort_keys = ["stratum", "draw"]
    sorted_sample = (
        sampled.dropDuplicates(sort_keys)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_keys])
    )
    strata = sorted_sample["stratum"].to_numpy()
    return sorted_sample.filter(
        pa.array(np.arange(len(strata)) - np.searchsorted(strata, strata) < max_rows)
    )
