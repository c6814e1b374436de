"""Shared train/test split, training, scoring and evaluation for the two painting-vs-photo classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, when

from wallglean.sources.tables import Table

PAINTING = "painting"
PHOTO = "photo"

# Number of folds; one is held out for evaluation.
FOLDS = 5


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions and holdout metrics, as saved alongside the model."""

    predictions: DataFrame
    report: DataFrame


def is_held_out(key: Column) -> Column:
    """Return whether a row is in the holdout set. The split is deterministic by key."""
    return key % FOLDS == 0


def is_labelled() -> Column:
    """Return whether `target` exactly matches one of the two labels."""
    return col("target").isin(PAINTING, PHOTO).eqNullSafe(True)


def train_classifier(
    examples: DataFrame,
    empty_input: Column,
    stages: Sequence[Transformer | Estimator],
    output_dir: str,
) -> PipelineModel:
    """Fit `stages` on the `input` and `target` of `examples`, save the model to `<output_dir>/model` and reload it.

    The last stage receives `label` and `weight`. Class weights are balanced so the minority class is not neglected.
    Each class gets one synthetic `empty_input` example, so the model is defined even if a class has no real examples.
    """
    spark = examples.sparkSession
    priors = spark.range(2, numPartitions=1).select(
        empty_input.alias("input"), col("id").cast("double").alias("label")
    )
    train_df = examples.select(
        "input", (col("target") == PAINTING).cast("double").alias("label")
    ).unionByName(priors)
    (positive_rate,) = train_df.agg(avg("label")).first()
    weight = 0.5 / when(col("label") == 1, positive_rate).otherwise(1 - positive_rate)
    Pipeline(stages=list(stages)).fit(train_df.withColumn("weight", weight)).save(
        f"{output_dir}/model"
    )
    return PipelineModel.load(f"{output_dir}/model")


def classify(model: PipelineModel, df: DataFrame, p_painting: Column) -> DataFrame:
    """Score `df`, replacing `input` with `p_painting` (computed from the model output) and the `predicted` label."""
    return (
        model.transform(df)
        .select(*df.drop("input").columns, p_painting.alias("p_painting"))
        .withColumn(
            "predicted", when(col("p_painting") >= 0.5, PAINTING).otherwise(PHOTO)
        )
    )


def evaluate(predictions: DataFrame, output_dir: str) -> Evaluation:
    """Save `predictions` and the per-class accuracy on labelled rows, which must not have been used for training."""
    spark = predictions.sparkSession
    saved = Table(spark, f"{output_dir}/predictions").replace(predictions)
    is_correct = (col("predicted") == col("target")).cast("int")
    by_label = saved.filter(is_labelled()).groupBy("target")
    accuracy = by_label.agg(count("*").alias("n"), avg(is_correct).alias("accuracy"))
    return Evaluation(saved, Table(spark, f"{output_dir}/report").replace(accuracy))
