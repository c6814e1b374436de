"""Predict a post's expected like count, to identify posts that overperform or underperform."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    length,
    lit,
    log,
    log1p,
    size,
    sqrt,
)

from wallglean.functions.values import zero_if_null
from wallglean.learning.labels import Evaluation, is_held_out
from wallglean.operators.keyed import join_lookup
from wallglean.schemas import DOUBLE, STRING, struct_of
from wallglean.scratch import stage
from wallglean.sources.tables import Table

# Pseudo-count that shrinks each group effect towards zero, equivalent to this many extra posts with zero residual.
GROUP_PRIOR_POSTS = 2

_GROUP_EFFECTS_SCHEMA = struct_of(domain=STRING, effect=DOUBLE)


def _feature_columns() -> list[Column]:
    views = col("views.count")
    n_photos = array_size(
        F.filter("attachments.type", lambda attachment_type: attachment_type == "photo")
    )
    return [
        log(views),
        log(views) ** 2,
        col("marked_as_ads") != 0,
        col("is_pinned"),
        col("is_favorite"),
        size("copy_history.id") > 0,
        n_photos > 0,
        log1p(n_photos),
        log1p(length("text")),
    ]


def build_examples(wall_posts: DataFrame) -> DataFrame:
    """Build `features` and the label `actual`, log(1 + likes), for posts with a like count and at least one view."""
    likes = col("likes.count")
    views = col("views.count")
    features = array_to_vector(
        array(*(zero_if_null(feature.cast("double")) for feature in _feature_columns()))
    )
    return wall_posts.filter((likes >= 0) & (views > 0)).select(
        "domain", "id", "date", log1p(likes).alias("actual"), features.alias("features")
    )


@dataclass(frozen=True)
class LikesModel:
    """A linear regression on post-level features, plus a per-group effect.

    Groups are too high-cardinality for one coefficient each, so their effects are joined from a lookup table.
    """

    regression: LinearRegressionModel
    group_effects: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> LikesModel:
        """Fit on rows from `build_examples`. If `train_df` is empty, the model predicts zero likes."""
        zero_vector = array_to_vector(lit([0.0] * len(_feature_columns())))
        fallback = train_df.sparkSession.range(1).select(
            zero_vector.alias("features"), lit(0.0).alias("actual")
        )
        estimator = LinearRegression(labelCol="actual", solver="normal", regParam=1e-4)
        regression = estimator.fit(fallback if train_df.isEmpty() else train_df)
        residual_sum = F.sum(col("actual") - col("prediction"))
        effect = (residual_sum / (count("*") + GROUP_PRIOR_POSTS)).alias("effect")
        return cls(
            regression, regression.transform(train_df).groupBy("domain").agg(effect)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LikesModel:
        effects = Table(spark, f"{path}/group_effects", _GROUP_EFFECTS_SCHEMA)
        return cls(LinearRegressionModel.load(f"{path}/regression"), effects.read())

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        Table(
            self.group_effects.sparkSession,
            f"{path}/group_effects",
            _GROUP_EFFECTS_SCHEMA,
        ).replace(self.group_effects)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add `predicted` to rows from `build_examples`. Groups unseen in training get a zero effect."""
        scored = join_lookup(
            self.regression.transform(posts).drop("features"),
            self.group_effects,
            ["domain"],
            "left",
        )
        return scored.withColumn(
            "predicted", col("prediction") + zero_if_null("effect")
        ).drop("prediction", "effect")


def train_likes_model(wall_posts: DataFrame, output_dir: str) -> Evaluation:
    """Train and save a `LikesModel`, then score the holdout set. `output_dir` must be a new directory.

    The report compares the model's RMSE with a baseline that always predicts the training mean.
    """
    spark = wall_posts.sparkSession
    posts = stage(build_examples(wall_posts))
    held_out = is_held_out(col("date"))
    LikesModel.fit(posts.filter(~held_out)).save(f"{output_dir}/model")
    scored = LikesModel.load(spark, f"{output_dir}/model").predict(
        posts.filter(held_out)
    )
    predictions = Table(spark, f"{output_dir}/predictions").replace(
        scored.select("domain", "id", "actual", "predicted")
    )

    estimates = {
        "rmse": col("predicted"),
        "baseline_rmse": posts.filter(~held_out).agg(avg("actual")).scalar(),
    }
    errors = predictions.select(
        *(
            (col("actual") - estimate).alias(name)
            for name, estimate in estimates.items()
        )
    )
    report = errors.agg(
        count("*").alias("n"),
        *(sqrt(avg(col(name) ** 2)).alias(name) for name in estimates),
    )
    return Evaluation(predictions, Table(spark, f"{output_dir}/report").replace(report))
