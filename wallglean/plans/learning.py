"""Model training on the exported tables. Each model is saved with its report, then reloaded for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wallglean.learning.from_images import FILES_PER_PART, train_image_classifier
from wallglean.learning.from_text import train_text_classifier
from wallglean.learning.likes import train_likes_model
from wallglean.scratch import scratch_path
from wallglean.sources.inputs import load, load_in_chunks


def learn_label_from_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a painting/photo classifier on image pixels and return predictions for held-out images."""
    image_chunks = load_in_chunks(spark, data_dir, "image_files", FILES_PER_PART)
    return train_image_classifier(
        spark, image_chunks, scratch_path(spark, "image-model")
    ).predictions


def learn_label_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a painting/photo classifier on post text and return predictions for held-out and unlabelled posts."""
    return train_text_classifier(
        load(spark, data_dir, "posts"), scratch_path(spark, "text-model")
    ).predictions


def learn_post_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression model and return predicted and actual log-scaled likes for held-out wall posts."""
    return train_likes_model(
        load(spark, data_dir, "wall_posts"), scratch_path(spark, "likes-model")
    ).predictions
