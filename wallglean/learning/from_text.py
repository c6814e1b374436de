"""Predict a post's label from its text, to validate group labels and suggest missing ones."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from wallglean.learning.labels import (
    Evaluation,
    classify,
    evaluate,
    is_held_out,
    is_labelled,
    train_classifier,
)
from wallglean.operators.stored_posts import latest_posts
from wallglean.scratch import stage

# Matches sequences of letters and digits in any script, and single symbols such as emoji.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"

# Feature hashing keeps the model size independent of the vocabulary size.
WORD_BUCKETS = 1 << 18


def train_text_classifier(stored: DataFrame, output: str) -> Evaluation:
    """Train naive Bayes in a single pass on the labelled training split, and score all other posts that have text.

    Each prediction's `fold` is 'held_out' or 'unlabelled'. `output` must be a new folder.
    """
    fold = (
        when(~is_labelled(), "unlabelled")
        .when(is_held_out(col("id")), "held_out")
        .otherwise("training")
    )
    posts = stage(
        latest_posts(stored, "target", "text")
        .filter(col("text") != "")
        .select(
            "id_increment", fold.alias("fold"), "target", col("text").alias("input")
        )
    )
    stages = [
        RegexTokenizer(
            inputCol="input", outputCol="words", pattern=WORD_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(weightCol="weight"),
    ]
    is_training = col("fold") == "training"
    model = train_classifier(posts.filter(is_training), lit(""), stages, output)
    return evaluate(
        classify(
            model, posts.filter(~is_training), vector_to_array(col("probability"))[1]
        ),
        output,
    )
