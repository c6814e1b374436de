"""Train the painting-vs-photo classifier on the collected images."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, coalesce, col, lit
from pyspark.sql.types import ArrayType

from wallglean.functions.files import parse_image_path, is_sound
from wallglean.learning.labels import (
    Evaluation,
    classify,
    evaluate,
    is_held_out,
    is_labelled,
    train_classifier,
)
from wallglean.learning.pixels import decode_image
from wallglean.schemas import DOUBLE, STRING, struct_of
from wallglean.scratch import scratch_path
from wallglean.session import get_shuffle_partitions
from wallglean.sources.tables import Table

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

# Mean, standard deviation and quantiles of seven planes: three colours, saturation, and contrast at three scales.
N_FEATURES = 7 * (2 + len(QUANTILES))
_FEATURES_SCHEMA = struct_of(path=STRING, features=ArrayType(DOUBLE))

# Large stores are decoded in chunks of about this many files to bound the size of each shuffle.
FILES_PER_PART = 1_000_000

# Small images of the same shape are featurized together, in stacks small enough to fit in the CPU cache.
PIXELS_PER_STACK = 1 << 13


def compute_pixel_features(pixels: np.ndarray) -> np.ndarray:
    """Compute size-independent colour and texture statistics for a height x width x channels image.

    For a stack of images, returns one row of statistics per image.
    """
    colours = (
        pixels[..., :3] if pixels.shape[-1] >= 3 else pixels[..., :1].repeat(3, axis=-1)
    )
    channels = np.ascontiguousarray(np.moveaxis(colours, -1, 0))
    blue, green, red = channels.astype(np.float32) / 255
    intensity = (blue + green + red) / 3
    contrasts = [
        np.sqrt(
            np.abs(intensity - np.roll(intensity, step, axis=-2))
            + np.abs(intensity - np.roll(intensity, step, axis=-1))
        )
        for step in (1, 2, 8)
    ]
    planes = [
        intensity,
        red - green,
        (red + green) / 2 - blue,
        np.ptp(channels, axis=0) / 255,
        *contrasts,
    ]
    values = np.stack(planes, axis=-3).reshape(*pixels.shape[:-3], len(planes), -1)
    values.sort()
    ranks = [round(quantile * (values.shape[-1] - 1)) for quantile in QUANTILES]
    quantiles = values[..., ranks].reshape(*pixels.shape[:-3], -1)
    return np.concatenate(
        [values.mean(axis=-1), values.std(axis=-1), quantiles], axis=-1
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        images, rows_by_shape, features = (
            batch["image"].to_pylist(),
            defaultdict(list),
            [None] * len(batch),
        )
        for row, image in enumerate(images):
            if image:
                rows_by_shape[
                    image["height"], image["width"], len(image["data"])
                ].append(row)
        for (height, width, _), same_shape_rows in rows_by_shape.items():
            for rows in batched(
                same_shape_rows, max(PIXELS_PER_STACK // (height * width), 1)
            ):
                stack = np.frombuffer(
                    b"".join(images[row]["data"] for row in rows), np.uint8
                )
                for row, feature_vector in zip(
                    rows,
                    compute_pixel_features(stack.reshape(len(rows), height, width, -1)),
                ):
                    features[row] = feature_vector
        yield pa.record_batch(
            {
                "path": batch["path"],
                "features": pa.array(features, pa.list_(pa.float64())),
            }
        )


def extract_image_features(
    spark: SparkSession, chunks: Iterable[DataFrame]
) -> DataFrame:
    """Return the `path` and `features` of each file in `chunks`; `features` is null if `content` cannot be decoded.

    Paths are deduplicated within each chunk. Pixels are decoded and featurized in one task, so they are never shuffled.
    """
    features = Table(spark, scratch_path(spark, "features"), _FEATURES_SCHEMA)
    for files in chunks:
        # Decoding is expensive relative to file size, so repartition to spread the files across all tasks.
        repartitioned = (
            files.select("path", "content")
            .repartition(get_shuffle_partitions(spark), "path")
            .dropDuplicates(["path"])
        )
        images = repartitioned.select(
            "path", decode_image(files.sparkSession, col("content")).alias("image")
        )
        features.append(images.mapInArrow(_featurize_batches, _FEATURES_SCHEMA))
    return features.read()


def _filter_usable_images(files: DataFrame) -> DataFrame:
    parsed = files.withColumns(parse_image_path(col("path")))
    return parsed.filter(
        (col("layout") == "main") & is_labelled() & is_sound(col("content"))
    )


def train_image_classifier(
    spark: SparkSession, chunks: Iterable[DataFrame], output: str
) -> Evaluation:
    """Train on pixel features of the downloader's valid paintings and photos, and score the held-out set.

    `chunks` yields a store's files, about `FILES_PER_PART` at a time. Files that cannot be decoded are excluded from
    training and scored as blank images. `output` must be a new folder.
    """
    zero_features = array_repeat(lit(0.0), N_FEATURES)
    images = (
        extract_image_features(spark, map(_filter_usable_images, chunks))
        .withColumns(parse_image_path(col("path")))
        .withColumn("input", array_to_vector(coalesce("features", zero_features)))
    )
    held_out = is_held_out(col("id"))
    # With so few features, logistic regression using Newton's method (IRLS) needs only a few passes over the data.
    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="input",
        weightCol="weight",
        regParam=1e-5,
        maxIter=10,
        tol=0.01,
    )
    model = train_classifier(
        images.filter(~held_out).dropna(),
        array_to_vector(zero_features),
        [regression],
        output,
    )
    scored = classify(
        model,
        images.filter(held_out).select("path", "target", "input"),
        col("prediction"),
    )
    return evaluate(scored, output)
