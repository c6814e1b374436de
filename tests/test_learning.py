"""Test that the models beat their baselines on held-out rows, avoid data leakage, and score edge cases."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, length

from tests.builders import (
    create_dataframe,
    make_image_file,
    make_jpeg,
    post,
    stored,
    values,
)
from wallglean.learning.from_images import (
    extract_image_features,
    train_image_classifier,
    compute_pixel_features,
)
from wallglean.learning.from_text import train_text_classifier
from wallglean.learning.likes import train_likes_model
from wallglean.scratch import get_scratch_root
from wallglean.sources.image_store import ImageStore
from wallglean.sources.inputs import load


def balanced_accuracy(report) -> float:
    assert values(report, "target") == ["painting", "photo"]
    assert sum(values(report, "n")) >= 500
    return sum(values(report, "accuracy")) / 2


def test_image_classifier_meets_accuracy_threshold(spark, data_root, tmp_path):
    evaluation = train_image_classifier(
        spark, [load(spark, str(data_root / "sf0.1"), "image_files")], str(tmp_path)
    )
    assert balanced_accuracy(evaluation.report) >= 0.7


def test_text_classifier_meets_accuracy_threshold(spark, data_root, tmp_path):
    evaluation = train_text_classifier(
        load(spark, str(data_root / "sf0.1"), "posts"), str(tmp_path)
    )
    assert balanced_accuracy(evaluation.report) >= 0.65


def test_likes_model_beats_baseline_rmse(spark, data_root, tmp_path):
    report = train_likes_model(
        load(spark, str(data_root / "sf0.1"), "wall_posts"), str(tmp_path)
    ).report.first()
    assert report["n"] >= 500
    assert report["rmse"] <= 0.6 * report["baseline_rmse"]


def test_undecodable_images_are_still_scored(spark, tmp_path):
    # These synthetic files look like JPEGs but cannot be decoded.
    paths = [
        "photo_2/img_5.jpg",
        "painting_2/img_010.jpg",
        "painting_2/img_1.jpg",
        "photo/img_15.jpg",
    ]
    files = create_dataframe(
        spark, "image_files", (make_image_file(path, make_jpeg(path)) for path in paths)
    )
    scores = dict(
        values(
            train_image_classifier(spark, [files], str(tmp_path)).predictions,
            "path",
            "p_painting",
        )
    )
    assert scores == pytest.approx(dict.fromkeys(paths[:2], 0.5))


def test_feature_extraction_is_independent_of_chunking_and_leaves_no_temp_images(
    spark, data_root
):
    files = load(spark, str(data_root / "sf0.001"), "image_files")
    photos = files.filter(
        col("path").rlike(r"^photo_2/img_\d+\.jpg$") & (length("content") > 0)
    )
    chunks = [photos.filter(crc32("path") % 3 == bucket) for bucket in range(3)]
    unchunked, chunked = (
        values(extract_image_features(spark, files), "path", "features")
        for files in ([photos], chunks)
    )
    assert unchunked == chunked and len(unchunked) == photos.count()
    assert not list(
        Path(get_scratch_root(spark).removeprefix("file:")).glob("*/_draft-*/*/*.jpg")
    )


def make_noisy_jpeg(
    spark, height: int, width: int, image_type: str, seed: int
) -> bytes:
    image_class = spark._jvm.java.awt.image.BufferedImage
    image = image_class(width, height, getattr(image_class, image_type))
    encoded = spark._jvm.java.io.ByteArrayOutputStream()
    for (y, x), colour in np.ndenumerate(
        np.random.default_rng(seed).integers(1 << 24, size=(height, width))
    ):
        image.setRGB(x, y, int(colour))
    spark._jvm.javax.imageio.ImageIO.write(image, "jpg", encoded)
    return bytes(encoded.toByteArray())


def test_in_memory_decoding_matches_spark_image_source(spark, tmp_path, monkeypatch):
    # The noise images and the corrupt file are synthetic test data.
    shapes = [
        (3, 5, "TYPE_INT_RGB"),
        (5, 3, "TYPE_INT_RGB"),
        (3, 5, "TYPE_BYTE_GRAY"),
    ] * 9
    contents = {
        f"img_{seed}.jpg": make_noisy_jpeg(spark, *shape, seed)
        for seed, shape in enumerate(shapes)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = {"photo_2/damaged.jpg": None}
    for (image,) in spark.read.format("image").load(str(tmp_path)).collect():
        pixels = np.frombuffer(image.data, np.uint8).reshape(
            image.height, image.width, -1
        )
        expected[f"photo_2/{Path(image.origin).name}"] = compute_pixel_features(
            pixels
        ).tolist()

    monkeypatch.setattr(
        ImageStore, "save", lambda *args: pytest.fail("images were written to files")
    )
    files = [
        make_image_file(f"photo_2/{name}", content)
        for name, content in (contents | {"damaged.jpg": make_jpeg(1)}).items()
    ]
    features = extract_image_features(
        spark, [create_dataframe(spark, "image_files", files + files[:2])]
    )
    assert values(features, "path", "features") == sorted(expected.items()) and len(
        expected
    ) == len(files)


def test_held_out_labels_never_affect_text_scores(spark, tmp_path):
    training_rows = [
        stored(1, target="painting", text="Холст, масло 🎨"),
        stored(2, target="photo", text="lens and film"),
    ]

    def train_and_score(label: str) -> dict[int, float]:
        scoring_rows = [
            stored(5, target=label, text="холст"),
            stored(6, target=None, text="холст"),
        ]
        scoring_rows += [
            stored(10, target=label, text="FILM"),
            stored(15, text="..."),
            stored(20, text=""),
        ]
        predictions = train_text_classifier(
            create_dataframe(spark, "posts", training_rows + scoring_rows),
            f"{tmp_path}/{label}",
        ).predictions
        return dict(values(predictions, "id_increment", "p_painting"))

    scores = train_and_score("photo")
    assert scores == train_and_score("painting")
    assert list(scores) == [5, 6, 10, 15]
    assert scores[5] == scores[6] > 0.5 > scores[10]


@pytest.mark.parametrize("n_training", [0, 1, 9])
def test_predictions_are_finite_and_independent_of_held_out_likes(
    spark, tmp_path, n_training
):
    def make_post(post_id: int, date: int, likes: int, domain: str) -> dict:
        return post(
            post_id,
            date,
            domain=domain,
            likes={"count": likes},
            views={"count": 10 * post_id},
        )

    def train_and_predict(likes: int) -> list[float]:
        rows = [
            make_post(post_id, 1, post_id, "a") for post_id in range(1, n_training + 1)
        ]
        rows += [
            make_post(20, 5, likes, "a"),
            make_post(21, -5, likes, "unseen"),
            post(22, 5, domain="a"),
        ]
        return values(
            train_likes_model(
                create_dataframe(spark, "wall_posts", rows), f"{tmp_path}/{likes}"
            ).predictions,
            "predicted",
        )

    predictions = train_and_predict(0)
    assert predictions == pytest.approx(train_and_predict(10**9))
    assert len(predictions) == 2 and all(map(math.isfinite, predictions))
