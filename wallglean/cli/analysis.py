"""Subcommands that train models and run the named queries."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from wallglean.cli.options import Command, option, required_option
from wallglean.learning.from_images import FILES_PER_PART, train_image_classifier
from wallglean.learning.from_text import train_text_classifier
from wallglean.learning.likes import train_likes_model
from wallglean.plans.catalogue import discover_queries
from wallglean.sources.image_store import ImageStore
from wallglean.sources.inputs import read_input


def train(spark: SparkSession, arguments: Namespace) -> None:
    """Train a model, save it with its predictions, and show its metrics on the holdout set."""
    if arguments.model == "images":
        image_store = ImageStore(spark, arguments.input)
        if arguments.manifest:
            batches = image_store.files_of_in_parts(
                read_input(spark, arguments.manifest, "manifest_rows"), FILES_PER_PART
            )
        else:
            batches = image_store.read_in_parts(FILES_PER_PART)
        evaluation = train_image_classifier(spark, batches, arguments.output)
    elif arguments.model == "text":
        evaluation = train_text_classifier(
            read_input(spark, arguments.input, "posts"), arguments.output
        )
    else:
        evaluation = train_likes_model(
            read_input(spark, arguments.input, "wall_posts"), arguments.output
        )
    evaluation.report.show()


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a named query over a folder of exported tables."""
    result_df = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


COMMANDS = [
    Command(
        train,
        [
            option(
                "model",
                "labels from pixels, labels from text, or likes",
                choices=["images", "text", "likes"],
            ),
            required_option(
                "--input",
                "an image store, the posts table or a snapshot of the walls, to suit the model",
            ),
            required_option(
                "--output", "new folder for the model, its predictions and its report"
            ),
            option(
                "--manifest",
                "for images: use those in this manifest or ledger instead of listing the whole store",
            ),
        ],
    ),
    Command(
        query,
        [
            option(
                "name",
                "one of the queries below",
                choices=sorted(discover_queries()),
                metavar="name",
            ),
            required_option("--data", "folder with one <table>.parquet per table"),
            option(
                "--output",
                "new folder for the whole result; without it, the first rows are shown",
            ),
        ],
        epilog="\n".join(
            f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
            for name, query_fn in discover_queries().items()
        ),
    ),
]
