"""Jobs that consume a change log to build the download manifest, typed copies of captured tables and the posts table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wallglean.functions.topics import CDC_TOPIC_PREFIX, POSTS_TOPIC
from wallglean.operators.changes import (
    apply_changes,
    validate_changes,
    filter_valid_changes,
)
from wallglean.operators.decoding import UNTYPED_IMAGE, DeclaredFields, discover_fields
from wallglean.operators.events import (
    CREATE,
    DECLARATION_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    read_events,
    rejected_records,
)
from wallglean.operators.manifest import (
    build_catch_up_manifest,
    validate_inserts,
    build_manifest_from_inserts,
    reconcile,
)
from wallglean.schemas import LOG_POSITION_COLUMNS, struct_of
from wallglean.scratch import stage
from wallglean.session import clone_session
from wallglean.sources.inputs import read_input, repartition_change_log
from wallglean.sources.manifest_folder import ManifestFolder
from wallglean.sources.tables import Table, new_batch_name
from wallglean.wire_types import drop_empty_structs


class ManifestOutput:
    """Decoder sink that writes the manifest to `<root>/<table>` and invalid records to `<root>/rejected_records`."""

    def __init__(self, spark: SparkSession, root: str, topic: str = POSTS_TOPIC):
        self.topic = topic
        self.manifest = ManifestFolder.of_topic(spark, root, topic)
        self.rejects = Table(spark, f"{root}/rejected_records", REJECTED_RECORDS_SCHEMA)

    def write(self, validated: DataFrame, batch: str) -> DataFrame:
        """Idempotently write a cached or staged batch of `validate_inserts` output and return its manifest rows."""
        rows = build_manifest_from_inserts(validated)
        self.rejects.append(rejected_records(validated), batch)
        self.manifest.append(rows, batch)
        return rows


def build_manifest(
    spark: SparkSession,
    log_path: str,
    output: str,
    topic: str = POSTS_TOPIC,
    operations: Sequence[str] = (CREATE,),
) -> DataFrame:
    """Queue the photos of posts inserted in the change log at `log_path`, and return the stored manifest.

    Only rows missing from the manifest are appended, so the job is safe to rerun after log files are added or
    rewritten. Every run scans the full log; use `streaming.manifest` for a continuously growing log.
    """
    destination = ManifestOutput(spark, output, topic)
    validated = stage(
        validate_inserts(
            repartition_change_log(read_input(spark, log_path, "change_records")),
            topic,
            operations,
        )
    )
    destination.rejects.append_missing(
        rejected_records(validated), LOG_POSITION_COLUMNS
    )
    destination.manifest.top_up(build_manifest_from_inserts(validated))
    return destination.manifest.read()


def queue_missed_photos(
    posts: DataFrame, manifest: DataFrame, destination: ManifestFolder
) -> DataFrame:
    """Append the photos in `posts` that are missing from `manifest` to `destination`, and return all discrepancies."""
    discrepancies = stage(reconcile(posts, manifest))
    destination.append(build_catch_up_manifest(discrepancies), new_batch_name())
    return discrepancies.drop("domain", "timestamp")


def quarantine_records(
    records: DataFrame, rejects: Table, topic: str = POSTS_TOPIC
) -> None:
    """Append records that fail manifest validation to `rejects`, with their raw key, raw value and reason."""
    rejects.append_missing(
        rejected_records(validate_inserts(records, topic)), LOG_POSITION_COLUMNS
    )


def apply_change_log(
    snapshot: DataFrame,
    records: DataFrame,
    posts: Table,
    rejects: Table,
    topic: str = POSTS_TOPIC,
) -> DataFrame:
    """Apply a change log to `snapshot`, commit the result as the next version of `posts` and return it."""
    validated = stage(validate_changes(records, topic=topic))
    rejects.append_missing(rejected_records(validated), LOG_POSITION_COLUMNS)
    return posts.replace(apply_changes(snapshot, filter_valid_changes(validated)))


def route_tables(
    records: DataFrame, output: str, prefix: str = CDC_TOPIC_PREFIX
) -> dict[str, DataFrame]:
    """Write the after images of each topic `<prefix><name>` as the typed table `<output>/<name>`.

    The log is parsed once, into a scratch table partitioned by topic. All schemas are resolved before the first write,
    so a `SchemaConflictError` leaves every table unchanged. Returns the tables by name, read back in a case-sensitive
    session.
    """
    captured = records.filter(
        col("topic").rlike(rf"\A{re.escape(prefix)}[A-Za-z0-9_]+\z")
    )
    events = read_events(
        captured, struct_of(after=UNTYPED_IMAGE), DECLARATION_SCHEMA
    ).filter(col("after").isNotNull())
    case_sensitive_spark = clone_session(
        records.sparkSession, {"spark.sql.caseSensitive": "true"}
    )
    after_images, fields_by_topic = discover_fields(
        stage(
            events.drop("key", "produced_at"), ["topic"], read_in=case_sensitive_spark
        )
    )
    typed_tables = {}
    for topic, fields in sorted(fields_by_topic.items()):
        name = topic.removeprefix(prefix)
        typed_tables[name] = _build_typed_table(
            after_images.filter(col("topic") == topic), fields, name
        )
    return {
        name: Table(case_sensitive_spark, f"{output}/{name}").replace(df)
        for name, df in typed_tables.items()
        if df.columns
    }


def _build_typed_table(
    after_images: DataFrame, fields: DeclaredFields, name: str
) -> DataFrame:
    row = fields.typed(
        col("after"),
        col("schema"),
        drop_empty_structs(fields.merged(name, "after")),
        "after",
    )
    return (
        after_images.select(*LOG_POSITION_COLUMNS, row.alias("row"))
        .distinct()
        .select("row.*")
    )
