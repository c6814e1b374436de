"""Queries over the CDC change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, transform

from wallglean.functions.files import byte_count
from wallglean.functions.topics import POSTS_TOPIC
from wallglean.jobs import decode, maintenance, publish
from wallglean.operators import changes, decoding, events, manifest
from wallglean.operators.groups import get_group_labels
from wallglean.reports import change_log, schema_history
from wallglean.schemas import (
    CHANGE_RECORDS_SCHEMA,
    LOG_POSITION_COLUMNS,
    INT,
    POSTS_SCHEMA,
    STRING,
    pick,
    struct_of,
)
from wallglean.scratch import scratch_path
from wallglean.sources.inputs import load, repartition_change_log
from wallglean.sources.tables import Table


def _load_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_change_log(load(spark, data_dir, "change_records"))


def image_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the download manifest, with one labelled row per photo of each newly inserted post."""
    return decode.build_manifest(
        spark, f"{data_dir}/change_records.parquet", scratch_path(spark, "manifest")
    )


def cdc_publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish posts as create events, then read back the parsed events with their declared field names and types."""
    log_table = Table(spark, scratch_path(spark, "log"), CHANGE_RECORDS_SCHEMA)
    publish.publish_posts(load(spark, data_dir, "posts"), log_table)
    schema = struct_of(fields=events.ENVELOPE_FIELDS_SCHEMA)
    events_df = events.read_events(
        repartition_change_log(log_table.read()),
        struct_of(after=POSTS_SCHEMA, op=STRING),
        schema,
    )
    after_fields = events.get_after_fields(col("schema.fields"))
    wire_fields = transform(
        after_fields, lambda field: concat_ws(":", field["field"], field["type"])
    )
    return events_df.select(
        "topic", "op", array_join(wire_fields, ",").alias("wire_fields"), "after.*"
    )


def cdc_publish_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and relabel posts, publish the resulting deletes and updates, and read back the parsed events."""
    original_df = load(spark, data_dir, "posts")
    posts_table = Table(spark, scratch_path(spark, "posts"), POSTS_SCHEMA)
    maintenance.compact_posts(original_df, posts_table)
    maintenance.relabel_posts(
        posts_table.read(),
        get_group_labels(load(spark, data_dir, "wall_groups")),
        posts_table,
    )
    log_table = Table(spark, scratch_path(spark, "log"), CHANGE_RECORDS_SCHEMA)
    publish.publish_revisions(original_df, posts_table.read(), log_table)
    row_schema = pick(POSTS_SCHEMA, "id_increment", "target")
    return events.read_events(
        repartition_change_log(log_table.read()),
        struct_of(before=row_schema, after=row_schema, op=STRING),
    ).select(
        "log_offset",
        "op",
        "before.id_increment",
        col("before.target").alias("old_target"),
        col("after.target").alias("new_target"),
    )


def cdc_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the key and value of each non-tombstone record into schema and payload strings."""
    return events.split_envelopes(_load_change_log(spark, data_dir))


def cdc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each topic's routing and record counts by type."""
    return change_log.summarize_topics(_load_change_log(spark, data_dir))


def cdc_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields declared in the embedded key and value schemas, with their Spark types."""
    return schema_history.build_field_catalogue(_load_change_log(spark, data_dir))


def cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the posts topic into typed before and after row images, across all schema versions."""
    row_schema = struct_of(POSTS_SCHEMA, comments_count=INT)
    return decoding.flatten_row_images(
        decoding.decode_topic(
            _load_change_log(spark, data_dir), POSTS_TOPIC, row_schema.names
        ),
        row_schema,
    )


def cdc_decode_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each event's key fields using its embedded key schema."""
    return events.explode_key_fields(_load_change_log(spark, data_dir))


def cdc_route_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed table per captured source table and profile the output columns."""
    tables = decode.route_tables(
        _load_change_log(spark, data_dir), scratch_path(spark, "captured")
    )
    return schema_history.profile_tables(spark, tables)


def cdc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that the manifest job cannot process and return their rejection reasons and sizes."""
    rejects_table = Table(
        spark, scratch_path(spark, "rejects"), events.REJECTED_RECORDS_SCHEMA
    )
    decode.quarantine_records(_load_change_log(spark, data_dir), rejects_table)
    return rejects_table.read().select(
        *LOG_POSITION_COLUMNS, "reason", byte_count(col("value")).alias("n_bytes")
    )


def cdc_apply_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log's creates, updates and deletes to the posts table and return the result."""
    posts_table = Table(spark, scratch_path(spark, "posts"), POSTS_SCHEMA)
    rejects_table = Table(
        spark, scratch_path(spark, "rejects"), events.REJECTED_RECORDS_SCHEMA
    )
    return decode.apply_change_log(
        load(spark, data_dir, "posts"),
        _load_change_log(spark, data_dir),
        posts_table,
        rejects_table,
    )


def cdc_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of post labels and engagement counts, versioned by commit."""
    history_df = changes.build_row_history(_load_change_log(spark, data_dir))
    return Table(spark, scratch_path(spark, "history")).replace(history_df)


def cdc_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each column changed by a post update."""
    return changes.find_changed_columns(_load_change_log(spark, data_dir))


def cdc_manifest_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current photo manifest, reflecting post edits, relabelling and deletions."""
    manifest_df = manifest.build_current_manifest(_load_change_log(spark, data_dir))
    return Table(spark, scratch_path(spark, "manifest")).replace(manifest_df)


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, removed columns and type changes between consecutive schema versions of each topic."""
    return schema_history.detect_schema_drift(_load_change_log(spark, data_dir))


def cdc_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition."""
    return change_log.find_offset_gaps(load(spark, data_dir, "change_records"))


def cdc_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events by database transaction, including the number of redelivered events."""
    return change_log.summarize_transactions(_load_change_log(spark, data_dir))


def cdc_cursor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's cursor history, flagging updates that moved the cursor backwards."""
    return change_log.build_cursor_history(_load_change_log(spark, data_dir))


def approx_cdc_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of commit-to-publish lag per topic and day."""
    return change_log.compute_publish_lag(_load_change_log(spark, data_dir))
