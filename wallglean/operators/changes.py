"""Change data capture (CDC) transformations for the posts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    map_zip_with,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import MapType, StructType, VariantType

from wallglean.functions.json_text import is_json_number
from wallglean.functions.topics import POSTS_TOPIC
from wallglean.functions.values import is_true
from wallglean.operators.events import (
    DELETE,
    SOURCE_SCHEMA,
    UPDATE,
    drop_tombstones,
    envelope_rejection_reason,
    filter_by_topic,
    keep_raw_columns_if,
    read_events,
    with_envelope,
)
from wallglean.operators.keyed import latest, anti_join
from wallglean.operators.ordering import Lead, PrecedingSum, scan_in_order
from wallglean.schemas import (
    CHANGE_RECORDS_SCHEMA,
    POSTS_SCHEMA,
    STRING,
    pick,
    struct_of,
)
from wallglean.scratch import stage

# Events can be redelivered at new offsets and in other log partitions, so order by commit position (LSN) first.
COMMIT_ORDER = ("lsn", "log_partition", "log_offset")


def validate_changes(
    records: DataFrame, schema: StructType = POSTS_SCHEMA, topic: str = POSTS_TOPIC
) -> DataFrame:
    """Parse the non-tombstone records of `topic` into row changes, setting a rejection `reason` on invalid ones.

    Each change has `op`, `lsn`, `commit_ms` and the after-image columns in `schema`. For deletes, `id_increment` is the
    only image column populated.
    """
    payload_schema = struct_of(
        before=pick(schema, "id_increment"),
        after=schema,
        source=SOURCE_SCHEMA,
        op=STRING,
    )
    payload = col("envelope.payload")
    after = when(payload["op"] != DELETE, payload["after"])
    row_id = when(payload["op"] == DELETE, payload["before"]["id_increment"]).otherwise(
        after["id_increment"]
    )
    return (
        with_envelope(drop_tombstones(filter_by_topic(records, topic)), payload_schema)
        .select(
            *CHANGE_RECORDS_SCHEMA.names,
            coalesce(
                envelope_rejection_reason(), when(row_id.isNull(), "no_row_id")
            ).alias("reason"),
            payload["op"].alias("op"),
            payload["source"]["lsn"].alias("lsn"),
            payload["source"]["ts_ms"].alias("commit_ms"),
            row_id.alias("id_increment"),
            *(
                after[name].alias(name)
                for name in schema.names
                if name != "id_increment"
            ),
        )
        .withColumns(keep_raw_columns_if(col("reason").isNotNull()))
    )


def filter_valid_changes(validated: DataFrame) -> DataFrame:
    """Keep the rows from `validate_changes` that have no rejection reason."""
    return validated.filter(col("reason").isNull()).drop(
        "topic", "produced_at", "key", "value", "reason"
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each row by commit order."""
    return latest(changes, ["id_increment"], COMMIT_ORDER)


def get_latest_live_rows(changes: DataFrame) -> DataFrame:
    """Return the latest image of each changed row, excluding rows whose latest change is a delete."""
    return last_changes(changes).filter(col("op") != DELETE)


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge `changes` into `snapshot`, applying each row's latest change as an upsert or delete."""
    unchanged = anti_join(snapshot, changes, ["id_increment"])
    return unchanged.unionByName(get_latest_live_rows(changes).select(snapshot.columns))


def build_row_history(
    records: DataFrame,
    tracked: tuple[str, ...] = ("target", "likes_count", "views_count"),
) -> DataFrame:
    """Build an SCD Type 2 history of posts: one row per version, with its `tracked` columns and validity interval."""
    changes = filter_valid_changes(
        validate_changes(records, pick(POSTS_SCHEMA, "id_increment", *tracked))
    )
    commits = stage(
        latest(
            changes.filter(col("lsn").isNotNull()),
            ["id_increment", "lsn"],
            COMMIT_ORDER,
        )
    )
    is_version = col("op") != DELETE
    ordered = scan_in_order(
        commits,
        ["id_increment"],
        ["lsn"],
        earlier_versions=PrecedingSum(is_version.cast("int")),
        next=Lead(struct("lsn", "commit_ms", "op")),
    )
    return ordered.filter(is_version).select(
        "id_increment",
        (col("earlier_versions") + 1).alias("version_no"),
        "op",
        col("lsn").alias("from_lsn"),
        col("next.lsn").alias("to_lsn"),
        col("commit_ms").alias("from_ms"),
        col("next.commit_ms").alias("to_ms"),
        col("next").isNull().alias("is_current"),
        col("next.op").alias("ended_by"),
        *tracked,
    )


def find_changed_columns(records: DataFrame, topic: str = POSTS_TOPIC) -> DataFrame:
    """Return one row per changed column in each update, regardless of the table's schema at the time."""
    image_type = MapType(STRING, VariantType())
    events = read_events(
        filter_by_topic(records, topic),
        struct_of(before=STRING, after=STRING, op=STRING),
    )
    updates = (
        events.filter(col("op") == UPDATE)
        .filter(col("before").startswith("{") & col("after").startswith("{"))
        .withColumns(
            {side: from_json(side, image_type) for side in ("before", "after")}
        )
    )
    pairs = map_zip_with(
        "before",
        "after",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    fields = updates.select(
        "log_partition",
        "log_offset",
        col("after")["id_increment"].try_cast("bigint").alias("id_increment"),
        explode(pairs).alias("column_name", "pair"),
    )

    def normalize_value(side: str) -> Column:
        value = col("pair")[side]
        is_number = is_true(is_json_number(value))
        return struct(
            when(~is_number, value.cast("string")).alias("text"),
            when(is_number, value.try_cast("double")).alias("number"),
            # Also compare as bigint, since adjacent 64-bit ids can round to the same double.
            when(is_number, value.try_cast("bigint")).alias("whole"),
        )

    return (
        fields.filter(~to_json("pair.old").eqNullSafe(to_json("pair.new")))
        .withColumns({side: normalize_value(side) for side in ("old", "new")})
        .filter(col("old") != col("new"))
        .select(
            "log_partition",
            "log_offset",
            "column_name",
            "id_increment",
            *(
                col(side)[kind].alias(f"{side}_{kind}")
                for kind in ("text", "number")
                for side in ("old", "new")
            ),
        )
        .distinct()
    )
