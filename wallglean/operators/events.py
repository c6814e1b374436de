"""Parse change data capture (CDC) records.

A record's key and value are JSON envelopes, `{"schema": ..., "payload": ...}`. A *tombstone* has no value. An *event*
has a value whose schema and payload are both objects. Callers specify the payload fields they need; the parser makes
a single pass and skips all other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    get_json_object,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from wallglean.functions.json_text import is_json_string, parse_json
from wallglean.functions.values import is_true, let, alias_columns
from wallglean.operators.keyed import with_column_no_pushdown
from wallglean.schemas import (
    EMPTY_STRUCT,
    CHANGE_RECORDS_SCHEMA,
    LOG_POSITION_COLUMNS,
    LONG,
    STRING,
    struct_of,
)

CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT_READ = "r"
OPERATIONS = (CREATE, UPDATE, DELETE, SNAPSHOT_READ)

# Commit metadata for a change; `lsn` gives the commit order.
SOURCE_SCHEMA = struct_of(lsn=LONG, txId=LONG, ts_ms=LONG)

# An embedded schema. Its field list can nest to any depth and is kept as a JSON string.
DECLARATION_SCHEMA = struct_of(fields=STRING)

# A field definition in an embedded schema.
DECLARED_FIELD_SCHEMA = struct_of(field=STRING, type=STRING)
INTEGER_WIRE_TYPES = ("int16", "int32", "int64")

# The field definitions in a value's schema, including the columns of its before and after images.
ENVELOPE_FIELDS_SCHEMA = ArrayType(
    struct_of(DECLARED_FIELD_SCHEMA, fields=ArrayType(DECLARED_FIELD_SCHEMA))
)

REJECTED_RECORDS_SCHEMA = struct_of(CHANGE_RECORDS_SCHEMA, reason=STRING)


def is_tombstone() -> Column:
    """Check whether a record is a tombstone, which marks a deleted row's key for log compaction."""
    return col("value").isNull() | (col("value") == lit(b"null"))


def is_event() -> Column:
    """Check whether a record parsed by `with_envelope` is an event."""
    return col("envelope.schema").isNotNull() & col("envelope.payload").isNotNull()


def find_field(fields: Column, name: Column | str) -> Column:
    """Return the definition of field `name` in `fields`, or null if it is missing."""
    return get(F.filter(fields, lambda field: field["field"] == name), 0)


def get_after_fields(fields: Column) -> Column:
    """Return the after image's (field, type) pairs from an `ENVELOPE_FIELDS_SCHEMA` column, or null if it is absent."""
    after = find_field(fields, "after")
    return when(after["type"] == "struct", coalesce(after["fields"], array()))


def filter_by_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.filter(col("topic") == topic)


def drop_tombstones(records: DataFrame) -> DataFrame:
    return records.filter(~is_tombstone())


def with_envelope(
    records: DataFrame, payload_type: DataType, schema_type: DataType = EMPTY_STRUCT
) -> DataFrame:
    """Add `envelope`: the value's schema and payload parsed as the given types, or null if it is not a JSON object.

    A field that does not match its type is null. `STRING` accepts any JSON value as text.
    """
    return with_column_no_pushdown(
        records,
        "envelope",
        parse_json(col("value"), struct_of(schema=schema_type, payload=payload_type)),
    )


def read_events(
    records: DataFrame, payload_type: StructType, schema_type: DataType = EMPTY_STRUCT
) -> DataFrame:
    """Return the events in `records`, replacing `value` with `schema` and one column per `payload_type` field."""
    events = with_envelope(drop_tombstones(records), payload_type, schema_type).filter(
        is_event()
    )
    return events.select(
        *events.drop("value", "envelope").columns,
        "envelope.schema",
        "envelope.payload.*",
    )


def with_operation(records: DataFrame) -> DataFrame:
    """Add `is_tombstone` and `op`, which is null unless the record is an event."""
    parsed = with_envelope(records, struct_of(op=STRING))
    return parsed.withColumns(
        {
            "is_tombstone": is_tombstone(),
            "op": when(is_event(), col("envelope.payload.op")),
        }
    )


def envelope_rejection_reason() -> Column:
    """Return the rejection reason for a record parsed by `with_envelope`, or null if it is a valid row change."""
    payload = col("envelope.payload")
    is_image_missing = when(
        payload["op"] == DELETE, payload["before"].isNull()
    ).otherwise(payload["after"].isNull())
    return (
        when(col("envelope").isNull(), "not_json")
        .when(col("envelope.schema").isNull(), "no_schema")
        .when(payload.isNull(), "no_payload")
        .when(~is_true(payload["op"].isin(*OPERATIONS)), "bad_op")
        .when(is_image_missing, "no_image")
    )


def keep_raw_columns_if(condition: Column) -> dict[str, Column]:
    """Keep `key` and `value` for quarantine where `condition` holds, and null them elsewhere to keep rows small."""
    return {name: when(condition, col(name)) for name in ("key", "value")}


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the distinct raw records that have a rejection `reason`."""
    return (
        validated.filter(col("reason").isNotNull())
        .select(REJECTED_RECORDS_SCHEMA.names)
        .distinct()
    )


def split_envelopes(records: DataFrame) -> DataFrame:
    """Drop tombstones and split each key and value into schema and payload JSON strings."""
    raw_envelope_schema = struct_of(schema=STRING, payload=STRING)
    envelopes = {"key": col("key"), "value": col("envelope")}
    json_columns = {
        f"{prefix}_{field}": envelope[field]
        for prefix, envelope in envelopes.items()
        for field in raw_envelope_schema.names
    }
    return (
        with_envelope(drop_tombstones(records), STRING, STRING)
        .withColumns(
            {
                "key": parse_json(col("key"), raw_envelope_schema),
                "names": _extract_schema_name_and_op(),
            }
        )
        .select(
            *LOG_POSITION_COLUMNS,
            *(column.alias(name) for name, column in json_columns.items()),
            *(
                column.isNotNull().alias(f"has_{name}")
                for name, column in json_columns.items()
            ),
            "names.*",
        )
    )


def _extract_schema_name_and_op() -> Column:
    """Extract `schema_name` and `op` from the split schema and payload if they reconstruct the value exactly.

    Otherwise reparse the value, since the schema or payload may be a string that only looks like JSON.
    """
    schema = col("envelope.schema")
    payload = col("envelope.payload")
    value = col("value").cast("string")
    reconstructed = concat(
        lit('{"schema":'), schema, lit(',"payload":'), payload, lit("}")
    )
    from_parts = alias_columns(
        schema_name=get_json_object(schema, "$.name"),
        op=get_json_object(payload, "$.op"),
    )
    from_value = let(
        parse_json(
            value,
            struct_of(schema=struct_of(name=STRING), payload=struct_of(op=STRING)),
        ),
        lambda parsed: struct(
            *alias_columns(
                schema_name=parsed["schema"]["name"], op=parsed["payload"]["op"]
            )
        ),
    )
    return when(reconstructed == value, struct(*from_parts)).otherwise(from_value)


def explode_key_fields(records: DataFrame) -> DataFrame:
    """Return one row per event and field in its key's embedded schema. A schemaless key produces one text row."""
    key_schema = struct_of(
        schema=struct_of(fields=ArrayType(DECLARED_FIELD_SCHEMA)), payload=VariantType()
    )
    events = read_events(records, struct_of(op=STRING))
    fields = with_column_no_pushdown(
        events, "parsed", parse_json(col("key"), key_schema)
    ).select(
        *LOG_POSITION_COLUMNS,
        "op",
        "parsed.payload",
        posexplode_outer("parsed.schema.fields").alias("field_no", "declared"),
    )
    has_schema = col("field_no").isNotNull()
    payload = col("payload")
    name = col("declared.field")
    wire_type = col("declared.type")
    value = payload.try_cast(MapType(STRING, STRING))[name]
    text_value = when(wire_type == "string", value).when(
        ~has_schema & is_json_string(payload), payload.cast("string")
    )
    return fields.select(
        *LOG_POSITION_COLUMNS,
        coalesce("field_no", lit(0)).alias("field_no"),
        has_schema.alias("has_key_schema"),
        name.alias("field_name"),
        wire_type.alias("wire_type"),
        when(wire_type.isin(*INTEGER_WIRE_TYPES), value.try_cast("bigint")).alias(
            "int_value"
        ),
        text_value.alias("text_value"),
        "op",
    ).distinct()
