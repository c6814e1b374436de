"""Decode row images using the schemas embedded in their events.

Spark needs column types at planning time, but here they arrive with the data. The log is therefore parsed once into
untyped images, the executors flatten each distinct schema into its fields, and each field is cast to the type declared
by its own event. Only the distinct fields are collected to the driver, regardless of the number of schemas.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    timestamp_micros,
    udf,
    when,
)
from pyspark.sql.types import DataType, MapType, NumericType, StructField, StructType

from wallglean.functions.json_text import parse_json
from wallglean.functions.values import let
from wallglean.operators.events import (
    DECLARATION_SCHEMA,
    SOURCE_SCHEMA,
    find_field,
    filter_by_topic,
    read_events,
)
from wallglean.operators.keyed import join_lookup
from wallglean.schemas import LOG_POSITION_COLUMNS, LONG, STRING, TIMESTAMP, struct_of
from wallglean.scratch import stage
from wallglean.wire_types import (
    SPARK_TYPES,
    paths,
    parse_wire_schema,
    spark_type,
    merge_types,
)

# A row image before casting: every field is a string, and nested fields are JSON.
UNTYPED_IMAGE = MapType(STRING, STRING)

SIDES = ("before", "after")

Path = tuple[str, ...]


def _cast_from_text(text: Column, target_type: DataType) -> Column:
    if target_type == TIMESTAMP:
        microseconds = call_function("div", text.try_cast(LONG), lit(1000))
        return coalesce(timestamp_micros(microseconds), text.try_cast(TIMESTAMP))
    return text.try_cast(target_type)


def _cast_via_wire_type(
    text: Column, wire_type: Column, wire_types: Iterable[str], target_type: DataType
) -> Column:
    """Cast `text` to `target_type`, first casting to its `wire_type` if that is one of `wire_types`."""
    value = _cast_from_text(text, target_type)
    for name in (name for name in wire_types if SPARK_TYPES[name] != target_type):
        value = when(
            wire_type == name,
            _cast_from_text(text, SPARK_TYPES[name]).try_cast(target_type),
        ).otherwise(value)
    return value


def decode_columns(
    image: Column, declared_fields: Column, target_schema: StructType
) -> list[Column]:
    """Decode known flat columns of an untyped image using the event's `declared_fields`, without schema discovery.

    Undeclared fields are null. If `declared_fields` itself is null, fields are cast directly to their target types.
    """
    numeric_types = [
        name
        for name, data_type in SPARK_TYPES.items()
        if isinstance(data_type, NumericType)
    ]

    def decode_field(field: StructField) -> Column:
        def cast_value(declaration: Column) -> Column:
            wire_types = (
                numeric_types if isinstance(field.dataType, NumericType) else []
            )
            value = _cast_via_wire_type(
                image[field.name], declaration["type"], wire_types, field.dataType
            )
            return when(declaration.isNotNull() | declared_fields.isNull(), value)

        return let(find_field(declared_fields, field.name), cast_value).alias(
            field.name
        )

    return [decode_field(field) for field in target_schema]


@dataclass(frozen=True)
class DeclaredFields:
    """Wire types declared for each field path across a topic's schemas. Structs precede their nested fields."""

    wire_types: dict[Path, list[str]]

    def merged(self, label: str, *root: str) -> StructType:
        """Merge all versions of the struct at `root`. Raise `SchemaConflictError` naming `label` if they conflict."""
        merged = StructType()
        for path, wire_types in self.wire_types.items():
            for wire_type in wire_types if path[: len(root)] == root != path else []:
                nested_type = spark_type({"type": wire_type})
                for name in reversed(path[len(root) :]):
                    nested_type = StructType([StructField(name, nested_type)])
                merged = merge_types(merged, nested_type, label)
        return merged

    def typed(
        self,
        image: Column,
        declared_types: Column,
        target_schema: StructType,
        *root: str,
    ) -> Column:
        """Cast the untyped `image` at `root` to `target_schema`, using the event's `declared_types` map.

        Fields missing from the event's schema version are null. If that schema does not declare the image at all,
        fields are cast directly to their target types.
        """
        is_undeclared = (
            ~declared_types[json.dumps(root)].eqNullSafe("struct")
            if root
            else lit(False)
        )

        def make_decoder(schema: StructType, path: Path) -> Callable[[Column], Column]:
            def decode_struct(raw_values: Column) -> Column:
                fields = (
                    decode_field(raw_values[f.name], f.dataType, (*path, f.name)).alias(
                        f.name
                    )
                    for f in schema
                )
                return when(raw_values.isNotNull(), struct(*fields))

            return decode_struct

        def decode_field(text: Column, data_type: DataType, path: Path) -> Column:
            wire_type = declared_types[json.dumps(path)]
            if isinstance(data_type, StructType):
                value = let(
                    from_json(text, UNTYPED_IMAGE), make_decoder(data_type, path)
                )
            else:
                value = _cast_via_wire_type(
                    text, wire_type, self.wire_types.get(path, []), data_type
                )
            return when(wire_type.isNotNull() | is_undeclared, value)

        return make_decoder(target_schema, root)(image)


def discover_fields(
    events: DataFrame, column: str = "schema", roots: Collection[str] | None = SIDES
) -> tuple[DataFrame, dict[str, DeclaredFields]]:
    """Discover the fields declared by the schemas embedded in staged `events`.

    Return the events with the `DECLARATION_SCHEMA` struct in `column` replaced by a map from field path to wire type,
    along with the declared fields of each topic. Only fields under the top-level `roots` are included, or all fields if
    `roots` is None. Column order follows the largest schema.
    """

    def flatten_schema(fields: str | None) -> dict[str, str]:
        declared = paths(parse_wire_schema(fields))
        return {
            json.dumps(path): wire_type
            for path, wire_type in declared
            if roots is None or path[0] in roots
        }

    versioned = events.withColumn("version", sha2(col(column)["fields"], 256))
    flatten_udf = udf(flatten_schema, MapType(STRING, STRING), useArrow=True)
    versions = stage(
        events.select("topic", col(column)["fields"].alias("fields"))
        .distinct()
        .select(
            "topic",
            sha2("fields", 256).alias("version"),
            flatten_udf("fields").alias(column),
        )
    )
    rank = struct((-size(column)).alias("size"), "version")
    distinct_fields = (
        versions.select("topic", rank.alias("rank"), posexplode(column))
        .groupBy("topic", "key", "value")
        .agg(F.min(struct("rank", "pos")).alias("order"))
    )
    by_topic = defaultdict(lambda: DeclaredFields({}))
    for topic, path, wire_type, _ in sorted(
        distinct_fields.collect(), key=lambda row: row["order"]
    ):
        by_topic[topic].wire_types.setdefault(tuple(json.loads(path)), []).append(
            wire_type
        )
    return (
        join_lookup(
            versioned.drop(column), versions, ["topic", "version"], "left"
        ).drop("version"),
        by_topic,
    )


def decode_topic(
    records: DataFrame,
    topic: str,
    columns: Collection[str] | None = None,
    *,
    with_keys: bool = False,
) -> DataFrame:
    """Decode `topic` into one row per distinct event, with `before`, `after`, `source`, `op` and `ts_ms`.

    Both images are structs of the columns declared by any schema version, at their widest types, limited to `columns`
    if given. `with_keys` adds `key`, a struct decoded the same way, and `key_text`, the payload of a schemaless key.
    """
    payload_schema = struct_of(
        before=UNTYPED_IMAGE,
        after=UNTYPED_IMAGE,
        source=SOURCE_SCHEMA,
        op=STRING,
        ts_ms=LONG,
    )
    parsed = read_events(
        filter_by_topic(records, topic), payload_schema, DECLARATION_SCHEMA
    )
    events, by_topic = discover_fields(
        stage(_with_split_keys(parsed) if with_keys else parsed.drop("key"))
    )
    fields = by_topic[topic]
    row_type = merge_types(
        fields.merged(topic, "after"), fields.merged(topic, "before"), topic
    )
    target_schema = StructType(
        [field for field in row_type if columns is None or field.name in columns]
    )
    images = (
        fields.typed(col(side), col("schema"), target_schema, side).alias(side)
        for side in SIDES
    )
    if with_keys:
        events = _with_typed_keys(events, topic)
    key_columns = ["key", "key_text"] if with_keys else []
    return events.select(
        *LOG_POSITION_COLUMNS, *key_columns, *images, "source", "op", "ts_ms"
    ).distinct()


def _with_split_keys(events: DataFrame) -> DataFrame:
    parsed = events.withColumn(
        "key",
        parse_json(col("key"), struct_of(schema=DECLARATION_SCHEMA, payload=STRING)),
    )
    schema = col("key.schema")
    payload = col("key.payload")
    untyped = when(schema.isNotNull(), from_json(payload, UNTYPED_IMAGE))
    return parsed.withColumns(
        {
            "key_schema": schema,
            "key": untyped,
            "key_text": when(schema.isNull(), payload),
        }
    )


def _with_typed_keys(events: DataFrame, topic: str) -> DataFrame:
    events, by_topic = discover_fields(events, "key_schema", roots=None)
    fields = by_topic[topic]
    key_type = fields.merged(f"the key of {topic}")
    return events.withColumn(
        "key", fields.typed(col("key"), col("key_schema"), key_type)
    )


def flatten_row_images(
    decoded: DataFrame, schema: StructType, keep_cols: Sequence[str] = ("op", "ts_ms")
) -> DataFrame:
    """Return one row per non-null image, flattened to `schema`. Columns missing from every schema version are null."""
    available = decoded.schema["after"].dataType.names
    sides = array(
        *(struct(lit(side).alias("side"), col(side).alias("image")) for side in SIDES)
    )
    fields = (
        (col("image")[field.name] if field.name in available else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    )
    return (
        decoded.select(*LOG_POSITION_COLUMNS, *keep_cols, inline(sides))
        .filter(col("image").isNotNull())
        .select(*LOG_POSITION_COLUMNS, "side", *keep_cols, *fields)
    )
