"""Reports on the schemas embedded in the CDC log: declared fields and schema drift."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_sort,
    array_union,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    row_number,
    sha2,
    struct,
    udf,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from wallglean.functions.json_text import parse_json
from wallglean.operators.events import (
    DECLARATION_SCHEMA,
    ENVELOPE_FIELDS_SCHEMA,
    get_after_fields,
    find_field,
    read_events,
)
from wallglean.operators.keyed import union_by_name
from wallglean.schemas import (
    EMPTY_STRUCT,
    LOG_POSITION_COLUMNS,
    DOUBLE,
    LONG,
    STRING,
    struct_of,
)
from wallglean.scratch import stage
from wallglean.sources.tables import create_empty_df
from wallglean.wire_types import (
    SPARK_TYPES,
    get_declared_fields,
    iter_leaf_fields,
    parse_wire_schema,
)

# Fields of a record's value that hold CDC metadata rather than table data.
CDC_METADATA_FIELDS = ("source", "transaction")

COLUMN_PROFILE_SCHEMA = struct_of(
    table_name=STRING,
    column_name=STRING,
    spark_type=STRING,
    n_rows=LONG,
    n_filled=LONG,
    max_number=DOUBLE,
)


def _parse_leaf_fields(
    side: str, text: str | None
) -> list[tuple[str, str | None, str]]:
    excluded = CDC_METADATA_FIELDS if side == "value" else ()
    fields = (
        field
        for field in get_declared_fields(parse_wire_schema(text))
        if field["field"] not in excluded
    )
    return [
        (path, wire_type, SPARK_TYPES.get(wire_type, STRING).simpleString())
        for path, wire_type in dict.fromkeys(iter_leaf_fields(fields))
    ]


def build_field_catalogue(records: DataFrame) -> DataFrame:
    """List the leaf fields in each topic's key and value schemas, with event counts and first and last seen times.

    Events are first aggregated by schema hash, so the schema text is not shuffled with every event and the Python
    UDF that flattens nested structs processes each schema version once.
    """
    key_schema = parse_json(col("key"), struct_of(schema=DECLARATION_SCHEMA))["schema"]
    events = stage(
        read_events(records, EMPTY_STRUCT, DECLARATION_SCHEMA)
        .select(
            *LOG_POSITION_COLUMNS,
            "produced_at",
            key_schema.alias("key"),
            col("schema").alias("value"),
        )
        .withColumn(
            "version",
            struct(*(sha2(col(side)["fields"], 256) for side in ("key", "value"))),
        )
    )
    time_range_exprs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    versions = (
        events.select(*LOG_POSITION_COLUMNS, "produced_at", "version")
        .distinct()
        .withColumns(dict.fromkeys(["first_seen", "last_seen"], col("produced_at")))
        .groupBy("topic", "version")
        .agg(count("*").alias("n_events"), *time_range_exprs)
        .join(
            events.select("version", "key", "value")
            .distinct()
            .dropDuplicates(["version"]),
            "version",
        )
        .unpivot(
            ["topic", "n_events", "first_seen", "last_seen"],
            ["key", "value"],
            "side",
            "schema",
        )
        .filter(col("schema").isNotNull())
    )
    leaf_schema = struct_of(field_path=STRING, wire_type=STRING, spark_type=STRING)
    leaf_fields_udf = udf(_parse_leaf_fields, ArrayType(leaf_schema), useArrow=True)
    return (
        versions.select("*", inline(leaf_fields_udf("side", "schema.fields")))
        .groupBy("topic", "side", *leaf_schema.names)
        .agg(F.sum("n_events").alias("n_events"), *time_range_exprs)
    )


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Return the columns added, removed or retyped between consecutive schema versions of each captured table."""
    raw_schemas = (
        read_events(records, EMPTY_STRUCT, DECLARATION_SCHEMA)
        .groupBy("topic", "schema.fields")
        .agg(
            F.min(struct("produced_at", "log_partition", "log_offset")).alias(
                "earliest"
            )
        )
    )
    columns = array_sort(
        array_distinct(
            get_after_fields(parse_json(col("fields"), ENVELOPE_FIELDS_SCHEMA))
        )
    )
    versions = (
        raw_schemas.groupBy("topic", columns.alias("new"))
        .agg(F.min("earliest").alias("earliest"))
        .dropna()
    )

    # Window partitions stay small: one row per schema version.
    topic_window = Window.partitionBy("topic").orderBy("earliest")
    with_previous = versions.withColumns(
        {
            "version_no": row_number().over(topic_window),
            "old": coalesce(lag("new").over(topic_window), array()),
        }
    )
    removed = array_except("old", "new")
    added = array_except("new", "old")
    changed_fields = with_previous.withColumn(
        "field_name", explode(array_union(removed["field"], added["field"]))
    )
    old_field, new_field = (
        find_field(col(side), col("field_name")) for side in ("old", "new")
    )
    return changed_fields.select(
        "topic",
        "version_no",
        "field_name",
        when(old_field.isNull(), "added")
        .when(new_field.isNull(), "removed")
        .otherwise("retyped")
        .alias("change"),
        old_field["type"].alias("old_type"),
        new_field["type"].alias("new_type"),
        col("earliest.produced_at").alias("first_seen"),
    )


def _iter_leaf_columns(
    parent: Column, schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, Column, DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_columns(
                parent[field.name], field.dataType, f"{prefix}{field.name}."
            )
        else:
            yield prefix + field.name, parent[field.name], field.dataType


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    profiles = [
        struct(
            lit(table_name),
            lit(path),
            lit(data_type.simpleString()),
            count("*"),
            count(column),
            (F.max(column) if isinstance(data_type, NumericType) else lit(None)).cast(
                DOUBLE
            ),
        ).cast(COLUMN_PROFILE_SCHEMA)
        for path, column, data_type in _iter_leaf_columns(col("row"), df.schema)
    ]
    return (
        df.select(struct("*").alias("row"))
        .agg(array(*profiles).alias("all"))
        .select(inline("all"))
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and leaf column, with its type, row count, non-null count and maximum if numeric."""
    profiles = [_profile_table(table_name, df) for table_name, df in tables.items()]
    return (
        union_by_name(*profiles)
        if profiles
        else create_empty_df(spark, COLUMN_PROFILE_SCHEMA)
    )
