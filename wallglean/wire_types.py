"""Conversion between the wire schemas embedded in change events and Spark types."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

from pyspark.sql.types import DataType, FloatType, ShortType, StructField, StructType

from wallglean.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP

# Wire types and the Spark types they decode to. Unknown wire types fall back to string.
SPARK_TYPES: dict[str, DataType] = {
    "int16": ShortType(),
    "int32": INT,
    "int64": LONG,
    "float32": FloatType(),
    "float64": DOUBLE,
    "double": DOUBLE,
    "boolean": BOOLEAN,
    "datetime64[ns]": TIMESTAMP,
    "string": STRING,
}
_WIRE_TYPES = {spark_type: wire_type for wire_type, spark_type in SPARK_TYPES.items()}
_INTEGER_WIDTHS = [ShortType(), INT, LONG]


class SchemaConflictError(ValueError):
    """Raised when a column's types in two schema versions cannot be widened to a common type."""


def parse_wire_schema(fields_json: str | None) -> dict:
    """Parse a JSON list of fields into a struct wire schema. Any other input gives a schema with no declared fields."""
    try:
        return {"type": "struct", "fields": json.loads(fields_json or "[]")}
    except ValueError:
        return {"type": "struct"}


def get_declared_fields(wire_schema: dict) -> list[dict]:
    """Return a struct schema's named fields. Schemas come from the input data, so malformed entries are skipped."""
    fields = wire_schema.get("fields")
    if not isinstance(fields, list):
        return []
    return [
        field
        for field in fields
        if isinstance(field, dict) and isinstance(field.get("field"), str)
    ]


def spark_type(wire_schema: dict) -> DataType:
    """Recursively convert a field's wire schema to a Spark type."""
    if wire_schema.get("type") == "struct":
        return to_struct_type(wire_schema)
    return SPARK_TYPES.get(str(wire_schema.get("type")), STRING)


def to_struct_type(wire_schema: dict) -> StructType:
    """Convert a struct wire schema to a Spark `StructType`."""
    return StructType(
        [
            StructField(field["field"], spark_type(field))
            for field in get_declared_fields(wire_schema)
        ]
    )


def iter_leaf_fields(
    fields: Iterable[dict], prefix: str = ""
) -> Iterator[tuple[str, str | None]]:
    """Yield the dotted path and wire type of every non-struct field."""
    for field in fields:
        path = prefix + field["field"]
        wire_type = field.get("type")
        if wire_type == "struct":
            yield from iter_leaf_fields(get_declared_fields(field), f"{path}.")
        else:
            yield path, None if wire_type is None else str(wire_type)


def paths(
    wire_schema: dict, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield each field's path tuple and wire type, parents before children. Unknown types are reported as 'string'."""
    for name, field in {
        field["field"]: field for field in get_declared_fields(wire_schema)
    }.items():
        wire_type = str(field.get("type"))
        yield (*prefix, name), (
            wire_type if wire_type in (*SPARK_TYPES, "struct") else "string"
        )
        if wire_type == "struct":
            yield from paths(field, (*prefix, name))


def drop_empty_structs(schema: StructType) -> StructType:
    """Recursively remove empty struct fields from `schema`, since Parquet cannot store them."""
    field_types = ((field.name, field.dataType) for field in schema)
    pruned = (
        (
            name,
            (
                drop_empty_structs(data_type)
                if isinstance(data_type, StructType)
                else data_type
            ),
        )
        for name, data_type in field_types
    )
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in pruned
            if data_type != StructType()
        ]
    )


def to_wire_schema(data_type: DataType) -> dict:
    """Convert `data_type` to a wire schema that round-trips through `spark_type`."""
    if isinstance(data_type, StructType):
        fields = [
            {
                **to_wire_schema(field.dataType),
                "optional": field.nullable,
                "field": field.name,
            }
            for field in data_type
        ]
        return {"type": "struct", "fields": fields}
    if data_type not in _WIRE_TYPES:
        raise ValueError(f"{data_type.simpleString()} has no wire type")
    return {"type": _WIRE_TYPES[data_type]}


def merge_types(left: DataType, right: DataType, path: str) -> DataType:
    """Return a common type by widening integers and merging struct fields. `path` is used in error messages."""
    if left == right:
        return left
    if left in _INTEGER_WIDTHS and right in _INTEGER_WIDTHS:
        return max(left, right, key=_INTEGER_WIDTHS.index)
    if isinstance(left, StructType) and isinstance(right, StructType):
        merged = {field.name: field.dataType for field in left}
        for field in right:
            merged[field.name] = merge_types(
                merged.get(field.name, field.dataType),
                field.dataType,
                f"{path}.{field.name}",
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in merged.items()]
        )
    raise SchemaConflictError(
        f"{path} is declared both as {left.simpleString()} and as {right.simpleString()}"
    )
