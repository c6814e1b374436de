"""Strict JSON parsing."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from wallglean.functions.values import let
from wallglean.schemas import BOOLEAN, STRING, struct_of

# The field name is random so that input data cannot spoof it.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_json(
    text: Column, schema: StructType | ArrayType, *, single_quotes: bool = False
) -> Column:
    """Parse `text` as `schema` (a struct or array of structs); null unless it is exactly one complete such value.

    Plain `from_json` returns partial results for truncated input and ignores anything after the first value. To
    detect both, the input is wrapped in an array whose second and last element must be a sentinel. The parser reaches
    it only if the input is one well-formed value. The random field name stops input from spoofing the wrapper or the
    sentinel.

    A field of the wrong type becomes null and does not invalidate the record. The fast parser flags both type
    mismatches and malformed JSON as corrupt, so the few flagged records are reparsed without types to tell them apart.
    """
    schema_with_sentinel, sentinel_json = _add_sentinel(schema)
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), text.cast("string"), lit(f",{sentinel_json}]}}")
    )
    wrapper_schema = struct_of(
        **{_SENTINEL: ArrayType(schema_with_sentinel)}, complaint=STRING
    )
    options = {
        "columnNameOfCorruptRecord": "complaint",
        "allowSingleQuotes": str(single_quotes),
        "allowNonNumericNumbers": "false",
    }
    untyped = (
        from_json(wrapped_json, _with_string_leaves(wrapper_schema), options)
        if single_quotes
        else try_parse_json(wrapped_json)
    )
    wrapper = let(
        from_json(wrapped_json, wrapper_schema, options),
        lambda typed: when(typed["complaint"].isNull(), typed).otherwise(
            untyped.try_cast(wrapper_schema)
        ),
    )
    return let(wrapper, lambda wrapper: _extract_single_value(wrapper, schema))


def _add_sentinel(schema: StructType | ArrayType) -> tuple[DataType, str]:
    """Return `schema` with the sentinel field added, and a sentinel JSON value matching that schema."""
    if isinstance(schema, ArrayType):
        element_type, sentinel_json = _add_sentinel(schema.elementType)
        return ArrayType(element_type), f"[{sentinel_json}]"
    return struct_of(schema, **{_SENTINEL: BOOLEAN}), f'{{"{_SENTINEL}":true}}'


def _extract_single_value(wrapper: Column, schema: StructType | ArrayType) -> Column:
    value, sentinel = (get(wrapper[_SENTINEL], index) for index in (0, 1))
    if isinstance(schema, ArrayType):
        value = transform(value, lambda element: element.dropFields(_SENTINEL))
        sentinel = get(sentinel, 0)
    else:
        value = value.dropFields(_SENTINEL)
    return when(
        wrapper["complaint"].isNull()
        & (size(wrapper[_SENTINEL]) == 2)
        & sentinel[_SENTINEL],
        value,
    )


def _with_string_leaves(schema: DataType) -> DataType:
    if isinstance(schema, ArrayType):
        return ArrayType(_with_string_leaves(schema.elementType))
    if isinstance(schema, StructType):
        return struct_of(
            **{field.name: _with_string_leaves(field.dataType) for field in schema}
        )
    return STRING


def is_json_string(variant: Column) -> Column:
    return schema_of_variant(variant) == "STRING"


def is_json_number(variant: Column) -> Column:
    return schema_of_variant(variant).rlike("^(BIGINT|DOUBLE|DECIMAL)")
