"""Parse wall API responses. A *valid page* is well-formed JSON with a possibly empty `response.items` array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from wallglean.functions.json_text import parse_json
from wallglean.operators.keyed import with_column_no_pushdown
from wallglean.schemas import (
    EMPTY_STRUCT,
    LONG,
    RAW_POST_SCHEMA,
    STRING,
    WALL_PAGES_SCHEMA,
    pick,
    struct_of,
)

# Substring of the API error message indicating that the access token must be renewed.
TOKEN_EXPIRED = "access_token has expired"

# The API returns at most 100 posts per request; a sync requests 5 by default.
MAX_PAGE_SIZE = 100
DEFAULT_PAGE_SIZE = 5

REJECTED_PAGES_SCHEMA = struct_of(WALL_PAGES_SCHEMA, reason=STRING, error_msg=STRING)


def validate_page_size(page_size: int) -> None:
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the page size must be from 1 to {MAX_PAGE_SIZE}, not {page_size}"
        )


def _array_size_or_zero(items: Column) -> Column:
    return coalesce(array_size(items), lit(0))


def parse_pages(
    pages: DataFrame, item_schema: StructType = RAW_POST_SCHEMA
) -> DataFrame:
    """Add `status`, `items`, `n_items`, `next_offset`, `wall_length` and `error_msg`. Supports streaming input.

    Only the post fields in `item_schema` are parsed. The status is 'items', 'exhausted' (a valid but empty page),
    'token_expired', 'error', 'malformed' or 'no_response'. A failed request does not advance `next_offset`.
    """
    schema = struct_of(
        response=struct_of(count=LONG, items=ArrayType(item_schema)),
        error=struct_of(error_msg=STRING),
    )
    items = col("answer.response.items")
    error = col("answer.error")
    status = (
        when(col("body").isNull(), "no_response")
        .when(_array_size_or_zero(items) > 0, "items")
        .when(items.isNotNull(), "exhausted")
        .when(error["error_msg"].contains(TOKEN_EXPIRED), "token_expired")
        .when(error.isNotNull(), "error")
        .otherwise("malformed")
    )
    return (
        with_column_no_pushdown(pages, "answer", parse_json(col("body"), schema))
        .withColumns(
            {
                "status": status,
                "items": items,
                "n_items": _array_size_or_zero(items),
                "next_offset": col("page_offset") + _array_size_or_zero(items),
                "wall_length": col("answer.response.count"),
                "error_msg": when(items.isNull(), error["error_msg"]),
            }
        )
        .drop("answer")
    )


def is_valid_page() -> Column:
    """Return whether a row from `parse_pages` is a valid page."""
    return col("status").isin("items", "exhausted")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Run `parse_pages` without parsing post fields, for callers that only need post counts."""
    return parse_pages(pages, EMPTY_STRUCT).drop("items")


def drop_valid_page_bodies(parsed: DataFrame) -> DataFrame:
    """Set `body` to null for valid pages to reduce row size. Invalid pages keep it for quarantine."""
    return parsed.withColumn("body", when(~is_valid_page(), col("body")))


def rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the invalid pages, with their status as `reason`."""
    return (
        parsed.filter(~is_valid_page())
        .withColumnRenamed("status", "reason")
        .select(REJECTED_PAGES_SCHEMA.names)
    )


def explode_page_items(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed pages into one row per post, with its fields as columns, `item_index` and wall position `pos`.

    With `keep_empty`, a page without posts produces one row in which all of these are null.
    """
    page_columns = parsed.drop("items").columns
    explode_fn = posexplode_outer if keep_empty else posexplode
    return parsed.select(
        *page_columns, explode_fn("items").alias("item_index", "item")
    ).select(
        *page_columns,
        "item_index",
        (col("page_offset") + col("item_index")).alias("pos"),
        "item.*",
    )


def summarise_page_posts(pages: DataFrame) -> DataFrame:
    """Summarise each post on the valid pages, including its position, text, attachment count and repost flag."""
    scalars = pick(RAW_POST_SCHEMA, "id", "owner_id", "date", "text")
    item_schema = struct_of(
        scalars,
        attachments=ArrayType(EMPTY_STRUCT),
        copy_history=ArrayType(EMPTY_STRUCT),
    )
    return explode_page_items(parse_pages(pages, item_schema)).select(
        "request_id",
        "pos",
        "domain",
        *scalars.names,
        _array_size_or_zero(col("attachments")).alias("n_attachments"),
        (_array_size_or_zero(col("copy_history")) > 0).alias("is_repost"),
    )
