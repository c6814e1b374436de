"""Schemas of the tables that the jobs read and write. Dates stored as bigint are epoch seconds."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of `base_schemas`, followed by `fields` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def pick(schema: StructType, *field_names: str) -> StructType:
    """Return a struct with only the named fields of `schema`, in the order given."""
    return StructType([schema[name] for name in field_names])


# When parsing JSON, this schema distinguishes objects from other values and skips their contents.
EMPTY_STRUCT = struct_of()

GROUPS_SCHEMA = struct_of(
    domain=STRING,
    name=STRING,
    description=STRING,
    saved_offset=LONG,
    type=STRING,
    allow=BOOLEAN,
    last_post_timestamp=LONG,
)

CURSOR_UPDATES_SCHEMA = struct_of(
    update_id=LONG,
    domain=STRING,
    new_offset=LONG,
    new_timestamp=LONG,
    issued_at=TIMESTAMP,
)

PHOTO_SIZE_SCHEMA = struct_of(height=INT, width=INT, url=STRING)
ATTACHMENT_SCHEMA = struct_of(
    type=STRING, photo=struct_of(id=LONG, date=LONG, sizes=ArrayType(PHOTO_SIZE_SCHEMA))
)
COUNTER_SCHEMA = struct_of(count=LONG)

# A post as returned by the wall API. For a repost, the first entry of `copy_history` is the original post.
ORIGINAL_POST_SCHEMA = struct_of(
    id=LONG,
    from_id=LONG,
    owner_id=LONG,
    date=LONG,
    marked_as_ads=INT,
    is_favorite=BOOLEAN,
    post_type=STRING,
    text=STRING,
    attachments=ArrayType(ATTACHMENT_SCHEMA),
    post_source=STRING,
    likes=COUNTER_SCHEMA,
    views=COUNTER_SCHEMA,
    reposts=COUNTER_SCHEMA,
)
RAW_POST_SCHEMA = struct_of(
    ORIGINAL_POST_SCHEMA,
    is_pinned=BOOLEAN,
    copy_history=ArrayType(ORIGINAL_POST_SCHEMA),
)
WALL_POSTS_SCHEMA = struct_of(struct_of(domain=STRING), RAW_POST_SCHEMA)

WALL_PAGES_SCHEMA = struct_of(
    request_id=LONG,
    domain=STRING,
    page_offset=LONG,
    page_size=INT,
    fetched_at=TIMESTAMP,
    body=STRING,
)

POSTS_SCHEMA = struct_of(
    id_increment=LONG,
    target=STRING,
    domain=STRING,
    id=LONG,
    from_id=LONG,
    owner_id=LONG,
    date=LONG,
    marked_as_ads=STRING,
    is_favorite=STRING,
    post_type=STRING,
    text=STRING,
    attachments=STRING,
    post_source=STRING,
    repost_post_id_from=STRING,
    likes_count=DOUBLE,
    views_count=DOUBLE,
    reposts_count=DOUBLE,
)

# Natural key of a post; `id_increment` is the surrogate key of a stored row.
POST_KEY = ("domain", "owner_id", "id")
COUNTERS = ("likes", "views", "reposts")

# One element of the list serialized as a string in `posts.attachments`.
STORED_PHOTO_SCHEMA = struct_of(id=LONG, date=LONG, link=STRING, path=STRING)

CHANGE_RECORDS_SCHEMA = struct_of(
    topic=STRING,
    log_partition=INT,
    log_offset=LONG,
    produced_at=TIMESTAMP,
    key=BINARY,
    value=BINARY,
)

# Records with the same topic, partition and offset are duplicates.
LOG_POSITION_COLUMNS = ("topic", "log_partition", "log_offset")

# In the manifest, `id` is the photo id and `timestamp` is the post date.
MANIFEST_SCHEMA = struct_of(
    id_increment=LONG,
    target=STRING,
    domain=STRING,
    timestamp=LONG,
    id=LONG,
    link=STRING,
)
MANIFEST_ROWS_SCHEMA = struct_of(MANIFEST_SCHEMA, batch_id=LONG, written_at=TIMESTAMP)

# The image store has one file per label and photo.
IMAGE_KEY = ("target", "id")

IMAGE_RESPONSES_SCHEMA = struct_of(
    link=STRING,
    attempt=INT,
    requested_at=TIMESTAMP,
    status=INT,
    content_type=STRING,
    elapsed_ms=INT,
    body=BINARY,
)

IMAGE_FILES_SCHEMA = struct_of(path=STRING, modified_at=TIMESTAMP, content=BINARY)
