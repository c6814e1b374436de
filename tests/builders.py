"""Test data builders. Rows are dicts, and omitted fields default to null."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wallglean.schemas import POSTS_SCHEMA
from wallglean.sources.inputs import SCHEMAS

START = datetime(2023, 12, 18, 23, 30, tzinfo=UTC)

POST_FIELDS = {
    field.name: field.dataType.simpleString().replace("bigint", "int64")
    for field in POSTS_SCHEMA
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def _arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, table_or_schema: str | StructType, rows: Iterable[dict]
) -> DataFrame:
    schema = (
        SCHEMAS[table_or_schema]
        if isinstance(table_or_schema, str)
        else table_or_schema
    )
    return spark.createDataFrame(_arrow_table(schema, rows), schema)


def write_file(path: Path, table_name: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(SCHEMAS[table_name], rows), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write every input table to `data_dir` as Parquet. Tables that are not provided are written empty."""
    for table_name in SCHEMAS:
        write_file(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return data_dir


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted with nulls first."""
    sorted_rows = sorted(
        df.select(*columns).collect(),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def read_files_recursively(directory: Path) -> dict[str, bytes]:
    """Return the contents of all files under `directory`, including hidden files, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in directory.rglob("*")
        if path.is_file()
    }


def make_group(
    domain: str,
    label: str | None = "photo",
    offset: int | None = 0,
    timestamp: int | None = None,
    **overrides,
):
    group = {"domain": domain, "type": label, "allow": True}
    return {
        **group,
        "saved_offset": offset,
        "last_post_timestamp": timestamp,
        **overrides,
    }


def link(photo_id: int, variant: object = 604) -> str:
    return f"https://img.example/{photo_id}/{variant}.jpg"


def photo(photo_id: int | None, widths: Sequence[int] = (604,)) -> dict:
    sizes = [
        {"height": width // 2, "width": width, "url": link(photo_id, width)}
        for width in widths
    ]
    return {"type": "photo", "photo": {"id": photo_id, "date": 5, "sizes": sizes}}


def post(post_id: int, date: int | None = None, **overrides) -> dict:
    """Build a post in the wall API format. `date` defaults to `post_id * 10`."""
    return {
        "id": post_id,
        "owner_id": -1,
        "from_id": -1,
        "date": post_id * 10 if date is None else date,
        **overrides,
    }


def make_wall(domain: str, dates: Sequence[int]) -> list[dict]:
    """Build one wall post per date, in the given order, with ids descending to 1."""
    return [
        post(len(dates) - index, date, domain=domain)
        for index, date in enumerate(dates)
    ]


def page(
    request_id: int,
    domain: str,
    content: list[dict] | str | None,
    offset: int = 0,
    **overrides,
) -> dict:
    """Build an archived API response from a list of posts or a raw response body."""
    body = (
        json.dumps({"response": {"items": content}})
        if isinstance(content, list)
        else content
    )
    request = {
        "request_id": request_id,
        "domain": domain,
        "page_offset": offset,
        "page_size": 5,
    }
    return {**request, "fetched_at": at(request_id), "body": body, **overrides}


def make_photo_list(*photo_ids: int) -> str:
    """Serialize photo attachments in the legacy single-quoted format."""
    return repr(
        [
            {"id": photo_id, "date": photo_id, "link": link(photo_id)}
            for photo_id in photo_ids
        ]
    )


def stored(number: int, *photo_ids: int, **overrides) -> dict:
    """Build a row of the posts table."""
    row = {"id_increment": number, "target": "photo", "domain": "a", **post(number)}
    return {**row, "attachments": make_photo_list(*photo_ids), **overrides}


def make_embedded_schema(fields: dict) -> dict:
    """Build an embedded schema from a mapping of field names to wire types. Nested dicts become structs."""
    field_schemas = (
        (
            make_embedded_schema(field_type)
            if isinstance(field_type, dict)
            else {"type": field_type}
        )
        for field_type in fields.values()
    )
    return {
        "type": "struct",
        "fields": [
            {**field_schema, "field": name}
            for name, field_schema in zip(fields, field_schemas)
        ],
    }


def envelope(schema: object, payload: object) -> str:
    return json.dumps(
        {"schema": schema, "payload": payload},
        separators=(",", ":"),
        ensure_ascii=False,
    )


def make_change_event(
    op: str | None,
    after: dict | None,
    before: dict | None = None,
    fields: dict = POST_FIELDS,
    **source,
) -> str:
    schema = make_embedded_schema(
        {"before": fields, "after": fields, "source": {"lsn": "int64"}, "op": "string"}
    )
    payload = {
        "before": before,
        "after": after,
        "source": source,
        "op": op,
        "ts_ms": 1000,
    }
    return envelope({**schema, "name": "Конверт"}, payload)


def make_change_record(
    offset: int,
    value: str | None,
    table: str = "posts",
    key: str | None = None,
    **overrides,
) -> dict:
    metadata = {
        "topic": f"dbserver1.public.{table}",
        "log_partition": 0,
        "log_offset": offset,
        "produced_at": at(offset),
    }
    message = {"key": key, "value": value}
    return {
        **metadata,
        **{name: text.encode() for name, text in message.items() if text is not None},
        **overrides,
    }


def inserted(number: int, *photo_ids: int, **overrides) -> dict:
    """Build the CDC insert record for `stored(number, ...)`."""
    return make_change_record(
        number,
        make_change_event("c", stored(number, *photo_ids, **overrides), lsn=number),
    )


def queued(
    number: int, photo_id: int, target: str | None = "photo", **overrides
) -> dict:
    """Build a manifest row."""
    row = {
        "id_increment": number,
        "target": target,
        "domain": "a",
        "id": photo_id,
        "link": link(photo_id),
    }
    return {**row, "batch_id": 0, "written_at": START, **overrides}


def make_jpeg(payload: object) -> bytes:
    """Build a fake JPEG by wrapping `payload` in JPEG start and end markers."""
    return b"\xff\xd8\xff" + str(payload).encode() + b"\xff\xd9"


def response(url: str, attempt: int = 1, status: int | None = 200, **overrides) -> dict:
    """Build an HTTP response row. The body defaults to a fake JPEG derived from the URL."""
    return {
        "link": url,
        "attempt": attempt,
        "requested_at": START,
        "status": status,
        "body": make_jpeg(url),
        **overrides,
    }


def make_image_file(path: str, content: bytes, seconds: float = 0) -> dict:
    return {"path": path, "content": content, "modified_at": at(seconds)}
