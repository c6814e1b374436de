"""Tests for decoding CDC records into typed rows and the manifest. The malformed records are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    POST_FIELDS,
    make_embedded_schema,
    envelope,
    make_change_event,
    read_files_recursively,
    create_dataframe,
    inserted,
    link,
    make_change_record,
    stored,
    values,
    write_file,
    write_tables,
)
from wallglean.functions.topics import POSTS_TOPIC
from wallglean.jobs.decode import (
    ManifestOutput,
    apply_change_log,
    build_manifest,
    route_tables,
)
from wallglean.operators.changes import validate_changes, filter_valid_changes
from wallglean.operators.decoding import decode_topic
from wallglean.operators.events import REJECTED_RECORDS_SCHEMA, split_envelopes
from wallglean.operators.manifest import validate_inserts, build_manifest_from_inserts
from wallglean.plans import changes, streams
from wallglean.schemas import CHANGE_RECORDS_SCHEMA, MANIFEST_SCHEMA, POSTS_SCHEMA
from wallglean.sources.tables import Table
from wallglean.wire_types import SchemaConflictError

# Hand-written so that a bug shared by the builders and the decoder cannot go undetected.
LITERAL_EVENT = """{
  "payload": {"op": "c", "before": null, "after": {"id_increment": 12, "domain": "a", "date": 1600000000,
    "attachments": "[{'id': 7, 'date': 7, 'link': 'https://img.example/7.jpg'}, {'id': 0}, {'id': 8}]"}},
  "schema": {"type": "struct", "fields": [{"field": "after", "type": "struct", "optional": true, "fields": [
    {"field": "id_increment", "type": "int32"}, {"field": "domain", "type": "string"},
    {"field": "date", "type": "int64"}, {"field": "attachments", "type": "string"}]}]}
}"""


def test_builds_manifest_from_literal_event(spark, tmp_path):
    log_path = write_file(
        tmp_path / "log.parquet",
        "change_records",
        [make_change_record(0, LITERAL_EVENT)],
    )
    assert values(
        build_manifest(spark, log_path, str(tmp_path / "out")), *MANIFEST_SCHEMA.names
    ) == [
        (12, None, "a", 1_600_000_000, 7, "https://img.example/7.jpg"),
        (12, None, "a", 1_600_000_000, 8, None),
    ]
    assert list((tmp_path / "out" / "posts").glob("part*.parquet"))


def test_invalid_records_are_quarantined_intact_and_rerun_is_idempotent(
    spark, tmp_path
):
    invalid_events = {
        "not_json": make_change_event("c", stored(1, 1))[:-1],
        "no_schema": envelope(None, {"op": "c", "after": stored(1, 1)}),
        "no_payload": envelope({}, []),
        "bad_op": make_change_event("C", stored(1, 1)),
        "no_image": make_change_event("d", stored(1, 1)),
        "bad_attachments": make_change_event(
            "c", stored(1, attachments="[{'id': 1}, {")
        ),
    }
    ignored_events = [
        None,
        "null",
        make_change_event("u", stored(2, 2)),
        make_change_event("r", stored(3, 3)),
        make_change_event("c", {"id_increment": 4}),
    ]
    records = [
        make_change_record(offset, value)
        for offset, value in enumerate([*invalid_events.values(), *ignored_events])
    ]
    records += [
        inserted(50, 5),
        inserted(50, 5),
        make_change_record(0, make_change_event("c", stored(6, 6)), "posts_archive"),
    ]
    log_path = write_file(tmp_path / "log.parquet", "change_records", records)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert values(build_manifest(spark, log_path, output_dir), "id") == [5, 5]
    rejects = values(
        ManifestOutput(spark, output_dir).rejects.read(), "reason", "value"
    )
    assert [(reason, value.decode()) for reason, value in rejects] == sorted(
        invalid_events.items()
    )
    assert values(
        build_manifest(spark, log_path, str(tmp_path / "all"), operations=["c", "r"]),
        "id",
    ) == [3, 5, 5]


def test_malformed_embedded_schemas_do_not_fail_job(spark, tmp_path):
    object_schemas = [
        {},
        {"fields": "[cut"},
        {"fields": [1, {"field": 2}]},
        {"fields": [{"field": "after", "type": []}]},
    ]
    string_schemas = ["{cut", json.dumps(make_embedded_schema({"after": POST_FIELDS}))]
    records = [
        make_change_record(
            offset, envelope(schema, {"op": "c", "after": stored(offset, offset)})
        )
        for offset, schema in enumerate(object_schemas + string_schemas, 1)
    ]
    log_path = write_file(tmp_path / "log.parquet", "change_records", records)
    output_dir = str(tmp_path / "out")
    assert values(
        build_manifest(spark, log_path, output_dir), "id_increment", "id"
    ) == [(n, n) for n in (1, 2, 3, 4)]
    assert values(ManifestOutput(spark, output_dir).rejects.read(), "reason") == [
        "no_schema"
    ] * len(string_schemas)


def test_duplicate_schema_key_uses_last_value(spark):
    duplicate_key_event = make_change_event("c", stored(0, 9))[:-1] + ',"schema":null}'
    records = [
        make_change_record(0, duplicate_key_event),
        *(inserted(offset, offset) for offset in range(1, 501)),
    ]
    validated_df = validate_inserts(create_dataframe(spark, "change_records", records))
    assert build_manifest_from_inserts(validated_df).count() == 500
    assert values(validated_df.dropna(subset="reason"), "log_offset", "reason") == [
        (0, "no_schema")
    ]


def test_handles_many_distinct_schemas(spark, tmp_path):
    def make_event_with_unique_schema(post_id: int) -> str:
        schema = make_embedded_schema(
            {
                "after": {"id_increment": "int32", "attachments": "string"},
                f"n{post_id}": "int16",
            }
        )
        return envelope(
            schema,
            {
                "op": "c",
                "after": {"id_increment": post_id, "attachments": '[{"id":1}]'},
            },
        )

    records = [
        make_change_record(offset, make_event_with_unique_schema(offset))
        for offset in range(20_000)
    ]
    data_dir = str(write_tables(tmp_path, change_records=records))
    for query in (
        changes.image_manifest,
        streams.cdc_manifest_stream,
        changes.cdc_decode,
    ):
        assert values(query(spark, data_dir), "id_increment") == list(range(20_000))
    assert values(changes.cdc_route_tables(spark, data_dir), "n_filled") == [20_000] * 2


def test_manifest_reflects_rewritten_and_new_log_files(spark, tmp_path):
    def write_log_and_get_manifest_ids(filename: str, *records: dict) -> list[int]:
        write_file(tmp_path / "log" / filename, "change_records", records)
        return values(build_manifest(spark, f"{tmp_path}/log", f"{tmp_path}/out"), "id")

    assert write_log_and_get_manifest_ids("a.parquet", inserted(1, 11)) == [11]
    assert write_log_and_get_manifest_ids(
        "a.parquet", inserted(1, 11), inserted(2, 22)
    ) == [11, 22]
    assert write_log_and_get_manifest_ids("b.parquet", inserted(3, 33)) == [11, 22, 33]
    assert write_log_and_get_manifest_ids("c.parquet", inserted(3, 33)) == [
        11,
        22,
        33,
        33,
    ]


def test_double_encoded_schema_and_payload_yield_null_name_and_op(spark):
    schema_and_payload = {"name": "x"}, {"op": "c"}
    events = [
        envelope(*schema_and_payload),
        f" {envelope(*schema_and_payload)}",
        envelope(*map(json.dumps, schema_and_payload)),
    ]
    split_df = split_envelopes(
        create_dataframe(
            spark,
            "change_records",
            (make_change_record(offset, event) for offset, event in enumerate(events)),
        )
    )
    assert values(split_df, "log_offset", "schema_name", "op") == [
        (0, "x", "c"),
        (1, "x", "c"),
        (2, None, None),
    ]


def test_routing_casts_nested_fields_preserves_case_and_drops_empty_structs(
    spark, tmp_path
):
    timestamp_type = "datetime64[ns]"
    epoch_nanos = 1_700_000_000 * 10**9
    fields = {
        "at": timestamp_type,
        "name": "string",
        "Name": "int32",
        "none": {"deep": {}},
        "in": {"at": timestamp_type, "AT": "int16"},
    }
    row = {
        "at": epoch_nanos,
        "name": "a",
        "Name": 7,
        "none": {"deep": {}},
        "in": {"at": epoch_nanos, "AT": 3},
    }
    records = [
        make_change_record(0, make_change_event("c", row, fields=fields)),
        make_change_record(
            1, make_change_event("c", row, fields={"in": {"AT": "int32"}})
        ),
    ]
    (routed_df,) = route_tables(
        create_dataframe(spark, "change_records", records), f"{tmp_path}/tables"
    ).values()
    expected_timestamp = datetime(2023, 11, 14, 22, 13, 20, tzinfo=UTC)
    assert routed_df.orderBy("Name").toArrow().to_pylist() == [
        {"at": None, "name": None, "Name": None, "in": {"at": None, "AT": 3}},
        {
            "at": expected_timestamp,
            "name": "a",
            "Name": 7,
            "in": {"at": expected_timestamp, "AT": 3},
        },
    ]
    profile_df = changes.cdc_route_tables(
        spark, str(write_tables(tmp_path, change_records=records))
    )
    assert values(profile_df.dropna(), "column_name", "max_number") == [
        ("Name", 7),
        ("in.AT", 3),
    ]


def test_decodes_row_images_despite_key_type_change_and_column_case_collision(
    spark, tmp_path
):
    value = make_change_event(
        "c", {"id": 1, "ID": 2}, fields={"id": "int64", "ID": "int64"}
    )
    keys = (
        envelope(make_embedded_schema({"id": key_type}), {"id": 1})
        for key_type in ("int64", "string")
    )
    data_dir = write_tables(
        tmp_path,
        change_records=[
            make_change_record(offset, value, key=key)
            for offset, key in enumerate(keys)
        ],
    )
    assert values(changes.cdc_decode(spark, str(data_dir)), "id") == [1, 1]


def test_each_event_is_decoded_with_its_own_schema(spark):
    old_fields = {"id": "int32"}
    new_fields = {
        "id": "int64",
        "rate": "float32",
        "seen": "datetime64[ns]",
        "by": {"day": "int16"},
    }
    row = {"id": 2**40, "rate": 0.5, "seen": 1_000_002_000, "by": {"day": 3}}
    records = [
        make_change_record(
            0,
            make_change_event("c", {"id": 1, "rate": 9}, fields=old_fields),
            key=envelope(None, "as text"),
        ),
        make_change_record(
            1,
            make_change_event("u", row, {"id": 2}, new_fields),
            key=envelope(make_embedded_schema({"id": "int64"}), {"id": 2}),
        ),
    ]
    decoded_df = decode_topic(
        create_dataframe(spark, "change_records", records), POSTS_TOPIC, with_keys=True
    )
    assert (
        dict(decoded_df.dtypes)["after"]
        == "struct<id:bigint,rate:float,seen:timestamp,by:struct<day:smallint>>"
    )
    first, second = decoded_df.orderBy("log_offset").toArrow().to_pylist()
    assert (first["key"], first["key_text"], first["before"]) == (None, "as text", None)
    assert first["after"] == {**dict.fromkeys(new_fields), "id": 1}
    assert (second["key"], second["key_text"], second["before"]["id"]) == (
        {"id": 2},
        None,
        2,
    )
    assert second["after"] == {**row, "seen": datetime(1970, 1, 1, 0, 0, 1, 2, UTC)}


def test_type_conflict_fails_routing_before_any_write(spark, tmp_path):
    records = [
        make_change_record(
            0, make_change_event("c", {"n": 1}, fields={"n": "int32"}), table
        )
        for table in ("fine", "stats")
    ]
    records.append(
        make_change_record(
            1, make_change_event("c", {"n": "x"}, fields={"n": "string"}), "stats"
        )
    )
    with pytest.raises(SchemaConflictError, match=r"stats\.n is declared both as"):
        route_tables(create_dataframe(spark, "change_records", records), str(tmp_path))
    assert read_files_recursively(tmp_path) == {}


def test_routing_is_idempotent(spark, tmp_path):
    records_df = create_dataframe(
        spark, "change_records", [inserted(1), inserted(1), inserted(2)]
    )
    route_tables(records_df, str(tmp_path))
    (posts_df,) = route_tables(records_df, str(tmp_path)).values()
    assert posts_df.columns == list(POST_FIELDS)
    assert values(posts_df, "id_increment") == [1, 2]


def test_apply_change_log_uses_commit_order_and_is_idempotent(spark, tmp_path):
    events = [
        make_change_event("u", stored(1, text="newer"), lsn=9),
        make_change_event("u", stored(1, text="sent again"), lsn=2),
        make_change_event("d", None, {"id_increment": 2}, lsn=3),
        make_change_event("c", stored(3, text="restored"), lsn=5),
        make_change_event("d", None, {"id_increment": 3}, lsn=4),
        "cut of",
    ]
    records_df = create_dataframe(
        spark,
        "change_records",
        (make_change_record(offset, value) for offset, value in enumerate(events)),
    )
    posts_table = Table(spark, f"{tmp_path}/posts", POSTS_SCHEMA)
    rejects_table = Table(spark, f"{tmp_path}/rejects", REJECTED_RECORDS_SCHEMA)
    posts_table.create(
        create_dataframe(
            spark,
            "posts",
            (stored(post_id, text=link(post_id)) for post_id in (1, 2, 3, 4)),
        )
    )
    for _ in range(2):
        result_df = apply_change_log(
            posts_table.read(), records_df, posts_table, rejects_table
        )
        assert values(result_df, "id_increment", "text") == [
            (1, "newer"),
            (3, "restored"),
            (4, link(4)),
        ]
    assert values(rejects_table.read(), "reason") == ["not_json"]
