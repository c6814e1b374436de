"""Tests for versioned tables and scratch space."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5, raise_error, when

from tests.builders import read_files_recursively, create_dataframe, values
from wallglean import scratch
from wallglean.operators.keyed import latest
from wallglean.schemas import LONG, POSTS_SCHEMA, STRING, struct_of
from wallglean.sources.tables import KeyedTable, Table

KEY_NUMBER_SCHEMA = struct_of(key=STRING, number=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), KEY_NUMBER_SCHEMA)


@pytest.fixture
def pairs(spark):
    return lambda **numbers: create_dataframe(
        spark,
        KEY_NUMBER_SCHEMA,
        ({"key": key, "number": number} for key, number in numbers.items()),
    )


def test_rows_are_appended_by_column_name(table, pairs):
    table.append(pairs(a=1))
    table.append(
        pairs(b=2).select(
            lit("ignored").alias("extra"), col("number").cast("int"), "key"
        )
    )
    assert values(table.read(), "key", "number") == [("a", 1), ("b", 2)]


def test_empty_batch_writes_nothing(table, pairs, tmp_path):
    assert not table.append(pairs())
    assert read_files_recursively(tmp_path) == {}
    assert table.read().isEmpty()


def test_named_batch_append_is_idempotent_across_versions(table, pairs):
    assert table.append(pairs(a=1), "first")
    table.replace(table.read())
    assert not table.append(pairs(a=1), "first")
    assert values(table.read(), "key") == ["a"]


def test_failed_replace_preserves_previous_version(spark, table, pairs, tmp_path):
    table.create(pairs(a=1))
    files_before = read_files_recursively(tmp_path)
    failing_key = when(col("id") < 7, "fine").otherwise(
        raise_error("the last task fails")
    )
    with pytest.raises(PySparkException, match="the last task fails"):
        table.replace(
            spark.range(8, numPartitions=8).select(
                failing_key.alias("key"), col("id").alias("number")
            )
        )
    assert read_files_recursively(tmp_path) == files_before


def test_uncommitted_files_from_killed_writer_are_ignored(table, pairs, tmp_path):
    table.create(pairs(a=1))
    pairs(b=2).write.parquet(str(tmp_path / "_draft-0" / "v000000002" / "base"))
    assert values(table.read(), "key") == ["a"]
    assert values(table.replace(pairs(c=3)), "key") == ["c"]


def test_reads_are_snapshot_isolated_and_exclude_audit_columns(table, pairs):
    table.create(pairs(a=1))
    snapshot_df = table.read()
    audit_df = table.replace(
        pairs(b=2).withColumn("action", lit("inserted")), notes=["action"]
    )
    assert values(audit_df, "key", "action") == [("b", "inserted")]
    assert values(snapshot_df, "key") == ["a"]
    assert table.read().columns == KEY_NUMBER_SCHEMA.names


def test_keyed_table_compaction_preserves_rows(table, pairs):
    keyed_table = KeyedTable(
        table, partial(latest, keys=["key"], order=["number"]), compact_after=3
    )
    for batch_id, batch_df in enumerate(
        [pairs(a=1, b=5), pairs(a=2), pairs(b=4, c=1), pairs(c=2)]
    ):
        keyed_table.upsert(batch_df, f"update-{batch_id}")
    assert table.batches() == ["base", "update-3"]
    assert values(keyed_table.read(), "key", "number") == [("a", 2), ("b", 5), ("c", 2)]


def test_large_keyed_table_is_not_rewritten_for_small_updates(spark, table, pairs):
    table.create(
        spark.range(20_000).select(
            md5(col("id").cast("string")).alias("key"), lit(0).alias("number")
        )
    )
    KeyedTable(
        table, partial(latest, keys=["key"], order=["number"]), compact_after=2
    ).upsert(pairs(a=1), "update")
    assert len(table.versions()) == 1


def test_scratch_tables_use_configured_checkpoint_dir(pairs, tmp_path, configure):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    (tmp_path / "foreign").write_text("not ours")
    with scratch.staged(pairs(a=1)) as staged_df:
        assert values(staged_df, "key") == ["a"]
        assert all(str(tmp_path) in file for file in staged_df.inputFiles())
    assert list(read_files_recursively(tmp_path)) == ["foreign"]


def test_scratch_tables_from_previous_iterations_are_deleted(
    pairs, tmp_path, configure
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    checkpointer = scratch.IterationCheckpointer()
    df = pairs(a=0)
    for _ in range(3):
        with scratch.scratch_scope(df.sparkSession):
            df = checkpointer.stage(
                scratch.stage(df).withColumn("number", col("number") + 1)
            )
    assert values(df, "number") == [3]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(session)
