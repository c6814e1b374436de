"""Readers that load inputs with their declared schemas."""

from __future__ import annotations

import math
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wallglean import schemas
from wallglean.sources.tables import Table

SCHEMAS = {
    "wall_groups": schemas.GROUPS_SCHEMA,
    "wall_posts": schemas.WALL_POSTS_SCHEMA,
    "wall_pages": schemas.WALL_PAGES_SCHEMA,
    "posts": schemas.POSTS_SCHEMA,
    "cursor_updates": schemas.CURSOR_UPDATES_SCHEMA,
    "change_records": schemas.CHANGE_RECORDS_SCHEMA,
    "manifest_rows": schemas.MANIFEST_ROWS_SCHEMA,
    "image_responses": schemas.IMAGE_RESPONSES_SCHEMA,
    "image_files": schemas.IMAGE_FILES_SCHEMA,
}

# Typical size of a Parquet row group.
ROW_GROUP_BYTES = 128 << 20


def read_input(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read `path` using the schema registered as `schema_name` in `SCHEMAS`.

    The input can be Parquet data, a `Table` written by a job, or JSON Lines if the path ends in `.jsonl`.
    """
    reader = spark.read.schema(SCHEMAS[schema_name])
    table = Table(spark, path, SCHEMAS[schema_name])
    if path.endswith(".jsonl"):
        return reader.json(path, mode="FAILFAST")
    return table.read() if table.exists() else reader.parquet(path)


def read_input_stream(
    spark: SparkSession, path: str, schema_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` recursively, oldest first, using the named schema from `SCHEMAS`."""
    reader = spark.readStream.schema(SCHEMAS[schema_name]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted input file paths, fetched in one JVM call because `inputFiles` makes one call per file."""
    uris = df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    )
    return sorted(unquote(uri) for uri in uris.split("\n") if uri)


def repartition_change_log(records_df: DataFrame) -> DataFrame:
    """Repartition a change record scan across all cores if it has too few row groups to use half of them.

    A row group cannot be split across tasks, and parsing its JSON can take minutes. Only the partitioning changes.
    """
    n_cores = records_df.sparkSession.sparkContext.defaultParallelism
    n_bytes = records_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    estimated_row_groups = (
        len(list_input_files(records_df)) + n_bytes // ROW_GROUP_BYTES
    )
    return (
        records_df.repartition(n_cores, *schemas.LOG_POSITION_COLUMNS)
        if 2 * estimated_row_groups < n_cores
        else records_df
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from a folder of exported tables."""
    return read_input(spark, f"{data_dir}/{table_name}.parquet", table_name)


def load_in_chunks(
    spark: SparkSession, data_dir: str, table_name: str, rows_per_chunk: int
) -> Iterator[DataFrame]:
    """Load an exported table in chunks of about `rows_per_chunk` rows. Each file belongs to exactly one chunk."""
    table_df = load(spark, data_dir, table_name)
    files = list_input_files(table_df)
    n_chunks = min(math.ceil(table_df.count() / rows_per_chunk), len(files))
    return (
        spark.read.schema(table_df.schema).parquet(*files[chunk_index::n_chunks])
        for chunk_index in range(n_chunks)
    )
