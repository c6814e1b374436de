"""Helpers for comparing Spark results against DuckDB."""

import json
import math
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wallglean.plans.catalogue import Query, get_sql_statement
from wallglean.sources.inputs import SCHEMAS


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [
            repr(non_float_keys),
            [f"{value:.6e}" for value in row if isinstance(value, float)],
        ]

    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _normalize_json_columns(table: pa.Table, json_columns: Collection[str]) -> pa.Table:
    for name in json_columns:
        normalized = [
            json.dumps(json.loads(text)) if text and text[0] == "{" else text
            for text in table[name].to_pylist()
        ]
        table = table.set_column(
            table.column_names.index(name), name, pa.array(normalized, table[name].type)
        )
    return table


def assert_matches_sql(
    result_df: DataFrame,
    statement: str,
    data_dir: Path,
    json_columns: Collection[str] = (),
) -> None:
    """Assert that `result_df` and the DuckDB result have the same column names, types and rows.

    Row order is ignored, but duplicate counts must match. JSON objects in `json_columns` are compared by value,
    since the two engines escape characters differently.
    """
    actual, expected = (
        _normalize_json_columns(table, json_columns)
        for table in (result_df.toArrow(), run_sql(statement, data_dir))
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_query_matches_sql(spark: SparkSession, query: Query, data_dir: Path) -> None:
    result_df = query(spark, str(data_dir))
    json_columns = {"key_schema", "key_payload", "value_schema", "value_payload"} & set(
        result_df.columns
    )
    assert_matches_sql(result_df, get_sql_statement(query), data_dir, json_columns)
