"""Tests that the core operators stay exact and distribute work under skew, with a third of the rows on one key."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.builders import create_dataframe, values
from wallglean.operators import keyed
from wallglean.operators.keyed import latest, join_lookup, sift, within, anti_join
from wallglean.operators.ordering import (
    Lead,
    PrecedingMin,
    Lag,
    PrecedingSum,
    assign_sequential_ids,
    position,
    scan_in_order,
)
from wallglean.operators.quantiles import exact_percentile
from wallglean.schemas import LONG, STRING, struct_of

N_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 'hot', a sixth null, and the rest form small groups."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 2000).cast("string")
    )
    value = when(row_id % 7 != 0, pmod(xxhash64(row_id), lit(1000)))
    return spark.range(N_ROWS, numPartitions=8).withColumns(
        {"key": key, "value": value}
    )


@pytest.mark.parametrize("by", [["key"], []], ids=["per key", "all rows"])
def test_scans_match_native_window_functions(rows, by):
    value = col("value")
    window = Window.partitionBy(*by).orderBy("value", desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    nullable_id = when(col("id") % 2 == 0, col("id"))
    expected_df = rows.withColumns(
        {
            "place": row_number().over(window) - 1,
            "total": coalesce(F.sum(value).over(preceding_window), lit(0)),
            "least": F.min(nullable_id).over(preceding_window),
            "before": lag(nullable_id).over(window),
            "after": lead(nullable_id).over(window),
        }
    )
    scans = {
        "total": PrecedingSum(value),
        "least": PrecedingMin(nullable_id),
        "before": Lag(nullable_id),
    }
    scanned_df = scan_in_order(
        rows,
        by,
        ["value", -col("id")],
        place=position(),
        after=Lead(nullable_id),
        **scans,
    )
    assert values(scanned_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_scan_splits_hot_key_across_partitions(rows, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scanned_df = scan_in_order(rows, ["key"], ["id"], place=position()).withColumn(
        "task", spark_partition_id()
    )
    partition_stats = (
        scanned_df.filter(col("key") == "hot")
        .groupBy("task")
        .agg(count("*").alias("n"), F.max("place"))
        .collect()
    )
    assert max(row["n"] for row in partition_stats) < N_ROWS / 3 / 2


def test_join_lookup_uses_skew_join_when_broadcast_is_disabled(rows, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join_lookup(rows, rows.groupBy("key").count(), ["key"], "left")
    assert sum(row["count"] is not None for row in joined_df.collect()) == N_ROWS
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("n_words", "most_strangers"), [(keyed.SIEVE_WORDS, 5), (16, N_ROWS)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    rows, monkeypatch, n_words, most_strangers
):
    monkeypatch.setattr(keyed, "SIEVE_WORDS", n_words)
    lookup_df = rows.filter("id < 300")
    candidate_ids, matching_ids = (
        set(values(filter_fn(rows, lookup_df, ["key"]), "id"))
        for filter_fn in (sift, within)
    )
    assert (
        matching_ids <= candidate_ids
        and len(candidate_ids - matching_ids) <= most_strangers
    )


def test_sequential_ids_continue_from_existing_max(spark, rows):
    existing_df = create_dataframe(
        spark, struct_of(number=LONG), [{"number": 3}, {"number": 2**40}]
    )
    numbered_df = assign_sequential_ids(rows, ["id"], existing_df, "number")
    assert values(numbered_df, "id", "number") == [
        (index, 2**40 + 1 + index) for index in range(N_ROWS)
    ]


@pytest.mark.parametrize("percent", [50, 95])
def test_exact_percentiles(rows, percent):
    groups = rows.groupBy("key").agg(collect_list("value")).collect()
    expected = {
        key: np.percentile(group_values, percent, method="inverted_cdf")
        for key, group_values in groups
        if group_values
    }
    assert (
        dict(exact_percentile(rows, ["key"], "value", percent, "result").collect())
        == expected
    )


def test_key_matching_is_null_safe_and_latest_ranks_nulls_last(spark):
    schema = struct_of(key=STRING, version=LONG)
    df = create_dataframe(
        spark,
        schema,
        [{"key": "a", "version": 1}, {"key": "a"}, {"version": 2}, {"version": 3}],
    )
    null_keys_df = create_dataframe(spark, schema, [{}, {}])
    assert values(within(df, null_keys_df, ["key"]), "version") == [2, 3]
    assert values(anti_join(df, null_keys_df, ["key"]), "version") == [None, 1]
    latest_df = latest(df, ["key"], ["version"], n=count("*"))
    assert values(latest_df, "key", "version", "n") == [(None, 3, 2), ("a", 1, 2)]
