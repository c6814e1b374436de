"""Joins and aggregations that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 1% for up to five million keys.
SIEVE_WORDS = 1 << 20


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup `table` that has at most one row per key, using null-safe equality.

    No broadcast is forced: Spark broadcasts `table` only if it is below the session's broadcast threshold.
    Otherwise, adaptive query execution splits the skewed partitions of `rows`, which requires a shuffle directly
    below each side of the join. A plain equi-join on a freshly aggregated table lacks that shuffle because it
    reuses the aggregation's partitioning. A null-safe join partitions by different expressions, so it always has both.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def hint_sort_merge_join(table: DataFrame) -> DataFrame:
    """Hint that the next join on `table` should be a sort-merge join, regardless of its estimated size.

    Spark estimates table size from compressed bytes. Keys compress so well that millions of them fit under the
    broadcast threshold, and would be collected into a hash table of hundreds of megabytes on the driver.
    """
    return table.hint("merge")


def within(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose `keys` occur in `others`, using a null-safe left semi join."""
    return join_lookup(rows, others.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose `keys` do not occur in `others`, using a null-safe left anti join."""
    return join_lookup(rows, others.select(*keys).distinct(), keys, "left_anti")


def sift(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter `rows` without shuffling them, using a broadcast Bloom filter of the `keys` in `others`.

    Keeps all matching rows plus some false positives. The key types must be the same on both sides.

    Use this before a selective join on many or large rows. The filter size is capped by `SIEVE_WORDS`, so a very
    large number of keys only raises the false positive rate.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = others.groupBy(word_index.alias("_sieve_word")).agg(
        bit_or(bitmask).alias("_sieve_bits")
    )
    might_contain = (word_index == col("_sieve_word")) & (
        col("_sieve_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Return the greatest row by `order` (nulls lowest) for each key, with the `totals` aggregates as extra columns.

    Partial aggregation reduces rows within each task before the shuffle, regardless of key skew.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    latest_row = max_by(struct(*value_columns), struct(*order)).alias("_latest")
    grouped = rows.groupBy(*keys).agg(
        latest_row, *(aggregate.alias(name) for name, aggregate in totals.items())
    )
    return grouped.select(*keys, "_latest.*", *totals)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it."""
    return rows.withColumn(name, explode(array(value)))
