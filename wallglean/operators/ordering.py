"""Skew-resistant row numbers, running aggregates and lag/lead over ordered groups.

A window function sends a whole group to one task, which fails when one wall or one log partition holds a third of
all rows. This module splits large groups into slices of consecutive rows using sampled range boundaries. The window
runs within each slice, and cross-slice state (the running sum, the previous or next row) comes from a table with
one row per slice. Sampling only affects load balancing: the result is exact for any choice of boundaries.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from wallglean.functions.values import is_true, zero_if_null
from wallglean.operators.keyed import join_lookup
from wallglean.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20

# Limits the number of boundaries embedded in the query plan and the size of the broadcast slice table.
MAX_SLICES = 50_000


@dataclass(frozen=True)
class Scan(ABC):
    """A window computation over `value` whose partial results can be merged across slices."""

    value: Column

    def of_row(self) -> Column:
        """Return the scan input for a single row."""
        return self.value

    @abstractmethod
    def of_slice(self, order_key: Column) -> Column:
        """Return the aggregate expression that reduces a slice to a single scan input."""

    @abstractmethod
    def along(self, column: Column, window: WindowSpec) -> Column:
        """Apply the window function over either the rows of a slice or the slices of a group."""

    @abstractmethod
    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        """Merge a row's result within its slice with the result from the other slices."""


class PrecedingSum(Scan):
    """The sum of `value` over the preceding rows of the group; 0 for the first row."""

    def of_slice(self, order_key: Column) -> Column:
        return F.sum(self.value)

    def along(self, column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return zero_if_null(within_slice) + zero_if_null(across_slices)


class PrecedingMin(Scan):
    """The minimum non-null `value` over the preceding rows of the group; null if there is none."""

    def of_slice(self, order_key: Column) -> Column:
        return F.min(self.value)

    def along(self, column: Column, window: WindowSpec) -> Column:
        return F.min(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return least(within_slice, across_slices)


class Lag(Scan):
    """The previous row's `value`; null for the group's first row."""

    def of_row(self) -> Column:
        # Wrap in a struct to distinguish an adjacent row with a null value from a missing row.
        return struct(self.value.alias("value"))

    def of_slice(self, order_key: Column) -> Column:
        return max_by(self.of_row(), order_key)

    def along(self, column: Column, window: WindowSpec) -> Column:
        return lag(column).over(window)

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return coalesce(within_slice, across_slices)["value"]


class Lead(Lag):
    """The next row's `value`; null for the group's last row."""

    def of_slice(self, order_key: Column) -> Column:
        return min_by(self.of_row(), order_key)

    def along(self, column: Column, window: WindowSpec) -> Column:
        return lead(column).over(window)


def position() -> PrecedingSum:
    """Return a scan that computes each row's zero-based index within its group, as a bigint."""
    return PrecedingSum(lit(1))


def scan_in_order(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **scans: Scan
) -> DataFrame:
    """Add a column for each of `scans`, partitioned by `by` and sorted by `order` (ascending, nulls first).

    If `by` is empty, all rows form one group. `order` must be unique within a group. `df` is read up to four times
    (three reads use only the referenced columns), so stage it first if it is expensive or non-deterministic.
    """
    order_names = [f"_order_{index}" for index in range(len(order))]
    keyed = df.withColumns(
        {
            "_group": xxhash64(*by) if by else lit(0),
            **{
                name: col(expr) if isinstance(expr, str) else expr
                for name, expr in zip(order_names, order)
            },
        }
    )
    keys = keyed.select("_group", *order_names)
    key = struct(*keys.columns)
    boundaries = _sample_slice_boundaries(keys)
    is_split = col("_group").isin(
        sorted({boundary["_group"] for boundary in boundaries})
    )
    sliced = _with_slices(keyed, is_split, boundaries, keys.schema)

    # Only split groups appear here, one row per slice, so the table scales with `MAX_SLICES`, not the input size.
    group_window = Window.partitionBy(*by, "_group").orderBy("_slice")
    carry_columns = (
        scan.along(col(name), group_window).alias(f"_to_{name}")
        for name, scan in scans.items()
    )
    carry_lookup = (
        sliced.filter(is_split)
        .groupBy(*by, "_slice")
        .agg(
            F.min("_group").alias("_group"),
            *(scan.of_slice(key).alias(name) for name, scan in scans.items()),
        )
        .select(*by, "_slice", *carry_columns)
    )

    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order_names)
    scanned = sliced.withColumns(
        {name: scan.along(scan.of_row(), slice_window) for name, scan in scans.items()}
    )
    return (
        join_lookup(scanned, broadcast(carry_lookup), [*by, "_slice"], "left")
        .withColumns(
            {
                name: scan.combine(col(name), col(f"_to_{name}"))
                for name, scan in scans.items()
            }
        )
        .drop("_group", "_slice", *order_names, *(f"_to_{name}" for name in scans))
    )


def assign_sequential_ids(
    df: DataFrame, order: Sequence[Column | str], existing: DataFrame, id_col: str
) -> DataFrame:
    """Add sequential ids in `id_col`, sorted by `order`, starting after the maximum in `existing` (or at 1)."""
    (max_id,) = existing.agg(zero_if_null(F.max(id_col))).first()
    return scan_in_order(df, [], order, **{id_col: position()}).withColumn(
        id_col, col(id_col) + lit(max_id + 1)
    )


def _sample_slice_boundaries(keys: DataFrame) -> list[Row]:
    """Sample up to roughly `MAX_SLICES` sorted, JSON-encoded boundary keys that split large groups evenly."""
    sample_size = (
        min(
            get_shuffle_partitions(keys.sparkSession) * SLICES_PER_PARTITION, MAX_SLICES
        )
        * SAMPLES_PER_SLICE
    )
    boundaries = (
        keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
        .withColumn(
            "_rank",
            row_number().over(Window.partitionBy("_group").orderBy(*keys.columns)),
        )
        .filter(col("_rank") % SAMPLES_PER_SLICE == 0)
        .select("_group", "_rank", to_json(struct(*keys.columns)).alias("json"))
    )
    return sorted(boundaries.collect())


def _with_slices(
    keyed: DataFrame,
    is_split: Column,
    boundaries: Sequence[Row],
    key_schema: StructType,
) -> DataFrame:
    """Add `_slice`, the number of sorted `boundaries` at or below each row's key; null for unsplit groups.

    Uses a binary search. Each step determines one bit of the result and includes only the boundaries it can reach.
    """
    slice_index = col("_slice")
    key = struct(*key_schema.names)
    sliced = keyed.withColumn("_slice", when(is_split, 0))
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(
            boundary["json"] for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivot = get(
            from_json(lit(f"[{pivots_json}]"), ArrayType(key_schema)), slice_index
        )
        sliced = sliced.withColumn(
            "_slice", slice_index * 2 + is_true(pivot <= key).cast("int")
        )
    return sliced
