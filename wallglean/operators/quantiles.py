"""Quantiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from wallglean.operators.keyed import join_lookup
from wallglean.operators.ordering import PrecedingSum, scan_in_order
from wallglean.scratch import stage

# The relative rank error of an estimate is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_percentile(
    df: DataFrame, by: Sequence[str], value_col: str, percent: int, output_col: str
) -> DataFrame:
    """Return the smallest value per group with at least `percent` percent of the non-null values at or below it.

    Spark's built-in exact percentiles hold a group's distinct values in one task's memory. This uses cumulative
    counts over the sorted values instead. Groups containing only nulls are omitted.
    """
    counts = stage(
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("n"))
    )
    totals = counts.groupBy(*by).agg(F.sum("n").alias("n_total"))
    return (
        join_lookup(
            scan_in_order(counts, by, [value_col], n_below=PrecedingSum(col("n"))),
            totals,
            by,
        )
        .filter((col("n_below") + col("n")) * 100 >= col("n_total") * percent)
        .groupBy(*by)
        .agg(F.min(value_col).alias(output_col))
    )


def approx_percentiles(value_col: str, **quantiles: float) -> list[Column]:
    """Return named aggregates that estimate `quantiles` of `value_col` from one mergeable sketch per group."""
    estimates = percentile_approx(value_col, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
