"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, make_dt_interval, when

from tests.builders import START, values
from tests.comparing import run_sql
from wallglean.plans import changes, changes_sql, reports, reports_sql
from wallglean.reports.photos import (
    daily_sketches,
    find_frequent_photos,
    estimate_photo_growth,
)

RANK_ERROR = 0.005


@pytest.fixture(params=["exported", "awkward", "empty"])
def folder(request, data_root, awkward_dir, empty_dir):
    return {
        "exported": data_root / "sf0.1",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def pair_with_exact_rows(
    estimates_df, exact_sql: str, data_dir, *key_columns: str
) -> list[tuple[dict, dict]]:
    """Pair each row of `estimates_df` with the exact row for its key. Both results must have the same keys."""
    results = (
        estimates_df.toArrow().to_pylist(),
        run_sql(exact_sql, data_dir).to_pylist(),
    )
    estimated, exact = (
        {tuple(row[name] for name in key_columns): row for row in rows}
        for rows in results
    )
    assert estimated.keys() == exact.keys() and len(results[0]) == len(exact)
    return [(estimated[key], exact[key]) for key in exact]


def assert_quantile(estimate: float, observations: list, quantile: float) -> None:
    assert estimate in observations
    assert np.mean(np.array(observations) < estimate) <= quantile + RANK_ERROR
    assert np.mean(np.array(observations) <= estimate) >= quantile - RANK_ERROR


def test_approx_cdc_lag_is_within_error_bounds(spark, folder):
    estimates_df = changes.approx_cdc_lag(spark, str(folder))
    for estimate, exact in pair_with_exact_rows(
        estimates_df, changes_sql.SENDING_LAGS, folder, "topic", "day"
    ):
        assert (estimate["n"], estimate["max_ms"]) == (
            len(exact["lags"]),
            max(exact["lags"]),
        )
        for percentile in (50, 99):
            assert_quantile(
                estimate[f"p{percentile}_ms"], exact["lags"], percentile / 100
            )


def test_approx_engagement_quantiles_are_within_error_bounds(spark, folder):
    estimates_df = reports.approx_engagement_quantiles(spark, str(folder))
    for estimate, exact in pair_with_exact_rows(
        estimates_df, reports_sql.COUNTER_VALUES, folder, "target", "metric"
    ):
        assert (estimate["n"], estimate["max_value"]) == (
            len(exact["counts"]),
            max(exact["counts"]),
        )
        for percentile in (50, 90, 99):
            assert_quantile(
                estimate[f"p{percentile}"], exact["counts"], percentile / 100
            )


def test_approx_distinct_photos_are_within_error_bounds(spark, folder):
    estimates_df = reports.approx_distinct_photos(spark, str(folder))
    for estimate, exact in pair_with_exact_rows(
        estimates_df, reports_sql.DISTINCT_PHOTOS, folder, "target", "day"
    ):
        assert estimate["n_rows"] == exact["n_rows"]
        for name in ("photos_today", "photos_so_far"):
            assert estimate[name] == pytest.approx(exact[name], rel=0.05, abs=2)


def assert_frequent_items(estimates_df, frequencies: dict[int, int]) -> None:
    total = sum(frequencies.values())
    rows = estimates_df.collect()
    assert {row["id"] for row in rows} >= {
        photo_id for photo_id, n_rows in frequencies.items() if n_rows >= 0.002 * total
    }
    for photo_id, estimate, total_rows in rows:
        assert total_rows == total
        assert frequencies[photo_id] >= 0.001 * total
        assert estimate == pytest.approx(frequencies[photo_id], abs=0.001 * total)


def test_approx_frequent_photos_are_within_error_bounds(spark, folder):
    frequencies = {
        row["id"]: row["n_rows"]
        for row in run_sql(reports_sql.PHOTO_FREQUENCIES, folder).to_pylist()
    }
    assert_frequent_items(
        reports.approx_frequent_photos(spark, str(folder)), frequencies
    )


def test_finds_frequent_photos_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    photo_id = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 300 == 1, -2)
        .when(row_id % 1500 == 2, -3)
        .otherwise(row_id)
    )
    manifest_df = spark.range(150_000, numPartitions=2).select(photo_id.alias("id"))
    assert_frequent_items(
        find_frequent_photos(manifest_df),
        dict(manifest_df.groupBy("id").count().collect()),
    )


def test_new_sketches_merge_with_stored_sketches(spark):
    def build_sketches(start_id: int, end_id: int, day_offset: int):
        written_at = lit(START) + make_dt_interval(lit(day_offset))
        return daily_sketches(
            spark.range(start_id, end_id).withColumns(
                {"target": lit("photo"), "written_at": written_at}
            )
        )

    sketches_df = (
        build_sketches(0, 60_000, 0)
        .union(build_sketches(40_000, 100_000, 0))
        .union(build_sketches(50_000, 150_000, 1))
    )
    estimates = np.array(
        [
            row[1:]
            for row in values(
                estimate_photo_growth(sketches_df),
                "day",
                "photos_today",
                "photos_so_far",
            )
        ]
    )
    assert estimates == pytest.approx(
        np.array([[100_000, 100_000], [100_000, 150_000]]), rel=0.05
    )
