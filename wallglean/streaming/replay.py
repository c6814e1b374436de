"""Replay archived tables into a stream to rebuild its output or test its recovery."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from wallglean.folders import Folder
from wallglean.scratch import scratch_path


def deliveries(
    df: DataFrame, num_batches: int = 3, together: Sequence[str] = ()
) -> Iterator[str]:
    """Write `df` to a new input directory in `num_batches` batches, yielding the directory's path after each.

    Drain a stream over the directory after each yield to simulate multiple batches with a restart between them.
    Rows are distributed round-robin regardless of event time, so batches contain late data and duplicates are spread
    across batches. If `together` is set, rows are hash-partitioned on those columns, so equal keys share a batch.
    """
    spark = df.sparkSession
    staging_dir, input_dir = (
        Folder(spark, scratch_path(spark, purpose))
        for purpose in ("deliveries", "inbox")
    )
    partition_key = xxhash64(*together) if together else monotonically_increasing_id()
    df.withColumn("delivery", pmod(partition_key, lit(num_batches))).write.partitionBy(
        "delivery"
    ).parquet(staging_dir.uri)
    input_dir.make()
    for batch_number in range(num_batches):
        partition_dir = staging_dir / f"delivery={batch_number}"
        for name in partition_dir.names():
            partition_dir.move(
                name, input_dir, f"part-{batch_number}-{name.removeprefix('part-')}"
            )
        yield input_dir.uri
