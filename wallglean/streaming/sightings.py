"""Streaming deduplication by sequence number. State grows with the number of sequence gaps, not the row count."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftleft, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from wallglean.schemas import LONG, struct_of

# For parallelism, each sequence is striped across 2 ** LANE_BITS shards (`lane`) in blocks of 2 ** STRIPE_BITS numbers.
STRIPE_BITS = 12
LANE_BITS = 8

_RANGES = struct_of(firsts=ArrayType(LONG), lasts=ArrayType(LONG))


def deduplicate_by_sequence(df: DataFrame, by: Sequence[str], number: str) -> DataFrame:
    """Deduplicate a stream on the sequence column `number` within each `by` group, without dropping late data."""
    stripe = shiftright(number, STRIPE_BITS)
    # Compute shard-local offsets so that successive stripes within a shard are contiguous.
    shard_offset = shiftleft(shiftright(stripe, LANE_BITS), STRIPE_BITS) + pmod(
        number, lit(1 << STRIPE_BITS)
    )
    sharded_df = df.withColumns(
        {"lane": pmod(stripe, lit(1 << LANE_BITS)), "place": shard_offset}
    )
    return (
        sharded_df.groupBy(*by, "lane")
        .applyInPandasWithState(
            _filter_unseen_rows,
            sharded_df.schema,
            _RANGES,
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .drop("lane", "place")
    )


def _filter_unseen_rows(
    lane: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    starts, ends = (
        np.array(bounds, np.int64)
        for bounds in (state.get if state.exists else ([], []))
    )
    for pdf in arrivals:
        offsets, first_indices = np.unique(pdf["place"].to_numpy(), return_index=True)
        is_new = np.searchsorted(starts, offsets, side="right") == np.searchsorted(
            ends, offsets, side="left"
        )
        starts, ends = (
            np.sort(np.append(bounds, offsets[is_new])) for bounds in (starts, ends)
        )
        merge_indices = np.flatnonzero(ends[:-1] + 1 == starts[1:])
        starts, ends = np.delete(starts, merge_indices + 1), np.delete(
            ends, merge_indices
        )
        yield pdf.iloc[first_indices[is_new]]
    state.update((starts.tolist(), ends.tolist()))
