"""Parquet tables whose writes are safe to retry after a failure.

A table is a folder of numbered versions, and a version is a folder of named batches:

    posts/v000000002/base/part-*.parquet
    posts/v000000002/<batch>/part-*.parquet

Every write commits one folder with a single rename and nothing is modified in place, so readers never see partial
writes and a failed job leaves the table unchanged. Concurrent writers are not supported. Old versions are retained.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wallglean.folders import Folder
from wallglean.operators.keyed import anti_join
from wallglean.schemas import pick, struct_of

BASE_BATCH = "base"
COMPACTION_RATIO = 0.2
_VERSION_GLOB = "v[0-9]*"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins and unions with it are optimised away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def new_batch_name() -> str:
    return f"batch-{uuid.uuid4().hex}"


class Table:
    """A versioned Parquet table. If `schema` is set, every write is conformed to it by column name."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)

    def versions(self) -> list[str]:
        """Return the names of the committed versions, oldest first."""
        return self.folder.names(_VERSION_GLOB)

    def exists(self) -> bool:
        return bool(self.versions())

    def batches(self, version: str | None = None) -> list[str]:
        """Return the batch names in `version`, which defaults to the latest."""
        return self._version(version).names() if self.exists() else []

    def committed_batches(self, pattern: str = "*") -> set[str]:
        """Return the names of all committed batches, including those since compacted into a newer version."""
        return set(self.folder.names(f"{_VERSION_GLOB}/{pattern}"))

    def read(
        self, batch_names: Sequence[str] | None = None, version: str | None = None
    ) -> DataFrame:
        """Read a version (the latest by default) or a subset of its batches. Later writes do not affect the result."""
        selected_batches = self.batches(version) if batch_names is None else batch_names
        if not selected_batches:
            if self.schema is None:
                raise FileNotFoundError(f"there is no table at {self.folder.uri}")
            return create_empty_df(self.spark, self.schema)
        version_folder = self._version(version)
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(
            *(f"{version_folder.uri}/{name}" for name in selected_batches)
        )

    def create(self, df: DataFrame | None = None) -> bool:
        """Create the table, empty or from `df`. Return False without modifying it if it already exists."""
        if self.exists():
            return False
        return self._new_version(
            create_empty_df(self.spark, self.schema)
            if df is None
            else self._conform(df)
        )

    def replace(
        self, df: DataFrame, notes: Sequence[str] = (), batch_name: str = BASE_BATCH
    ) -> DataFrame:
        """Commit `df`, which may be derived from this table, as the next version and read it back.

        `notes` lists extra audit columns that describe how the rewrite affected each row. They are stored with this
        version and included in the result, but `read` omits them.
        """
        conformed_df = self._conform(df, notes)
        self._new_version(conformed_df, batch_name)
        return self.spark.read.schema(conformed_df.schema).parquet(
            (self._version() / batch_name).uri
        )

    def append(self, df: DataFrame, batch_name: str | None = None) -> bool:
        """Append `df` as one batch. Skip it and return False if it is empty or `batch_name` was already committed."""
        if batch_name and self.committed_batches(batch_name):
            return False
        batch_name = batch_name or new_batch_name()
        if not self.exists():
            return self._new_version(self._conform(df), batch_name, keep_empty=False)
        return self._version().publish(self._conform(df), batch_name, keep_empty=False)

    def append_and_read(
        self, df: DataFrame, batch_name: str | None = None
    ) -> DataFrame:
        """Append `df` and read back the rows that were written. `df` is evaluated exactly once."""
        batch_name = batch_name or new_batch_name()
        return self.read([batch_name] if self.append(df, batch_name) else [])

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> bool:
        """Append the rows of `df` whose `keys` are not already in the table."""
        return self.append(anti_join(df, self.read(), keys) if self.exists() else df)

    def appended_share(self) -> float:
        """Return the fraction of the latest version's bytes that come from appended batches."""
        version_folder = self._version()
        return (
            1 - (version_folder / BASE_BATCH).size() / version_folder.size()
            if version_folder.has(BASE_BATCH)
            else 1
        )

    def _version(self, name: str | None = None) -> Folder:
        return self.folder / (name or self.versions()[-1])

    def _new_version(
        self, df: DataFrame, batch_name: str = BASE_BATCH, keep_empty: bool = True
    ) -> bool:
        next_version = (
            max((int(name.removeprefix("v")) for name in self.versions()), default=0)
            + 1
        )
        return self.folder.publish(
            df, f"v{next_version:09d}", inside=batch_name, keep_empty=keep_empty
        )

    def _conform(self, df: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        if self.schema is None:
            return df
        schema = struct_of(self.schema, pick(df.schema, *notes))
        return df.select(schema.names).to(schema)


class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    Updates are appended, so write cost scales with the size of the update rather than the table. `merge_fn` reduces
    each key's rows to one at read time. It must preserve the schema and give the same result regardless of how the
    rows are grouped.

    Every `compact_after` updates, the table is compacted into a new version if the updates account for at least
    `COMPACTION_RATIO` of its size. This keeps compaction cost proportional to the amount of data appended.
    """

    def __init__(
        self,
        table: Table,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_after: int = 100,
    ):
        self.table = table
        self.merge = merge_fn
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        return self.merge(self.table.read())

    def upsert(self, df: DataFrame, batch_name: str) -> None:
        """Upsert `df`, unless `batch_name` was already committed."""
        is_compaction_due = (
            self.table.append(df, batch_name)
            and len(self.table.batches()) % self.compact_after == 0
        )
        if is_compaction_due and self.table.appended_share() >= COMPACTION_RATIO:
            self.table.replace(self.read())
