"""Streaming sources for the CDC log: a Kafka broker or a directory of exported change records."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wallglean.functions.topics import CDC_TOPIC_PREFIX
from wallglean.schemas import CHANGE_RECORDS_SCHEMA
from wallglean.sources.inputs import read_input_stream

_BROKER_COLUMNS = {
    "partition": "log_partition",
    "offset": "log_offset",
    "timestamp": "produced_at",
}


@dataclass(frozen=True)
class Subscription:
    """The topics to read and the starting position for a stream that has no checkpoint.

    `pattern` is a regular expression that must match the full topic name.
    """

    pattern: str = f"{re.escape(CDC_TOPIC_PREFIX)}.*"
    start: Literal["earliest", "latest"] | datetime = "earliest"

    def broker_options(
        self, servers: str, records_per_batch: int | None = None
    ) -> dict[str, str]:
        """Build the Kafka source options. Offsets no longer on the broker are skipped instead of failing the query."""
        options = {
            "kafka.bootstrap.servers": servers,
            "subscribePattern": self.pattern,
            "failOnDataLoss": "false",
        }
        if isinstance(self.start, datetime):
            options["startingTimestamp"] = str(int(self.start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = self.start
        if records_per_batch:
            options["maxOffsetsPerTrigger"] = str(records_per_batch)
        return options

    def from_broker(
        self, spark: SparkSession, servers: str, records_per_batch: int | None = None
    ) -> DataFrame:
        """Stream from Kafka, splitting large partitions across tasks by offset range. Requires `spark-sql-kafka`."""
        reader = spark.readStream.format("kafka").options(
            **self.broker_options(servers, records_per_batch)
        )
        return to_change_records(
            reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
        )

    def from_folder(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream this subscription's change records from Parquet files as they arrive in a directory."""
        if self.start == "latest":
            raise ValueError(
                "a folder has no latest position: start from 'earliest' or from a time"
            )
        records = read_input_stream(spark, path, "change_records", files_per_batch)
        subscribed = records.filter(col("topic").rlike(rf"\A(?s:{self.pattern})\z"))
        return (
            subscribed
            if self.start == "earliest"
            else subscribed.filter(col("produced_at") >= self.start)
        )


def to_change_records(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the change record schema."""
    return messages.withColumnsRenamed(_BROKER_COLUMNS).select(
        CHANGE_RECORDS_SCHEMA.names
    )
