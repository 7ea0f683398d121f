"""Kafka-backed topics. Requires the ``spark-sql-kafka`` package."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
)

from brewline.schemas import RECORD_FIELDS
from brewline.sources.positions import Positions, encode_offset, is_unread
from brewline.sources.topics import Topics, partition_and_sort_by_key

# Spark's Kafka sink can't set a record's timestamp, so an existing one is stored in this header.
_TIME_HEADER = "rec_time_ms"

# The connector's sentinel for the earliest offset of a partition.
_EARLIEST = -2


@dataclass(frozen=True)
class BrokerTopics(Topics):
    """Reads and writes topics on the Kafka broker at ``servers``.

    The broker assigns offsets and doesn't deduplicate by tag, so a retried batch is written again
    (at-least-once delivery). ``options`` are passed to the connector, e.g. for authentication.

    Kafka guarantees ordering only within a partition. Consumer offsets are tracked per partition,
    but jobs that rely on a total arrival order, such as late record detection, need a single
    partition. Streams read up to ``batch_records`` records per micro-batch. If ``partitions`` has
    the partition count of every subscribed topic, a stream seeks directly to its start offsets;
    otherwise it filters out the earlier records.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"
    batch_records: int = 50_000_000
    partitions: Mapping[str, int] = field(default_factory=dict)

    partitioned = True

    def read(self, *topics: str, headers: Mapping[str, str] | None = None) -> DataFrame:
        messages = self.spark.read.load(
            format=self.connector, **self._subscription(topics)
        )
        return _to_records(messages, headers or {})

    def stream(
        self, *topics: str, start: Positions | None = None, any_order: bool = False
    ) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": self.batch_records,
            **self._subscription(topics),
        }
        if start and self.partitions.keys() >= set(topics):
            options["startingOffsets"] = self._starting_offsets(topics, start)
        messages = self.spark.readStream.load(format=self.connector, **options)
        return _to_records(messages, {}).filter(
            is_unread(start or {}, self.partitioned)
        )

    def forward(self, records: DataFrame, tag: str | None = None) -> None:
        _to_messages(records).write.save(
            format=self.connector, mode="append", **self._connection()
        )

    def publish_to_each(
        self,
        records: DataFrame,
        topics: Sequence[str],
        tag: str | None = None,
        order: str | None = None,
    ) -> None:
        self.forward(
            partition_and_sort_by_key(records, order) if order else records, tag
        )

    def _starting_offsets(self, topics: tuple[str, ...], start: Positions) -> str:
        def get_start_offset(topic: str, partition: int) -> int:
            return max(start.get((topic, partition), _EARLIEST), _EARLIEST)

        return json.dumps(
            {
                topic: {
                    p: get_start_offset(topic, p) for p in range(self.partitions[topic])
                }
                for topic in topics
            }
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self, topics: tuple[str, ...]) -> dict[str, str]:
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._connection(),
        }


def _to_records(messages: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    header_timestamp = timestamp_millis(_header(_TIME_HEADER).try_cast("bigint"))
    return messages.select(
        encode_offset(col("partition"), col("offset")).alias("rec_offset"),
        "topic",
        col("key").cast("string").alias("rec_key"),
        col("value").cast("string").alias("payload"),
        coalesce(header_timestamp, "timestamp").alias("rec_time"),
        *(_header(name).try_cast(dtype).alias(name) for name, dtype in headers.items()),
    )


def _header(name: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return get(matching_headers, 0)["value"].cast("string")


def _to_messages(records: DataFrame) -> DataFrame:
    header_values = {
        name: col(name) for name in records.columns if name not in RECORD_FIELDS
    }
    if "rec_time" in records.columns:
        header_values[_TIME_HEADER] = unix_millis("rec_time")
    headers = [
        struct(lit(name), value.cast("string").cast("binary"))
        for name, value in header_values.items()
    ]
    return records.select(
        "topic",
        col("rec_key").alias("key"),
        col("payload").alias("value"),
        array(*headers).cast("array<struct<key:string,value:binary>>").alias("headers"),
    )
