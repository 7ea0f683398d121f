"""Consumer offsets: track each consumer's position in every topic partition."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, max_by, pmod, shiftright

from brewline.sources.tables import Table

# Maps (topic, partition) to the next partition-local offset to read.
Positions = Mapping[tuple[str, int], int]

SAVED_POSITION_SCHEMA = (
    "consumer string, topic string, partition_no int, next_offset bigint"
)

_PARTITION_BITS = 16
MAX_PARTITIONS = 1 << _PARTITION_BITS


def encode_offset(partition: Column, offset: Column) -> Column:
    """Encode a partition and its local offset as a ``rec_offset`` unique within the topic."""
    return offset * MAX_PARTITIONS + partition


def partition_and_offset(partitioned: bool) -> tuple[Column, Column]:
    """Decode ``rec_offset`` into partition and offset. Unpartitioned topics use partition 0."""
    offset = col("rec_offset")
    if not partitioned:
        return lit(0), offset
    return pmod(offset, lit(MAX_PARTITIONS)).cast("int"), shiftright(
        offset, _PARTITION_BITS
    )


def get_committed_positions(commits: DataFrame) -> DataFrame:
    """Return the latest ``next_offset`` and the highest (``furthest``) per consumer and topic."""
    return commits.groupBy("consumer", "topic").agg(
        max_by("next_offset", "commit_id").alias("next_offset"),
        F.max("next_offset").alias("furthest"),
    )


def compute_next_offsets(
    records: DataFrame, partitioned: bool, *keys: str
) -> DataFrame:
    """Compute ``next_offset`` after ``records`` per ``topic``, ``partition_no`` and ``keys``."""
    partition, offset = partition_and_offset(partitioned)
    grouped = records.groupBy(*keys, "topic", partition.alias("partition_no"))
    return grouped.agg((F.max(offset) + 1).alias("next_offset"))


def collect_positions(df: DataFrame) -> dict[tuple[str, int], int]:
    """Collect a single consumer's positions to the driver. There is only one per partition."""
    return {(row.topic, row.partition_no): row.next_offset for row in df.collect()}


def is_unread(positions: Positions, partitioned: bool) -> Column:
    """Match records at or after their partition's position, or in a partition with no position."""
    partition, offset = partition_and_offset(partitioned)
    unread = lit(True)
    for topic in {topic for topic, _ in positions}:
        offsets = {
            part: start for (name, part), start in positions.items() if name == topic
        }
        start = map_from_arrays(lit(list(offsets)), lit(list(offsets.values())))[
            partition
        ]
        unread &= (col("topic") != topic) | start.isNull() | (offset >= start)
    return unread


@dataclass(frozen=True)
class Bookmark:
    """Offset store for one consumer of either ``partitioned`` or unpartitioned topics.

    Initial offsets come from ``commits``, a read-only commit log of single-partition topics.
    Offsets that the consumer has written to its own table, ``saved``, take precedence.
    """

    consumer: str
    saved: Table
    commits: DataFrame | None = None
    partitioned: bool = False

    def positions(self, topics: Sequence[str]) -> dict[tuple[str, int], int]:
        """Return the position for each partition of ``topics`` that has one."""
        condition = (col("consumer") == self.consumer) & col("topic").isin(*topics)
        saved = collect_positions(self.saved.read().filter(condition))
        if self.commits is None:
            return saved
        latest_commits = get_committed_positions(self.commits.filter(condition))
        committed = latest_commits.withColumn("partition_no", lit(0))
        return collect_positions(committed) | saved

    def advance(self, records: DataFrame, tag: str | None = None) -> None:
        """Advance the saved offsets past ``records``."""
        offsets = compute_next_offsets(records, self.partitioned)
        save_positions(
            self.saved, offsets.withColumn("consumer", lit(self.consumer)), tag
        )


def save_positions(table: Table, offsets: DataFrame, tag: str | None = None) -> None:
    """Merge ``offsets`` into ``table``, keeping the maximum so that positions never rewind."""
    merged = offsets.unionByName(table.read()).groupBy(
        "consumer", "topic", "partition_no"
    )
    table.replace(merged.agg(F.max("next_offset").alias("next_offset")), tag)
