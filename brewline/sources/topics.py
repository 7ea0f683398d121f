"""Topics: append-only logs of keyed records, stored in folders."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_trunc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from brewline.operators.keyed import union_tagged
from brewline.schemas import RECORD_SCHEMA, RECORD_TYPES, to_ddl
from brewline.session import work_folder
from brewline.sources.folders import Folder, staging
from brewline.sources.positions import MAX_PARTITIONS, Positions, is_unread
from brewline.sources.tables import REPLACE, Table, validate_folder_name

_BATCH_BYTES_PER_CORE = 256 << 20

# Number of low bits in a monotonically increasing ID that hold the row index within its partition.
_ROW_BITS = 33
_MAX_TASKS = 1 << 22


class TopicSource(ABC):
    """A readable source of topics.

    Records have ``rec_offset``, ``topic``, ``rec_key``, ``payload`` and ``rec_time``. Offsets in a
    ``partitioned`` source also encode the partition; see ``positions.partition_and_offset``.
    """

    spark: SparkSession
    partitioned = False

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read ``topics`` up to their current end offsets."""

    @abstractmethod
    def stream(
        self, *topics: str, start: Positions | None = None, any_order: bool = False
    ) -> DataFrame:
        """Read ``topics`` as a single stream, from ``start`` or else from the earliest offsets.

        Order-independent jobs can set ``any_order`` to let a write span multiple micro-batches.
        """


class Topics(TopicSource):
    """A readable and writable topic store.

    Columns outside the record schema are written as headers. A ``tag`` identifies a write and
    makes it idempotent on backends that support this.
    """

    @abstractmethod
    def read(self, *topics: str, headers: Mapping[str, str] | None = None) -> DataFrame:
        """Read ``topics`` up to their end offsets, including ``headers`` (a name-to-type map)."""

    @abstractmethod
    def forward(self, records: DataFrame, tag: str | None = None) -> None:
        """Append records that were read from a topic to the topics in their ``topic`` column."""

    @abstractmethod
    def publish_to_each(
        self,
        records: DataFrame,
        topics: Sequence[str],
        tag: str | None = None,
        order: str | None = None,
    ) -> None:
        """Append new records, routing each to one of ``topics`` by its ``topic`` column.

        With ``order``, the offsets of each key's records follow that column, at the cost of a sort.
        """

    def publish(
        self,
        records: DataFrame,
        topic: str,
        tag: str | None = None,
        order: str | None = None,
    ) -> None:
        """Append new records to ``topic``. ``rec_time`` defaults to the current time."""
        self.publish_to_each(
            records.withColumn("topic", lit(topic)), [topic], tag, order
        )

    def publish_again(
        self, records: DataFrame, topics: Sequence[str], tag: str | None = None
    ) -> None:
        """Republish records in order with new offsets, saving the old ones in ``source_offset``."""
        renamed = records.withColumnRenamed("rec_offset", "source_offset")
        self.publish_to_each(renamed, topics, tag, order="source_offset")


@dataclass(frozen=True)
class FolderTopics(Topics):
    """Topics stored as Parquet tables under ``root``. Tagged writes are committed exactly once.

    Published records get offsets above any the topic has ever held. Forwarded records keep their
    source offsets for lineage, so only forward to a topic that has no other writer.

    Unordered streams read ``batch_bytes`` per micro-batch. Ordered streams read whole commits
    within the topic's ``followed`` range of commit numbers, which ``streaming.backlog`` advances.
    """

    spark: SparkSession
    root: str
    partitioned: bool = False
    batch_bytes: int | None = None
    followed: Mapping[str, tuple[int, int | None]] = field(default_factory=dict)
    _tables: dict[str, Table] = field(default_factory=dict, repr=False, compare=False)

    def read(self, *topics: str, headers: Mapping[str, str] | None = None) -> DataFrame:
        schema = to_ddl({**RECORD_TYPES, **(headers or {})})
        if not topics:
            return self.spark.createDataFrame([], schema).limit(0)
        tables = {name: self.table(name).with_schema(schema) for name in topics}
        return union_tagged(
            {name: table.read() for name, table in tables.items()}, "topic"
        )

    def stream(
        self, *topics: str, start: Positions | None = None, any_order: bool = False
    ) -> DataFrame:
        max_bytes = (
            (self.batch_bytes or default_batch_bytes(self.spark)) if any_order else None
        )
        streams = {
            name: self.table(name).stream(
                *self.followed.get(name, ()), batch_bytes=max_bytes
            )
            for name in topics
        }
        # The start filter is pushed down to the scan, which skips earlier row groups by statistics.
        return union_tagged(streams, "topic").filter(
            is_unread(start or {}, self.partitioned)
        )

    def forward(self, records: DataFrame, tag: str | None = None) -> None:
        self._append(records, tag)

    def publish_to_each(
        self,
        records: DataFrame,
        topics: Sequence[str],
        tag: str | None = None,
        order: str | None = None,
    ) -> None:
        base_offset = max(map(self.end, topics))
        row_id = _unique_row_id()
        if self.partitioned:
            # Align the base offset so each task writes to the topic partition matching its index.
            base_offset += -base_offset % MAX_PARTITIONS
            records = partition_and_sort_by_key(records, order) if order else records
        elif order:
            records = records.repartitionByRange(order).sortWithinPartitions(order)
            row_id = monotonically_increasing_id()
        columns = {"rec_offset": row_id + base_offset}
        if "rec_time" not in records.columns:
            columns["rec_time"] = date_trunc("millisecond", current_timestamp())
        self._append(records.withColumns(columns), tag, base_offset)

    def append_staged(
        self, staged: Folder, tag: str | None = None, mark: int | None = None
    ) -> None:
        """Append records that were written to ``staged``, partitioned by topic."""
        for topic, topic_folder in staged.partitions().items():
            self.table(topic).commit(topic_folder, tag, mark=mark)

    def keep_only(self, records: DataFrame, topics: Sequence[str]) -> None:
        """Atomically overwrite each of ``topics`` with its rows from ``records``.

        Earlier commits written by this instance are deleted. Commits from other runs are
        superseded, but their folders remain until their owner deletes them.
        """
        end_offsets = {name: self.end(name) for name in topics}
        with staging(self.spark, self.root) as staged:
            records.write.parquet(staged.path, partitionBy="topic")
            for name, end_offset in end_offsets.items():
                table, topic_folder = self.table(name), staged / f"topic={name}"
                topic_folder.create()
                table.commit(topic_folder, kind=REPLACE, mark=end_offset)
                table.release(table.last_commit().number)

    def read_whole(self, *topics: str) -> DataFrame:
        """Read ``topics`` like ``read``, including every header found on any record."""
        topic_dfs = {name: self.table(name).read_whole() for name in topics}
        return union_tagged(topic_dfs, "topic") if topic_dfs else self.read()

    def names(self) -> list[str]:
        """List the existing topics."""
        return Folder(self.spark, self.root).names()

    def end(self, topic: str) -> int:
        """Return an offset greater than any the topic has ever held."""
        return get_end_offset(self.table(topic))

    def table(self, topic: str) -> Table:
        """Return the topic's backing table."""
        path = f"{self.root}/{validate_folder_name(topic)}"
        return self._tables.setdefault(path, Table(self.spark, path, RECORD_SCHEMA))

    def _append(
        self, records: DataFrame, tag: str | None, mark: int | None = None
    ) -> None:
        with staging(self.spark, self.root) as staged:
            records.write.parquet(staged.path, partitionBy="topic")
            self.append_staged(staged, tag, mark)


def new_topics(
    spark: SparkSession, label: str, partitioned: bool = False
) -> FolderTopics:
    """Create an empty topic store in the shared work folder."""
    return FolderTopics(spark, work_folder(spark, label), partitioned)


def default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size for a file backlog: a few input splits per core."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def get_end_offset(table: Table) -> int:
    """Return an offset greater than any a topic's table has ever held.

    A commit's ``mark`` exceeds the offsets of all earlier commits, so those needn't be scanned.
    """
    if (last := table.last_commit()) is None:
        return 0
    commits = table.commits() if last.mark is None else [last]
    next_offset = table.read_commits(commits).agg(F.max("rec_offset") + 1).first()[0]
    return max(next_offset or 0, *(commit.mark or 0 for commit in commits))


def partition_and_sort_by_key(records: DataFrame, order: str) -> DataFrame:
    """Repartition by key and sort partitions by ``order``. Null keys have no ordering guarantee."""
    partition_key = coalesce("rec_key", col(order).cast("string"))
    return records.repartition(partition_key).sortWithinPartitions(order)


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its Spark partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def _unique_row_id() -> Column:
    """Generate row IDs that are unique within one write, without a shuffle.

    IDs are interleaved across tasks instead of reserving a range of 2**33 per task, so small
    writes consume less of the offset space.
    """
    return row_index_in_partition() * _MAX_TASKS + spark_partition_id()
