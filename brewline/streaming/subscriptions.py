"""Consumers that subscribe to live topics at a given start position and track their offsets."""

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.times import epoch_millis, utc_date
from brewline.operators.keyed import union_tagged
from brewline.schemas import RECORD_SCHEMA
from brewline.session import cached, create_literal_df
from brewline.sources.dataset import JOIN_INPUTS
from brewline.sources.folders import Folder
from brewline.sources.positions import (
    SAVED_POSITION_SCHEMA,
    Bookmark,
    collect_positions,
    partition_and_offset,
    save_positions,
)
from brewline.sources.tables import new_table
from brewline.sources.topics import TopicSource, new_topics
from brewline.streaming.replay import replay, stored_topics
from brewline.streaming.runner import BatchWriter, Run, new_run

Start = Literal["earliest", "latest"] | datetime

_EARLIEST_OFFSET = -(2**63)


def subscribe(
    topics: TopicSource, names: Sequence[str], bookmark: Bookmark, start: Start
) -> dict[tuple[str, int], int]:
    """Return the consumer's offsets, initializing and saving those of new topics from ``start``.

    A timestamp resolves to each partition's first offset sent at or after that time, and all later
    offsets are consumed too. If there is no such record yet, it resolves to the partition's end.
    """
    committed_offsets = bookmark.positions(names)
    if not (
        new_topic_names := sorted(
            set(names) - {topic for topic, _ in committed_offsets}
        )
    ):
        return committed_offsets

    # Always save an offset for partition 0, so subscriptions to empty topics are recorded too.
    start_offsets = {(name, 0): _EARLIEST_OFFSET for name in new_topic_names}
    if start != "earliest":
        partition, offset = partition_and_offset(topics.partitioned)
        next_offset = F.max(offset) + 1
        if start != "latest":
            is_at_or_after_start = unix_millis("rec_time") >= epoch_millis(start)
            next_offset = coalesce(
                F.min(when(is_at_or_after_start, offset)), next_offset
            )
        grouped = topics.read(*new_topic_names).groupBy(
            "topic", partition.alias("partition_no")
        )
        start_offsets |= collect_positions(
            grouped.agg(next_offset.alias("next_offset"))
        )

    topic_names, partitions = zip(*start_offsets)
    offsets = start_offsets.values()
    df = create_literal_df(
        topics.spark, topic=topic_names, partition_no=partitions, next_offset=offsets
    )
    save_positions(bookmark.saved, df.withColumn("consumer", lit(bookmark.consumer)))
    return committed_offsets | start_offsets


def start_reader(
    topics: TopicSource,
    names: Sequence[str],
    bookmark: Bookmark,
    start: Start,
    write: BatchWriter,
    run: Run,
) -> list[StreamingQuery]:
    """Stream the consumer's unread records to ``write``, committing offsets after each batch.

    The starting offsets are stored in the checkpoint so that a retried batch selects the same
    records. A new checkpoint starts from the committed offsets in ``bookmark``.
    """

    def write_and_commit(batch_df: DataFrame, batch_tag: str) -> None:
        with cached(batch_df):
            write(batch_df, batch_tag)
            bookmark.advance(batch_df, batch_tag)

    checkpoint_dir = Folder(topics.spark, run.checkpoint)
    if (start_offsets := checkpoint_dir.noted("_starts")) is None:
        start_offsets = list(subscribe(topics, names, bookmark, start).items())
        checkpoint_dir.note("_starts", start_offsets)
    unread_df = topics.stream(
        *names, start={tuple(key): offset for key, offset in start_offsets}
    )
    return run.catch_up(run.each_batch("reader", unread_df, write_and_commit))


def subscribe_at_start_position(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = datetime(2024, 3, 1, tzinfo=timezone.utc),
    since: datetime = datetime(2024, 2, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return daily record counts and offset ranges for three drink and nutrition topic consumers.

    They subscribe just before the first record sent at or after ``subscribed_at``, starting from
    the earliest offset, the latest offset and the timestamp ``since`` respectively. The remaining
    records arrive while the consumers are stopped.
    """
    topics = new_topics(spark, "subscribed")
    run = new_run(spark, "readers")
    backlog, pending = {}, {}
    for name, records_df in stored_topics(spark, data_dir, *JOIN_INPUTS).items():
        later_df = records_df.filter(
            unix_millis("rec_time") >= epoch_millis(subscribed_at)
        )
        cutoff_offset = later_df.agg(F.min("rec_offset")).first()[0]
        is_backlog = (
            lit(True) if cutoff_offset is None else col("rec_offset") < cutoff_offset
        )
        backlog[name], pending[name] = records_df.filter(is_backlog), records_df.filter(
            ~is_backlog
        )
    topics.forward(union_tagged(backlog, "topic"))

    names = list(backlog)
    start_modes = {"earliest": "earliest", "latest": "latest", "time": since}
    offsets_table = new_table(spark, "reader-positions", SAVED_POSITION_SCHEMA)
    sinks = {
        consumer: new_table(spark, "received", RECORD_SCHEMA)
        for consumer in start_modes
    }
    for consumer, start in start_modes.items():
        subscribe(topics, names, Bookmark(consumer, offsets_table), start)

    def resume_consumers() -> None:
        for consumer, start in start_modes.items():
            offsets = Bookmark(consumer, offsets_table)
            write = sinks[consumer].append
            start_reader(topics, names, offsets, start, write, run.part(consumer))

    replay(pending, topics, resume_consumers)
    topic_to_table = map_from_arrays(lit(names), lit(list(JOIN_INPUTS)))
    received_df = union_tagged(
        {mode: table.read() for mode, table in sinks.items()}, "start_mode"
    )
    return received_df.groupBy(
        "start_mode",
        topic_to_table[col("topic")].alias("source_table"),
        utc_date(col("rec_time")).alias("rec_date"),
    ).agg(
        count("*").alias("records"),
        F.min("rec_offset").alias("first_offset"),
        F.max("rec_offset").alias("last_offset"),
    )
