"""Consumers that export topic records as lines of text, with exactly-once semantics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays
from pyspark.sql.streaming import StreamingQuery

from brewline.conventions import (
    BAND_TOPICS,
    DRINKS_TOPIC,
    JOINED_TOPIC,
    MILK_TOPICS,
    NUTRITION_TOPIC,
    TOTAL_TOPICS,
)
from brewline.functions.lines import (
    format_total_line,
    replace_line_breaks,
    format_record_line,
)
from brewline.session import cached, work_folder
from brewline.sources.dataset import POSITIONS, StoredTopics, read_table
from brewline.sources.folders import staging
from brewline.sources.positions import SAVED_POSITION_SCHEMA, Bookmark
from brewline.sources.tables import Table, new_table, validate_folder_name
from brewline.sources.topics import TopicSource
from brewline.streaming.runner import Run, new_run
from brewline.streaming.subscriptions import start_reader

RESULT_FEEDS = {
    "milk": tuple(MILK_TOPICS.values()),
    "join": (*BAND_TOPICS, JOINED_TOPIC),
}
TOTALS_FEED = "totals"
INPUT_FEED = "inputs"
INPUT_CONSUMER = "input_export"

_INDEX_SCHEMA = "topic string, rec_offset bigint, feed string, line_text string"


@dataclass(frozen=True)
class TextExport:
    """A directory of text files per feed, with an index mapping each line to its source record."""

    spark: SparkSession
    root: str

    @property
    def index(self) -> Table:
        """The table of exported lines, each with its topic, offset and feed."""
        return Table(self.spark, f"{self.root}/index", _INDEX_SCHEMA)

    def feed(self, name: str) -> Table:
        """Return the text-format table for the given feed."""
        return Table(
            self.spark,
            f"{self.root}/feeds/{validate_folder_name(name)}",
            "value string",
            "text",
        )

    def append(self, lines: DataFrame, tag: str) -> None:
        """Append a batch to the feeds and the index.

        ``lines`` must match the index schema and is evaluated twice.
        """
        with staging(self.spark, self.root) as staging_dir:
            text = lines.select(
                "feed", replace_line_breaks(col("line_text")).alias("value")
            )
            text.write.partitionBy("feed").text(staging_dir.path)
            for name, files in staging_dir.partitions().items():
                self.feed(name).commit(files, tag)
            self.index.append(lines, tag)


def start_export(
    topics: TopicSource,
    export: TextExport,
    run: Run,
    feeds: Mapping[str, Sequence[str]] = RESULT_FEEDS,
    line: Column | None = None,
) -> list[StreamingQuery]:
    """Export every record of the topics in ``feeds``, read as one stream from the earliest offset.

    ``line`` formats a record; the default shows its topic, key and payload.
    """
    topic_to_feed = {
        topic: feed for feed, feed_topics in feeds.items() for topic in feed_topics
    }
    feed = map_from_arrays(lit(list(topic_to_feed)), lit(list(topic_to_feed.values())))[
        col("topic")
    ]
    records = topics.stream(*topic_to_feed, any_order=True)

    def write_batch(batch: DataFrame, tag: str) -> None:
        with cached(
            _as_lines(batch, feed, format_record_line() if line is None else line)
        ) as lines:
            export.append(lines, tag)

    return run.catch_up(run.each_batch("export", records, write_batch))


def start_captions(
    topics: TopicSource, export: TextExport, run: Run
) -> list[StreamingQuery]:
    """Export every update of the two running totals, prefixed with its caption."""
    return start_export(
        topics, export, run, {TOTALS_FEED: TOTAL_TOPICS}, format_total_line()
    )


def start_following(
    topics: TopicSource,
    export: TextExport,
    bookmark: Bookmark,
    run: Run,
    names: Sequence[str] = (DRINKS_TOPIC, NUTRITION_TOPIC),
) -> list[StreamingQuery]:
    """Export records starting at the consumer offsets in ``bookmark``, and commit new offsets.

    A topic with no committed offset is read from its latest offset.
    """

    def write_batch(records: DataFrame, tag: str) -> None:
        export.append(_as_lines(records, lit(INPUT_FEED), format_record_line()), tag)

    return start_reader(topics, names, bookmark, "latest", write_batch, run)


def _as_lines(records: DataFrame, feed: Column, line: Column) -> DataFrame:
    return records.select(
        "topic", "rec_offset", feed.alias("feed"), line.alias("line_text")
    )


def export_result_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the router's three milk topics and the joiner's three topics, and return the lines."""
    export = TextExport(spark, work_folder(spark, "result-export"))
    start_export(StoredTopics(spark, data_dir), export, new_run(spark, "result-export"))
    return export.index.read()


def export_input_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the input consumer's unread drink and nutrition records, and return the lines."""
    export = TextExport(spark, work_folder(spark, "input-export"))
    offsets_table = new_table(spark, "input-export-position", SAVED_POSITION_SCHEMA)
    offsets = Bookmark(
        INPUT_CONSUMER, offsets_table, read_table(spark, data_dir, POSITIONS)
    )
    start_following(
        StoredTopics(spark, data_dir), export, offsets, new_run(spark, "input-export")
    )
    return export.index.read().drop("feed")


def caption_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a captioned line per stored update of the two totals, flagging the latest of each."""
    export = TextExport(spark, work_folder(spark, "captions"))
    start_captions(StoredTopics(spark, data_dir), export, new_run(spark, "captions"))
    lines = export.index.read().drop("feed")
    is_current = lit(False)
    for topic, last_offset in lines.groupBy("topic").max("rec_offset").collect():
        is_current |= (col("topic") == topic) & (col("rec_offset") == last_offset)
    return lines.withColumn("is_current", is_current)
