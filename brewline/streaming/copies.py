"""Topic replication: a date-partitioned archive, and mirroring between a broker and folders."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from brewline.functions.times import utc_date
from brewline.operators.keyed import union_tagged
from brewline.schemas import RECORD_FIELDS, RECORD_SCHEMA
from brewline.session import work_folder
from brewline.sources.dataset import (
    INPUT_RECORDS,
    TOPIC_BY_TABLE,
    StoredTopics,
    stream_table,
)
from brewline.sources.topics import Topics, TopicSource, new_topics
from brewline.streaming.runner import Run, new_run

_ARCHIVE_PARTITION_COLUMNS = ["source_table", "rec_date"]
_ARCHIVE_SCHEMA = f"{RECORD_SCHEMA}, source_table string, rec_date date"


def start_archive(
    sources: Mapping[str, DataFrame], path: str, run: Run
) -> list[StreamingQuery]:
    """Archive each stream's new records under ``path``, partitioned by source name and UTC date.

    Late records are written as additional files in their own date partition. Spark's file sink
    logs the files of each committed batch, so readers never see an interrupted run's output.
    """
    records = union_tagged(sources, "source_table")
    dated = records.withColumn("rec_date", utc_date(col("rec_time")))
    # Rebalance to write small date partitions as one file and split large ones across tasks.
    writer = dated.hint(
        "rebalance", *_ARCHIVE_PARTITION_COLUMNS
    ).writeStream.partitionBy(*_ARCHIVE_PARTITION_COLUMNS)
    writer = writer.format("parquet").option("path", path)
    return run.catch_up(run.start(records.sparkSession, "archive", writer))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive. Filters on ``source_table`` or ``rec_date`` enable partition pruning."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path)


def restore_days(
    archive: DataFrame, topics: Topics, first_day: date, last_day: date
) -> None:
    """Republish the archived records in an inclusive date range to their topics for replay.

    They get new offsets, so consumers already past the original offsets also receive them.
    """
    records = archive.filter(col("rec_date").between(first_day, last_day)).select(
        *RECORD_FIELDS
    )
    if names := [row.topic for row in records.select("topic").distinct().collect()]:
        topics.publish_again(records, names)


def start_mirror(
    source: TopicSource, target: Topics, names: Sequence[str], run: Run
) -> list[StreamingQuery]:
    """Mirror the topics in ``names`` from ``source`` to ``target``, each broker- or folder-backed.

    Partitions advance at different rates, so records get new offsets in an unpartitioned target.
    """

    def mirror_batch(records: DataFrame, tag: str) -> None:
        if source.partitioned != target.partitioned:
            target.publish_again(records, names, tag)
        else:
            target.forward(records, tag)

    return run.catch_up(run.each_batch("mirror", source.stream(*names), mirror_batch))


def archive_topics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topics into an archive and return its statistics per topic and day."""
    archive_path = work_folder(spark, "archive")
    sources = {name: stream_table(spark, data_dir, name) for name in INPUT_RECORDS}
    start_archive(sources, archive_path, new_run(spark, "archive"))
    return (
        read_archive(spark, archive_path)
        .groupBy(*_ARCHIVE_PARTITION_COLUMNS)
        .agg(
            count("*").alias("records"),
            F.min("rec_offset").alias("first_offset"),
            F.max("rec_offset").alias("last_offset"),
            F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        )
    )


def mirror_broker_topics(
    spark: SparkSession, data_dir: str, broker: Topics | None = None
) -> DataFrame:
    """Mirror the input topics to ``broker`` and back into folders, and return the result.

    If no broker is given, a second folder-backed topic store is used instead.
    """
    broker = broker or new_topics(spark, "mirror-out")
    round_trip_topics = new_topics(spark, "mirror-back")
    run = new_run(spark, "mirror")
    names = list(TOPIC_BY_TABLE.values())
    start_mirror(StoredTopics(spark, data_dir), broker, names, run.part("out"))
    start_mirror(broker, round_trip_topics, names, run.part("back"))
    return round_trip_topics.read(*names)
