"""Test broker topics against a fake data source with the Kafka connector's schema and options."""

import json
import pickle
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from brewline.sources.broker import BrokerTopics
from brewline.sources.positions import SAVED_POSITION_SCHEMA, Bookmark
from brewline.sources.tables import new_table
from brewline.sources.topics import FolderTopics
from brewline.streaming.copies import start_mirror
from brewline.streaming.subscriptions import start_reader
from tests.builders import START, record, records
from tests.comparison import assert_rows_equal, rows_of


def fake_connector():
    """Build a fake Kafka connector that uses a directory as its bootstrap server address.

    Each message is assigned to partition 0 or 1 based on its key.
    """

    def read_messages(options):
        assert options["includeHeaders"] == "true"
        offsets_option = options["startingOffsets"]
        start_offsets = (
            {} if offsets_option == "earliest" else json.loads(offsets_option)
        )
        files = sorted(Path(options["kafka.bootstrap.servers"]).iterdir())
        log = [message for file in files for message in pickle.loads(file.read_bytes())]
        messages, next_offsets = [], Counter()
        for topic, key, value, headers in log:
            partition = len(key or "") % 2
            offset = next_offsets[topic, partition]
            next_offsets[topic, partition] += 1
            start_offset = (
                start_offsets[topic][str(partition)] if topic in start_offsets else 0
            )
            if topic in options["subscribe"].split(",") and offset >= start_offset:
                key_value_bytes = key and key.encode(), value and value.encode()
                messages.append(
                    (*key_value_bytes, topic, partition, offset, START, headers)
                )
        return messages

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, headers array<struct<key:string,value:binary>>"
            )

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            assert int(self.options["maxOffsetsPerTrigger"]) > 0
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            assert schema.names == ["topic", "key", "value", "headers"]
            return Writer(self.options)

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class Reader(OptionsMixin, DataSourceReader):
        def read(self, partition):
            return iter(read_messages(self.options))

    class StreamReader(OptionsMixin, SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            log = read_messages(self.options)
            return iter(log[start["read"] :]), {"read": len(log)}

        def readBetweenOffsets(self, start, end):
            return iter(read_messages(self.options)[start["read"] : end["read"]])

    class Writer(OptionsMixin, DataSourceWriter):
        def write(self, rows):
            file = Path(self.options["kafka.bootstrap.servers"], str(time.time_ns()))
            file.write_bytes(pickle.dumps([tuple(row) for row in rows]))
            return WriterCommitMessage()

    return FakeKafkaDataSource


@pytest.fixture
def broker(spark, tmp_path):
    spark.dataSource.register(fake_connector())
    (tmp_path / "broker").mkdir()
    return BrokerTopics(spark, str(tmp_path / "broker"), connector="stand_in")


def test_published_records_have_unique_offsets_and_keep_headers(spark, broker):
    df = spark.range(0, 4, numPartitions=1)
    broker.publish(
        df.select(lit("k").alias("rec_key"), lit("{}").alias("payload"), "id"), "t"
    )
    actual = broker.read("t", headers={"id": "bigint"}).orderBy("rec_offset").collect()
    assert [(row.topic, row.rec_key, row.payload, row.id) for row in actual] == [
        ("t", "k", "{}", n) for n in range(4)
    ]
    assert len({row.rec_offset for row in actual}) == 4


def test_mirror_round_trip_preserves_keys_payloads_and_timestamps(
    spark, broker, topics, run, tmp_path
):
    input_df = records(
        spark, [record(1, None, "é", 7.5, "a"), record(2, "k", None, 9, "b")]
    )
    topics.forward(input_df)
    target_topics = FolderTopics(spark, str(tmp_path / "returned"))
    for _ in range(2):
        start_mirror(topics, broker, ["a", "b"], run.part("out"))
    start_mirror(broker, target_topics, ["a", "b"], run.part("back"))
    assert_rows_equal(
        target_topics.read("a", "b").drop("rec_offset"),
        rows_of(input_df.drop("rec_offset")),
    )


@pytest.mark.parametrize("partitions", [{}, {"t": 2}], ids=["skipping", "seeking"])
def test_consumer_starts_at_latest_offset_without_data_loss_on_skewed_partitions(
    spark, broker, run, partitions
):
    broker = replace(broker, partitions=partitions)
    offsets_table = new_table(spark, "positions", SAVED_POSITION_SCHEMA)
    consumer_offsets = Bookmark("reader", offsets_table, partitioned=True)
    received = []

    def collect_payloads(batch_df, tag):
        received.extend(row.payload for row in batch_df.collect())

    for run_index, (key, count) in enumerate([("even", 3), ("even", 10), ("odd", 5)]):
        broker.forward(
            records(
                spark, [record(0, key, str(run_index), topic="t")] * count
            ).coalesce(1)
        )
        start_reader(
            broker,
            ["t"],
            consumer_offsets,
            "latest",
            collect_payloads,
            run.part(str(run_index)),
        )
    assert Counter(received) == {"1": 10, "2": 5}
    assert consumer_offsets.positions(["t"]) == {("t", 0): 13, ("t", 1): 5}
