"""Test dumping, expiring, purging and partitioning stored topics."""

from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from brewline.conventions import DRINKS_TOPIC, JOINED_TOPIC
from brewline.functions.hashing import murmur2_partition
from brewline.plans.topics import dumps, retention
from brewline.schemas import PRODUCT_SCHEMA
from brewline.sources.dataset import ALL_RECORDS, POSITIONS
from brewline.sources.positions import MAX_PARTITIONS, SAVED_POSITION_SCHEMA
from brewline.sources.quoted_csv import LINE_ENDS
from brewline.sources.tables import Table, new_table
from brewline.sources.topics import FolderTopics, new_topics
from brewline.streaming import partitions
from tests.builders import (
    drink,
    make_df,
    make_product,
    products,
    record,
    records,
    read_stored_rows,
)
from tests.comparison import assert_rows_equal, rows_of
from tests.crashes import crash_after_every_commit

WEEK_SECONDS = timedelta(days=7).total_seconds()


def murmur2(data):
    def multiply_uint32(value):
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(data)
    while len(data) >= 4:
        word = multiply_uint32(int.from_bytes(data[:4], "little"))
        data = data[4:]
        state = multiply_uint32(state) ^ multiply_uint32(word ^ word >> 24)
    if data:
        state = multiply_uint32(state ^ int.from_bytes(data, "little"))
    state = multiply_uint32(state ^ state >> 13)
    return state ^ state >> 15


@pytest.fixture
def quarantine(spark):
    return new_table(spark, "malformed", dumps.MALFORMED_SCHEMA)


@pytest.mark.parametrize("line_end", LINE_ENDS)
def test_dump_round_trip_preserves_arbitrary_text(
    spark, topics, quarantine, tmp_path, line_end
):
    rng = Random(0)

    def generate_text():
        text = "".join(
            rng.choices([*'a ,""\\\r\n\t#\0é🙂', "null"], k=rng.randrange(6))
        )
        return rng.choice([text] * 9 + [None])

    rows = [
        record(n - 5, generate_text(), generate_text(), -(n**3) / 1000, "t")
        for n in range(20_000)
    ]
    input_df = records(
        spark, [*rows, record(2**63 - 1, "long", 'x\r\n"' * 500_000, topic="t")]
    )
    dumps.dump_records(input_df.repartition(2), str(tmp_path / "dump"), line_end)
    header = f"rec_offset,topic,rec_key,payload,rec_time{LINE_ENDS[line_end]}".encode()
    assert [file.read_bytes()[: len(header)] for file in tmp_path.glob("dump/p*")] == [
        header
    ] * 2
    dumps.restore_records(str(tmp_path / "dump"), topics, quarantine)
    assert_rows_equal(topics.read("t"), rows_of(input_df))


def test_restore_quarantines_malformed_records_and_rejects_dump(
    spark, topics, quarantine, tmp_path
):
    input_df = records(spark, [record(n, "k", "v", topic="t") for n in range(3)])
    dumps.dump_records(input_df.coalesce(1), str(tmp_path / "dump"))
    (file,) = tmp_path.glob("dump/part*")
    # Deliberately corrupted records.
    corrupted_csv = (
        file.read_text().replace("0,t,k", "zero,t,k").replace("1,t,k", "1,t")
    )
    file.rename(file.with_name("damaged.csv")).write_text(corrupted_csv)
    with pytest.raises(dumps.IncompleteDump):
        dumps.restore_records(str(tmp_path / "dump"), topics, quarantine)
    expected_reasons = [
        ("damaged.csv", "bad_offset"),
        ("damaged.csv", "wrong_field_count"),
    ]
    assert_rows_equal(quarantine.read().select("file_name", "reason"), expected_reasons)
    assert topics.read("t").isEmpty()


def test_expiry_reclaims_storage_and_is_idempotent(spark, topics):
    keys_and_times = zip(
        ["a", "a", None, "b", None, "b", "b"], [0, 0, 0, 0.999, 1, 0, WEEK_SECONDS + 1]
    )
    rows = [
        record(n, key, None, seconds, JOINED_TOPIC)
        for n, (key, seconds) in enumerate(keys_and_times)
    ]
    topics.forward(records(spark, rows).withColumn("note", lit("header")))
    offsets_df = make_df(spark, [("slow", JOINED_TOPIC, 0, 5)], SAVED_POSITION_SCHEMA)
    for expected_removed in (3, 0):
        report_df = retention.expire_topics(topics, [JOINED_TOPIC], offsets_df)
        assert rows_of(report_df) == [(JOINED_TOPIC, 4, expected_removed)]
    retained_df = (
        topics.read_whole(JOINED_TOPIC)
        .filter("note = 'header'")
        .select("rec_offset", "kept_as")
    )
    assert_rows_equal(
        retained_df, [(1, "current"), (4, "recent"), (5, "unread"), (6, "recent")]
    )

    (commit,) = topics.table(JOINED_TOPIC).history()
    retention.expire_topics(
        FolderTopics(spark, topics.root), [JOINED_TOPIC], offsets_df
    )
    assert Path(commit.path).exists()


def test_interrupted_purge_completes_on_retry_and_is_logged_once(
    spark, topics, send, monkeypatch
):
    products_table = new_table(spark, "products", PRODUCT_SCHEMA)
    products_table.replace(
        products(spark, [make_product(1), make_product(2, product_name="Back")])
    )
    send(
        DRINKS_TOPIC,
        ("Latte", None, 5),
        ("Latte", "{}", 4),
        ("Back", None, 0),
        ("Back", "{}", 0),
    )
    null_key_records = [(None, drink(), 5), (None, drink(), 5.001)]
    send("other", *null_key_records, ("Mocha", drink(), 0), ("Latte", "", 0))
    topic_tables = {name: topics.table(name) for name in (DRINKS_TOPIC, "other")}
    purge_log = new_table(spark, "log", retention.PURGE_LOG_SCHEMA)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "rewrite", lambda *_: 1 / 0)
        retention.purge_withdrawn(products_table, topic_tables, DRINKS_TOPIC, purge_log)
    for expected_removed in (4, 0):
        counts_df = retention.purge_withdrawn(
            products_table, topic_tables, DRINKS_TOPIC, purge_log
        )
        assert rows_of(counts_df.groupBy("product_name").sum()) == [
            ("Latte", expected_removed, 2)
        ]
    expected_log = [("coffee_products", 1), (DRINKS_TOPIC, 1), ("other", 2)]
    assert_rows_equal(purge_log.read().select("source_table", "removed"), expected_log)
    assert rows_of(products_table.read().select("id")) == [(2,)]
    assert_rows_equal(
        topics.read(*topic_tables).select("rec_offset"), zip([0, 2, 3, 5, 6])
    )
    assert topics.end("other") == 8


def test_murmur2_partition_matches_producer_partitioner(spark):
    keys = ["abc", *("é🙂 key of some length"[:end] for end in range(20))]
    keys_df = make_df(spark, zip(keys), "key string")
    actual = keys_df.select(murmur2_partition(col("key"), 12)).collect()
    assert actual[0][0] == 3
    assert [row[0] for row in actual] == [
        murmur2(key.encode()) % 2**31 % 12 for key in keys
    ]


def test_consumers_resume_in_each_new_partition_despite_crashes(
    spark, odd_dir, monkeypatch
):
    rows_by_partition = defaultdict(list)
    null_key_counts = Counter()
    for row in sorted(
        read_stored_rows(odd_dir, *ALL_RECORDS), key=lambda row: row["rec_offset"]
    ):
        topic, key = row["topic"], row["rec_key"]
        partition = (
            null_key_counts[topic] if key is None else murmur2(key.encode()) % 2**31
        )
        null_key_counts[topic] += key is None
        rows_by_partition[topic, partition % 12].append(row)

    commits = sorted(
        read_stored_rows(odd_dir, POSITIONS), key=lambda row: row["commit_id"]
    )
    expected = []
    committed_offsets = {
        (row["consumer"], row["topic"]): row["next_offset"] for row in commits
    }
    for subscription, next_offset in committed_offsets.items():
        for partition in range(12):
            rows = rows_by_partition[subscription[1], partition]
            unread = [row for row in rows if row["rec_offset"] >= next_offset]
            unread_bytes = sum(len((row["payload"] or "").encode()) for row in unread)
            first_source_offset = unread[0]["rec_offset"] if unread else None
            start_offset = len(rows) - len(unread)
            expected.append(
                (
                    *subscription,
                    partition,
                    start_offset,
                    len(unread),
                    unread_bytes,
                    first_source_offset,
                    len(rows),
                )
            )

    crashes = crash_after_every_commit(spark, monkeypatch)
    assert_rows_equal(partitions.move_topics_to_partitions(spark, odd_dir), expected)
    assert crashes


def test_consumer_advances_when_only_one_partition_has_new_records(spark, run):
    topics = new_topics(spark, "partitioned", partitioned=True)
    offsets_table = new_table(spark, "positions", SAVED_POSITION_SCHEMA)
    offsets_table.replace(
        make_df(spark, [("me", "t", 0, 8), ("me", "t", 1, 0)], SAVED_POSITION_SCHEMA)
    )
    delivered_table = new_table(spark, "delivered", partitions.DELIVERED_SCHEMA)
    for partition, num_rows in enumerate([10, 3]):
        rows = [
            record(n * MAX_PARTITIONS + partition, "k", None, topic="t")
            for n in range(num_rows)
        ]
        topics.forward(records(spark, rows))
        partitions.start_deliveries(
            topics, ["t"], offsets_table, delivered_table, run.part(str(partition))
        )
    assert delivered_table.read().count() == 5
    assert_rows_equal(offsets_table.read(), [("me", "t", 0, 10), ("me", "t", 1, 3)])
