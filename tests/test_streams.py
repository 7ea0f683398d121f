"""Tests for streaming job output across micro-batches. Malformed payloads are intentional."""

import json
import time
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, count, count_distinct

from brewline.conventions import (
    COUNT_TOPIC,
    DRINKS_TOPIC,
    JOINED_TOPIC,
    MILK_TOPICS,
    NUTRITION_TOPIC,
    PRODUCTS_TOPIC,
    SUM_TOPIC,
    dead_letter_topic,
)
from brewline.definitions import load_sql_definition
from brewline.functions.checks import ERROR_FIELD_TYPES
from brewline.operators.interval_join import SALT_BUCKET_SCHEMA
from brewline.operators.keyed import latest_per_key
from brewline.plans.topics.monitoring import count_and_preview
from brewline.plans.topics.totals import final_totals
from brewline.sources.dataset import DRINKS, INPUT_RECORDS, NUTRITION, read_tables
from brewline.sources.positions import SAVED_POSITION_SCHEMA, Bookmark
from brewline.sources.tables import new_table
from brewline.streaming import copies, current, exports, joins, windows
from brewline.streaming.backlog import start_with_catch_up
from brewline.streaming.joiner import Joiner
from brewline.streaming.router import start_router
from brewline.streaming.runner import Run, stop_all
from brewline.streaming.timed import stream_timed_updates
from tests.brute_force import latest_merged_pairs
from tests.builders import (
    START,
    drink,
    make_df,
    record,
    read_stored_rows,
    write_data_folder,
)
from tests.comparison import assert_matches_sql, assert_rows_equal, rows_of
from tests.odd_data import SKEWED_NAME


def read_payloads(topics, topic):
    return [row.payload for row in topics.read(topic).orderBy("rec_offset").collect()]


def read_dead_letter_faults(topics, topic):
    dead_letter_df = topics.read(dead_letter_topic(topic), headers=ERROR_FIELD_TYPES)
    return rows_of(dead_letter_df.orderBy("rec_offset").select(*ERROR_FIELD_TYPES))


def count_state_rows(queries):
    return queries[-1].lastProgress.stateOperators[0].numRowsTotal


def test_router_publishes_each_total_once_per_batch(topics, run, send):
    batches = [
        [(0, 199), (0, 200), (0, 201)],
        [(5, 250), (9, 300)],
        [(0, 2_000_000_000)] * 2 + [(0, "?")],
    ]
    for batch in batches:
        send(
            PRODUCTS_TOPIC,
            *((None, drink(milk=milk, calories=kcal), 0) for milk, kcal in batch),
        )
        start_router(topics, run)
    assert read_payloads(topics, COUNT_TOPIC) == ["1", "3", "5"]
    assert read_payloads(topics, SUM_TOPIC) == ["600", "4000000600"]
    assert [topics.read(topic).count() for topic in MILK_TOPICS.values()] == [3, 1, 1]
    assert read_dead_letter_faults(topics, PRODUCTS_TOPIC) == [
        ("unreadable_field", "calories")
    ]


def test_joiner_publishes_updates_and_evicts_expired_state(topics, run, send):
    joiner = Joiner(topics, run)
    send(
        DRINKS_TOPIC,
        ("k", drink(product_name="Iced_Tea"), 0),
        ("k", '{"calories":200}', 0),
    )
    joiner.start()
    send(
        NUTRITION_TOPIC,
        ("k", '{"sugar_g":1}', 300),
        ("k", "{cut", 0),
        ("k", '{"sugar_g":2}', 7200),
    )
    joiner.start()
    send(DRINKS_TOPIC, ("k", drink(product_name="Iced_Tea"), 7200))
    joiner.start()
    send(DRINKS_TOPIC, ("other", drink(), 7200))
    join_query, _ = joiner.start()
    assert [
        json.loads(text)["sugar_g"] for text in read_payloads(topics, JOINED_TOPIC)
    ] == [1, 2]
    assert count_state_rows([join_query]) == 4
    assert read_payloads(topics, "high-calorie-drinks") == ['{"calories":200}']
    assert read_dead_letter_faults(topics, DRINKS_TOPIC) == [
        ("missing_field", "product_name")
    ]
    assert read_dead_letter_faults(topics, NUTRITION_TOPIC) == [("not_object", None)]


def test_joiner_state_stays_bounded_with_one_idle_input(topics, run, send):
    joiner, state_row_counts = Joiner(topics, run), []
    for day in range(4):
        send(DRINKS_TOPIC, *((f"key {n}", drink(), day * 86_400) for n in range(10)))
        state_row_counts.append(count_state_rows(joiner.start()[:1]))
    assert state_row_counts == [20, 40, 40, 40]
    assert len(list(Path(run.path("candidates")).glob("0*"))) == 1


@pytest.mark.parametrize("grace", [0, 1000])
def test_joiner_matches_within_grace_and_dead_letters_late_records(
    spark, topics, run, send, grace
):
    salt_buckets_df = make_df(spark, [("edge", 5)], SALT_BUCKET_SCHEMA)
    joiner = Joiner(topics, run, grace=timedelta(seconds=grace), lanes=salt_buckets_df)
    send(NUTRITION_TOPIC, ("old", "{}", 0), ("edge", "{}", 6300))
    for _ in range(3):
        send(NUTRITION_TOPIC, ("clock", "{}", 7200 + grace))
        joiner.start()
    late = drink(product_name="Late")
    on_time = drink(product_name="In time")
    send(DRINKS_TOPIC, ("old", late, 0), ("edge", on_time, 6600))
    joiner.start()
    assert rows_of(topics.read(JOINED_TOPIC).select("rec_key")) == [("In time",)]
    assert read_payloads(topics, dead_letter_topic(DRINKS_TOPIC)) == [late]
    assert read_dead_letter_faults(topics, DRINKS_TOPIC) == [("late", None)]
    assert read_payloads(topics, "low-calorie-drinks") == [late, on_time]


def test_batch_updates_state_only_for_affected_products(topics, run, send):
    stream = topics.stream(DRINKS_TOPIC)
    send(DRINKS_TOPIC, *((None, drink(product_name=str(n)), 0) for n in range(50)))
    current.start_current_totals(stream, topics, run)
    send(
        DRINKS_TOPIC,
        *((None, drink(product_name="7", calories=n), 0) for n in range(300)),
    )
    (query,) = current.start_current_totals(stream, topics, run)
    state = query.lastProgress.stateOperators[0]
    assert (state.numRowsTotal, state.numRowsUpdated) == (50, 1)
    totals = json.loads(read_payloads(topics, current.MILK_TOTALS_TOPIC)[-1])
    assert totals == {"variants": 50, "over_200": 1, "total_calories": 49 * 150 + 299}


def test_router_processes_backlog_in_bounded_batches(spark, topics, run, send):
    for _ in range(3):
        send(PRODUCTS_TOPIC, (None, drink(milk=0, calories=300), 0))
    routing_query, _ = start_router(replace(topics, batch_bytes=1), run)
    assert [progress.numInputRows for progress in routing_query.recentProgress] == [
        1,
        1,
        1,
    ]
    assert [read_payloads(topics, topic)[-1] for topic in (COUNT_TOPIC, SUM_TOPIC)] == [
        "3",
        "900",
    ]


def test_catch_up_processes_commits_in_order_without_duplicates(topics, run, send):
    batch_offsets = []

    def collect_offsets(batch, tag):
        batch_offsets.append(sorted(row.rec_offset for row in batch.collect()))

    def start_job(source_topics, run):
        return run.catch_up(
            run.each_batch("job", source_topics.stream("t"), collect_offsets)
        )

    for _ in range(3):
        send("t", *[("k", "v", 0)] * 2)
    start_with_catch_up(start_job, replace(topics, batch_bytes=1), ["t"], run)
    topics.keep_only(topics.read("t").filter("rec_offset > 2"), ["t"])
    send("t", ("k", "v", 0))
    start_with_catch_up(start_job, topics, ["t"], run)
    assert batch_offsets == [[0, 1], [2, 3], [4, 5], [6]]

    start_with_catch_up(start_job, topics, ["t"], run.part("newcomer"))
    assert batch_offsets[-1] == [3, 4, 5, 6]


@pytest.mark.parametrize(
    "query",
    [
        joins.stream_join_no_grace,
        joins.stream_outer_join,
        windows.stream_product_sessions,
        windows.stream_trending_products,
    ],
)
def test_handles_pre_epoch_timestamps(spark, tmp_path, query):
    seconds = [-(START.timestamp() + 86_400 * 200), -START.timestamp(), 0]
    records = [
        record(n, "k", drink(calories=300), sec) for n, sec in enumerate(seconds)
    ]
    data_dir = write_data_folder(tmp_path, {DRINKS: records, NUTRITION: records})
    result = query(spark, data_dir)
    assert result.count() >= 3
    assert_matches_sql(result, load_sql_definition(query), data_dir)


def test_join_without_grace_reports_late_records_and_evicts_state(
    spark, topics, run, send
):
    send(DRINKS_TOPIC, ("old", "d", 0), ("clock", "d", 7200))
    send(NUTRITION_TOPIC, ("old", "n", 0), ("edge", "n", 6300), ("clock", "n", 7200))
    queries = joins.start_join_without_grace(topics, run)
    assert queries[-1].lastProgress.stateOperators[0].numRowsRemoved > 0
    send(DRINKS_TOPIC, ("old", "d", 1), ("edge", "d", 6600), ("edge", "d", 6599.999))
    joins.start_join_without_grace(topics, run)
    assert_rows_equal(
        topics.read(joins.PAIRS_TOPIC).select("rec_key"),
        [("old",), ("clock",), ("edge",)],
    )
    report = joins.lateness_report(spark, run).read().drop("stream_time")
    assert_rows_equal(report, [(DRINKS_TOPIC, 5, 2), (NUTRITION_TOPIC, 3, 0)])
    assert len(list(Path(run.path("on-time")).glob("0*"))) == 1


def test_outer_join_emits_unmatched_drinks_after_window_closes(topics, run, send):
    send(DRINKS_TOPIC, ("lonely", drink(), 0), (None, drink(), 0))
    send(NUTRITION_TOPIC, ("other", "{}", 0))
    joins.start_outer_join(topics, run)
    assert (
        topics.read(joins.OUTER_PAIRS_TOPIC).filter("rec_key = 'lonely'").count() == 0
    )
    for topic in (DRINKS_TOPIC, NUTRITION_TOPIC):
        send(topic, (None, None, 1000))
    queries = joins.start_outer_join(topics, run)
    nutrition_offsets = [
        json.loads(text)["nutrition_offset"]
        for text in read_payloads(topics, joins.OUTER_PAIRS_TOPIC)
    ]
    assert nutrition_offsets == [None, None] and count_state_rows(queries) == 0


def test_salting_preserves_outer_join_results(spark, odd_dir, monkeypatch):
    salt_buckets_df = make_df(spark, [(SKEWED_NAME, 3), ("", 2)], SALT_BUCKET_SCHEMA)
    monkeypatch.setattr(joins, "plan_lanes", lambda *args: salt_buckets_df)
    query = joins.stream_outer_join
    assert_matches_sql(query(spark, odd_dir), load_sql_definition(query), odd_dir)


def test_session_state_persists_across_restarts_until_window_closes(
    spark, topics, run, send
):
    table = new_table(spark, "sessions", windows.SESSION_SCHEMA)
    for seconds in (0, 300, 600.001):
        send(DRINKS_TOPIC, ("k", drink(), seconds))
        windows.start_sessions(topics.stream(DRINKS_TOPIC), table, run)
    assert table.read().count() == 0
    send(DRINKS_TOPIC, (None, None, 2000))
    assert (
        count_state_rows(
            windows.start_sessions(topics.stream(DRINKS_TOPIC), table, run)
        )
        == 0
    )
    assert_rows_equal(table.read().select("records"), [(2,), (1,)])


def test_low_calorie_drinks_advance_trending_watermark(spark, topics, run, send):
    table = new_table(spark, "rankings", windows.RANKING_SCHEMA)
    send(
        DRINKS_TOPIC,
        ("k", drink(calories=200), 0),
        ("k", drink(calories=1), 2 * 86_400),
    )
    assert (
        count_state_rows(
            windows.start_trending(topics.stream(DRINKS_TOPIC), table, run)
        )
        == 0
    )
    assert rows_of(table.read().drop("window_start")) == [(1, "Latte", 1)] * 4


def test_running_job_merges_updates_between_triggers(topics, tmp_path, send):
    high_calorie = (None, drink(calories=300), 0)
    send(PRODUCTS_TOPIC, high_calorie, high_calorie)
    queries = start_router(
        topics, Run(str(tmp_path / "timed"), every=timedelta(seconds=1))
    )
    try:
        assert read_payloads(topics, COUNT_TOPIC) == ["2"]
        send(PRODUCTS_TOPIC, high_calorie, high_calorie, high_calorie)
        deadline = time.monotonic() + 120
        while (
            len(topics.table(COUNT_TOPIC).commits()) < 2 and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        stop_all(queries)
    assert read_payloads(topics, COUNT_TOPIC) == ["2", "5"]


def test_service_publishes_every_trigger_and_converges_to_batch_result(
    spark, small_dir
):
    updates = stream_timed_updates(spark, small_dir)
    assert spark.streams.active == []
    per_tick = updates.groupBy("topic", "tick").agg(
        count("*") == count_distinct("rec_key")
    )
    output_topics = (COUNT_TOPIC, SUM_TOPIC, JOINED_TOPIC)
    assert_rows_equal(
        per_tick, [(topic, tick, True) for topic in output_topics for tick in (1, 2, 3)]
    )

    latest_df = latest_per_key(updates, ["topic", "rec_key"], ["tick"]).drop("tick")
    is_joined = col("topic") == JOINED_TOPIC
    assert_matches_sql(
        latest_df.filter(~is_joined), load_sql_definition(final_totals), small_dir
    )
    expected = latest_merged_pairs(
        read_stored_rows(small_dir, DRINKS), read_stored_rows(small_dir, NUTRITION)
    )
    joined = [
        (row.rec_key, json.loads(row.payload))
        for row in latest_df.filter(is_joined).collect()
    ]
    assert_rows_equal(
        joined, [(pair.merged["product_name"], pair.merged) for pair in expected]
    )


def test_query_failure_stops_all_job_queries(spark, topics, tmp_path, send):
    def fail(batch, tag):
        raise OSError("disk full")

    send("t", (None, "", 0))
    run = Run(str(tmp_path / "timed"), every=timedelta(seconds=1))
    healthy_query = run.each_batch(
        "healthy", topics.stream("t"), lambda batch, tag: None
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        run.catch_up(healthy_query, run.each_batch("failing", topics.stream("t"), fail))
    assert spark.streams.active == []


def test_export_writes_each_record_once_to_its_feed(spark, topics, run, send, tmp_path):
    export = exports.TextExport(spark, str(tmp_path / "export"))
    for topic in ("no_milk_drinks", JOINED_TOPIC, "ignored"):
        send(topic, (None, "two\r\nlines", 0))
        exports.start_export(topics, export, run)
    for feed, topic in [("milk", "no_milk_drinks"), ("join", JOINED_TOPIC)]:
        text = "".join(
            file.read_text() for file in Path(export.feed(feed).path).rglob("*.txt")
        )
        assert text == f"Topic: {topic}, Key: null, Value: two  lines\n"


def test_consumer_starts_at_latest_and_resumes_from_saved_offsets(
    spark, topics, run, send, tmp_path
):
    export = exports.TextExport(spark, str(tmp_path / "export"))
    offsets = Bookmark("reader", new_table(spark, "positions", SAVED_POSITION_SCHEMA))
    for payload, checkpoint in [("before", "a"), ("first", "a"), ("second", "b")]:
        send(DRINKS_TOPIC, ("k", payload, 0))
        exports.start_following(topics, export, offsets, run.part(checkpoint))
    lines = export.feed(exports.INPUT_FEED).read().collect()
    assert sorted(row.value.split()[-1] for row in lines) == ["first", "second"]
    assert offsets.positions([DRINKS_TOPIC]) == {(DRINKS_TOPIC, 0): 3}


def test_count_and_preview_resumes_from_saved_offsets(spark, topics, send):
    offsets = Bookmark("counter", new_table(spark, "positions", SAVED_POSITION_SCHEMA))
    counts = []
    for size in (3, 2):
        send("t", *[("k", "v", 0)] * size)
        result = count_and_preview(topics.read("t"), "t", offsets, preview=2)
        counts.append(sorted(rows_of(result.select("place", "records", "new_records"))))
    assert counts == [
        [(0, n, new), (1, None, None), (2, None, None)] for n, new in [(3, 3), (5, 2)]
    ]


def test_archive_partitions_all_records_by_date(spark, odd_dir):
    partition_offsets = defaultdict(list)
    payload_bytes = Counter()
    for name in INPUT_RECORDS:
        for row in read_stored_rows(odd_dir, name):
            partition_offsets[name, row["rec_time"].date()].append(row["rec_offset"])
            payload_bytes[name, row["rec_time"].date()] += len(
                (row["payload"] or "").encode()
            )
    expected = [
        (*key, len(offsets), min(offsets), max(offsets), payload_bytes[key])
        for key, offsets in partition_offsets.items()
    ]
    assert_rows_equal(copies.archive_topics_by_day(spark, odd_dir), expected)


def test_archive_includes_late_records_and_ignores_uncommitted_files(
    spark, topics, run, send, tmp_path
):
    archive_dir = tmp_path / "archive"
    for rows in ([("k", "a", 0), ("k", "b", 86_400)], [("k", "late", 1)], []):
        send("t", *rows)
        copies.start_archive({"t": topics.stream("t")}, str(archive_dir), run)
    partition_dir = archive_dir / "source_table=t" / "rec_date=2024-01-01"
    # Simulate a file that an interrupted run wrote but never committed to the log.
    (partition_dir / "part-unfinished.parquet").write_bytes(
        next(partition_dir.glob("*.parquet")).read_bytes()
    )
    archived_rows = copies.read_archive(spark, str(archive_dir)).collect()
    assert sorted((row.rec_date.day, row.payload) for row in archived_rows) == [
        (1, "a"),
        (1, "late"),
        (2, "b"),
    ]


def test_mirrored_topics_equal_their_source(spark, odd_dir):
    source = read_tables(spark, odd_dir, INPUT_RECORDS).drop("source_table")
    assert_rows_equal(copies.mirror_broker_topics(spark, odd_dir), rows_of(source))
