"""Test that streaming jobs process large batches with few state updates and unchanged results."""

import json
import random

import pytest

from brewline.conventions import DRINKS_TOPIC, NUTRITION_TOPIC
from brewline.definitions import load_sql_definition
from brewline.sources.dataset import DRINKS, NUTRITION
from brewline.streaming import current, joins, pairing
from tests.builders import drink, record, write_data_folder
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.crashes import crash_after_every_commit

MINUTES = 12_000


@pytest.fixture
def long_backlog(send):
    """Publish one drink record and one matching nutrition record per minute of event time."""
    for topic in (DRINKS_TOPIC, NUTRITION_TOPIC):
        send(topic, *((f"key {n % 50}", "{}", 60 * n) for n in range(MINUTES)))


@pytest.fixture
def dense_dir(tmp_path):
    """Write minute-aligned records so that many are exactly one window apart. Some arrive late."""
    rng = random.Random(5)
    tables = {DRINKS: [], NUTRITION: []}
    keys = [None, *["busy"] * 20, *map(str, range(40))]
    for offset in range(3_000):
        seconds = 60 * (offset // 12 - rng.choice([0, 0, 0, 5, 10, 10, 11, 25]))
        candidates = [
            (DRINKS, drink(calories=offset)),
            (NUTRITION, json.dumps({"sugar_g": offset})),
        ]
        table, payload = rng.choice(candidates)
        payload = None if rng.random() < 0.05 else payload
        tables[table].append(record(offset, rng.choice(keys), payload, seconds))
    return write_data_folder(tmp_path, tables)


def count_state_rows_updated(queries):
    return sum(
        batch.stateOperators[0].numRowsUpdated for batch in queries[-1].recentProgress
    )


def test_join_without_grace_keeps_only_backlog_tail_in_state(topics, run, long_backlog):
    queries = joins.start_join_without_grace(topics, run)
    assert topics.read(joins.PAIRS_TOPIC).count() == MINUTES
    assert 0 < count_state_rows_updated(queries) < 100


def test_outer_join_keeps_only_backlog_tail_in_state(topics, run, long_backlog):
    queries = joins.start_outer_join(topics, run)
    assert topics.read(joins.OUTER_PAIRS_TOPIC).count() == MINUTES
    assert 0 < count_state_rows_updated(queries) < 100


def test_bulk_outer_join_emits_exactly_once_despite_crashes(
    spark, dense_dir, monkeypatch
):
    monkeypatch.setattr(pairing, "BULK_RECORDS", 0)
    crashes = crash_after_every_commit(spark, monkeypatch)
    query = joins.stream_outer_join
    assert_matches_sql(query(spark, dense_dir), load_sql_definition(query), dense_dir)
    assert crashes


def test_product_state_is_bucketed_and_survives_restart(topics, run, send):
    stream_df = topics.stream(DRINKS_TOPIC)
    send(DRINKS_TOPIC, *((None, drink(product_name=str(n)), 0) for n in range(10_000)))
    queries = current.start_band_alerts(stream_df, topics, run, expected_records=10_000)
    assert count_state_rows_updated(queries) == 10
    send(
        DRINKS_TOPIC,
        *((None, drink(product_name=str(n), calories=n), 0) for n in (199, 200)),
    )
    queries = current.start_band_alerts(
        stream_df, topics, run, expected_records=1_000_000
    )
    assert count_state_rows_updated(queries) <= 2
    assert_rows_equal(topics.read(current.ALERTS_TOPIC).select("rec_key"), [("200",)])
