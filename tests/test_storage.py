"""Test table storage, topic storage and the shared checkpoint folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from brewline.session import IterationCheckpointer, materialize, shared_folder
from brewline.sources.folders import Folder
from brewline.sources.positions import (
    collect_positions,
    is_unread,
    compute_next_offsets,
)
from brewline.sources.tables import KeyedTable, Table
from brewline.sources.topics import FolderTopics
from brewline.streaming.copies import restore_days
from tests.builders import START, make_df, record, records
from tests.comparison import assert_rows_equal, rows_of


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id bigint")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_and_replace(spark, table):
    assert ids(table.read()) == []
    table.append(spark.range(2))
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 5).alias("id")))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 0, 1], [5, 5, 6])


def test_append_is_idempotent_per_tag(spark, table):
    for tag in ("run-11", "11", "run-11"):
        table.append(spark.range(1), tag)
    assert ids(table.read()) == [0, 0]
    assert ids(table.read(before="11")) == [0]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(raise_error("broken"))
    with pytest.raises((PySparkException, Py4JJavaError), match="broken"):
        table.replace(spark.range(100).select(fail_on_last_row.alias("id")))
    assert ids(table.read()) == [0, 1]


def test_replace_rejects_non_table_folder(spark, table):
    Path(table.path).mkdir()
    Path(table.path, "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="not a table"):
        table.replace(spark.range(1))
    assert Path(table.path, "notes.txt").read_text() == "keep"


def test_user_supplied_folder_cannot_be_discarded(spark, tmp_path):
    for folder in (
        Folder(spark, str(tmp_path)),
        Folder.fresh(spark, f"{tmp_path}/") / "..",
    ):
        with pytest.raises(PermissionError):
            folder.discard()
    assert tmp_path.exists()


def test_pruning_retains_other_runs_and_previous_state(spark, table):
    table.replace(spark.range(1), "earlier-run")
    state_table = Table(spark, table.path, table.schema, prune=True)
    for size in (2, 3, 4):
        state_table.replace(spark.range(size), f"size-{size}")
    retained_tags = [
        tag for tag in ("earlier-run", "size-2", "size-3", "size-4") if table.has(tag)
    ]
    assert retained_tags == ["earlier-run", "size-3", "size-4"]
    assert state_table.read(before="size-4").count() == 3


def test_keyed_table_retains_latest_versions_after_compaction(spark, tmp_path):
    schema = "key string, version int, value string"
    base_table = Table(spark, str(tmp_path / "keyed"), schema)
    keyed_table = KeyedTable(
        base_table, ("key",), ("version",), deleted="value IS NULL", max_commits=2
    )
    for row in [("a", 2, "new"), ("b", 1, "doomed"), ("b", 2, None), ("a", 1, "old")]:
        keyed_table.upsert(make_df(spark, [row], schema))
    assert rows_of(keyed_table.read()) == [("a", 2, "new")]
    assert len(base_table.commits()) == 2


def test_publish_appends_with_new_offsets_and_millisecond_timestamps(spark, topics):
    for key in ("first", "second"):
        df = spark.range(0, 50, numPartitions=4)
        topics.publish(
            df.select(lit(key).alias("rec_key"), lit("{}").alias("payload")), "t"
        )
    published = topics.read("t").orderBy("rec_offset").collect()
    assert [row.rec_key for row in published] == ["first"] * 50 + ["second"] * 50
    assert len({row.rec_offset for row in published}) == 100
    assert all(row.rec_time.microsecond % 1000 == 0 for row in published)
    assert topics.end("t") == published[-1].rec_offset + 1


def test_offsets_stay_monotonic_across_restore_and_expiry(spark, topics):
    new_df = spark.range(3).select(
        lit("k").alias("rec_key"), lit("new").alias("payload")
    )
    old_df = records(spark, [record(0, "k", "old", topic="t")])
    old_df = old_df.withColumn("rec_date", lit(START.date()))
    topics.publish(new_df, "t")
    restore_days(old_df, topics, START.date(), START.date())
    topics.publish(new_df, "t")
    published = (
        topics.read("t", headers={"source_offset": "bigint"})
        .orderBy("rec_offset")
        .collect()
    )
    assert [row.source_offset for row in published] == [None] * 3 + [0] + [None] * 3
    assert len({row.rec_offset for row in published}) == 7

    topics.keep_only(topics.read("t").filter("payload = 'old'"), ["t"])
    topics.forward(old_df.drop("rec_date"))
    assert topics.end("t") == published[-1].rec_offset + 1


def test_partitioned_publish_assigns_offsets_after_consumed_records(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path / "partitioned"), partitioned=True)
    df = spark.range(0, 20, numPartitions=3).selectExpr(
        "'k' AS rec_key", "'' AS payload", "id"
    )
    topics.publish(df, "t")
    positions = collect_positions(
        compute_next_offsets(topics.read("t"), partitioned=True)
    )
    topics.publish(df, "t", order="id")
    unread_df = topics.read_whole("t").filter(is_unread(positions, partitioned=True))
    assert len(positions) == 3
    assert [row.id for row in unread_df.orderBy("rec_offset").collect()] == list(
        range(20)
    )


def test_write_does_not_list_previous_commits(spark, topics, monkeypatch):
    df = spark.range(1).select(lit("k").alias("rec_key"), lit("{}").alias("payload"))
    topics.publish(df, "t", "first")
    original_matches = Folder._matches
    listed_paths = []
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda f, *a: listed_paths.append(f.path) or original_matches(f, *a),
    )
    for tag in ("second", "first", "third"):
        FolderTopics(spark, topics.root).publish(df, "t", tag)
    assert topics.table("t").path not in listed_paths
    assert [commit.tag for commit in topics.table("t").commits()] == [
        "first",
        "second",
        "third",
    ]


def test_append_recovers_from_interrupted_commit_and_empty_marker(
    spark, table, monkeypatch
):
    table.append(spark.range(1), "a")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "move_to", lambda *_: 1 / 0)
        table.append(spark.range(2), "b")
    table.append(spark.range(2), "b")
    Path(table.path, "_newest").write_text("")
    table.append(spark.range(3), "c")
    assert [(commit.number, commit.tag) for commit in table.commits()] == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_checkpointer_deletes_previous_iteration_files(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    files = first_df.inputFiles()
    assert ids(checkpointer.advance(first_df.filter("id > 0"))) == [1, 2]
    assert not any(Folder(spark, path).exists() for path in files)


def test_forward_preserves_records_and_headers(spark, topics):
    df = records(
        spark, [record(5, None, "x", topic="a"), record(9, "k", None, topic="b")]
    )
    input_df = df.withColumn("note", lit("hello"))
    topics.forward(input_df)
    assert_rows_equal(
        topics.read("a", "b", "absent", headers={"note": "string"}), rows_of(input_df)
    )


@pytest.mark.parametrize("name", ["..", "a/b", "_hidden", ""])
def test_topic_name_validation_prevents_path_traversal(topics, name):
    with pytest.raises(ValueError, match="letters and digits"):
        topics.read(name)


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
