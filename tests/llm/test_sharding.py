import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

from brewline.llm.queries import shard_slots
from brewline.llm.sharding import shuffle_into_shards, write_shards
from tests.comparison import assert_rows_equal, rows_of
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    physical_plan,
    stored,
    with_conflicting_columns,
)

DUPLICATE_DOCUMENTS = [(n, "one text") for n in range(2_003)]


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = rows_of(sharded_df.select("shard", "slot"))
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_assigns_each_stored_document_to_one_slot(spark, small_dir):
    sharded_df = shard_slots(spark, small_dir)
    assert_balanced_and_contiguous(sharded_df, 8)
    texts = stored(small_dir, "documents", "doc_id", "text")
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), expected)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_DOCUMENTS, DUPLICATE_DOCUMENTS[:2], []],
    ids=["odd", "few", "empty"],
)
def test_write_preserves_all_rows_and_columns(spark, tmp_path, rows):
    input_df = with_conflicting_columns(documents(spark, rows))
    tagged_df = input_df.withColumns(
        {"shard": lit("old"), "tags": create_map(lit(1), lit(2))}
    )
    sharded_df = write_shards(
        tagged_df, str(tmp_path / "shards"), 3, bucket_bytes=100_000
    )
    assert_balanced_and_contiguous(sharded_df, 3)
    assert_rows_equal(sharded_df.drop("shard", "slot", "tags"), rows_of(input_df))


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, DUPLICATE_DOCUMENTS),
        str(tmp_path / "shards"),
        2,
        bucket_bytes=30_000,
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 2 and slots == list(range(1_001))


def test_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(df, seed):
        sharded_rows = shuffle_into_shards(df, 4, seed, bucket_bytes=30_000).collect()
        return [
            row.doc_id
            for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
        ]

    input_df = documents(spark, DUPLICATE_DOCUMENTS)
    first_order = get_shuffled_ids(input_df, 1)
    second_order = get_shuffled_ids(input_df, 2)
    assert first_order == get_shuffled_ids(input_df.repartition(5), 1)
    assert (
        abs(np.corrcoef(np.argsort(first_order), np.argsort(second_order))[0, 1]) < 0.1
    )
    assert abs(np.corrcoef(first_order, sorted(first_order))[0, 1]) < 0.1
    assert 0.45 < np.mean(np.diff(first_order) > 0) < 0.55


def test_duplicate_rows_are_distributed_across_all_shards(spark):
    def collect_sharded_rows(df):
        return sorted(
            rows_of(shuffle_into_shards(df, 4, bucket_bytes=30_000)), key=repr
        )

    input_df = documents(
        spark, DUPLICATE_DOCUMENTS + [(None, "a third of all rows")] * 1_000
    )
    sharded_rows = collect_sharded_rows(input_df)
    duplicate_counts = Counter(
        shard for doc_id, _, shard, _ in sharded_rows if doc_id is None
    )
    assert duplicate_counts.total() == 1_000 and all(
        200 < duplicate_counts[shard] < 300 for shard in range(4)
    )
    assert len({row[2:] for row in sharded_rows}) == 3_003
    assert sharded_rows == collect_sharded_rows(input_df.repartition(5))


def test_plan_shuffles_text_once_without_python_udfs(spark):
    plan = physical_plan(
        shuffle_into_shards(
            documents(spark, DUPLICATE_DOCUMENTS), 4, bucket_bytes=30_000
        )
    )
    assert plan[: plan.index("Union")].count("Exchange") == 1
    assert not [
        operator for operator in ("Python", "InArrow", "Pandas") if operator in plan
    ]
