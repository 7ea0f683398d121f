"""Test running aggregates over groups split into ordered slices."""

from itertools import groupby
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from brewline.operators.ordered import (
    after,
    before,
    with_row_numbers,
    with_running_aggregates,
    slice_number,
)
from tests.builders import make_df, settings
from tests.comparison import assert_rows_equal

SCHEMA = "key string, time bigint, id bigint, value int"


def test_running_aggregates_match_brute_force(spark):
    rng = Random(1)
    keys = ["hot"] * 20 + [None] * 5 + list("abcdefghijklmno")
    rows = [
        (
            rng.choice(keys),
            rng.randrange(-3, 3),
            2**62 + n,
            rng.choice([None, -5, 1, 9]),
        )
        for n in range(1500)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), *row[1:3])), lambda row: row[0]
    ):
        group_rows = list(group)
        for i, row in enumerate(group_rows):
            preceding = [other[3] for other in group_rows[:i] if other[3] is not None]
            following = [other[2] for other in group_rows[i + 1 :]]
            expected.append(
                (
                    *row,
                    sum(preceding) if preceding else None,
                    min(following, default=None),
                )
            )

    aggs = {"total": before(F.sum, col("value")), "least_id": after(F.min, col("id"))}
    assert_rows_equal(
        with_running_aggregates(
            make_df(spark, rows, SCHEMA), ["key"], ["time", "id"], aggs
        ),
        expected,
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(40_000).select("id", lit("hot").alias("key"), lit(5).alias("time"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_running_aggregates(
            df, ["key"], ["time", "id"], {"earlier": before(F.sum, lit(1))}
        )
        partition_sizes = (
            result_df.groupBy(spark_partition_id()).agg(count("earlier")).collect()
        )
    assert max(size for _, size in partition_sizes) < 40_000 / 3


def test_row_numbers_are_consecutive_for_sparse_sort_keys(spark):
    sort_keys = [-(2**63), -1, 0, *range(10, 400, 3), 2**63 - 1]
    df = make_df(
        spark, [(key,) for key in reversed(sort_keys)], "place bigint"
    ).repartition(5)
    assert_rows_equal(
        with_row_numbers(df, ["place"], "id", start=8), zip(sort_keys, range(8, 1000))
    )


def test_row_numbers_for_empty_and_single_row_inputs(spark):
    assert with_row_numbers(spark.range(0), ["id"], "number").collect() == []
    assert with_row_numbers(spark.range(1), ["id"], "number").collect() == [(0, 1)]


def test_slices_are_ordered_and_roughly_balanced(spark):
    df = spark.range(30_000).select((col("id") * col("id")).alias("square"))
    slices = df.groupBy(slice_number(df, ["square"], 5).alias("number"))
    slice_stats = sorted(
        slices.agg(F.min("square"), F.max("square"), count("*")).collect()
    )
    assert [row.number for row in slice_stats] == list(range(5))
    assert all(
        previous[2] < current[1]
        for previous, current in zip(slice_stats, slice_stats[1:])
    )
    assert max(row[3] for row in slice_stats) < 2 * 30_000 / 5
