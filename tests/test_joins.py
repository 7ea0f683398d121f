"""Test interval joins, payload merging and latest-pair selection on stored topics."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_millis

from brewline.operators.interval_join import (
    SALT_BUCKET_SCHEMA,
    prepare_join_side,
    interval_join,
    plan_time_bucket_salting,
    plan_lanes,
)
from brewline.operators.latest_pairs import latest_pairs
from brewline.plans.joins.backfill import (
    backfill_complete_drinks,
    backfill_range,
    complete_drinks_table,
)
from brewline.plans.joins.coverage import coverage_by_key
from brewline.plans.joins.pairs import merge_open_payloads, merge_pairs, pair_records
from brewline.schemas import PRODUCT_FIELDS
from brewline.session import materialize
from brewline.sources.dataset import DRINKS, NUTRITION, read_table
from tests.brute_force import latest_merged_pairs, merged_pairs, near, read_field
from tests.builders import (
    START,
    make_df,
    record,
    records,
    settings,
    read_stored_rows,
    write_data_folder,
)
from tests.comparison import assert_rows_equal, rows_of
from tests.odd_data import SKEWED_NAME


def read_join_inputs(data_dir):
    return read_stored_rows(data_dir, DRINKS), read_stored_rows(data_dir, NUTRITION)


def complete_drinks(data_dir):
    return [
        (
            *(read_field(pair.merged, name) for name in PRODUCT_FIELDS),
            pair.time_ms * 1000,
            *pair[1:3],
        )
        for pair in latest_merged_pairs(*read_join_inputs(data_dir))
    ]


def test_both_bounds_are_inclusive_and_null_keys_never_match(spark):
    keys = ["a", "b", "c", None, ""]
    drinks = [record(offset, key, "{}") for offset, key in enumerate(keys)]
    lags = [300, 300.001, -300, 0, 0]
    nutrition = [
        record(offset, keys[offset], "{}", lag) for offset, lag in enumerate(lags)
    ]
    pairs_df = pair_records(records(spark, drinks), records(spark, nutrition))
    assert_rows_equal(
        pairs_df.select("rec_key", "lag_ms"), [("a", 300_000), ("c", -300_000), ("", 0)]
    )


def test_nutrition_overwrites_conflicting_fields_except_product_name(spark):
    drink = '{"product_name":"A","calories":1,"size":"tall","shop":{"a":1}}'
    nutrition = (
        '{"product_name":"B","calories":null,"shop":{"b":[2,"2"]},"join_id":"own"}'
    )
    input_dfs = (
        records(spark, [record(1, "k", payload)]) for payload in (drink, nutrition)
    )
    (pair,) = merge_pairs(*input_dfs).collect()
    assert json.loads(pair.merged) == json.loads(nutrition) | {
        "product_name": "A",
        "size": "tall",
    }
    assert pair.overwritten == "calories,join_id,shop"


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_merged_payloads_equal_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    output_fields = ("product_name", "size", "calories", "join_id")
    expected = [
        (*pair[1:4], len(pair.merged), ",".join(pair.overwritten))
        + tuple(read_field(pair.merged, name) for name in output_fields)
        for pair in merged_pairs(*read_join_inputs(data_dir))
    ]
    actual = rows_of(merge_open_payloads(spark, data_dir))
    assert_rows_equal(
        [(*row[:2], json.loads(row[2]), *row[3:]) for row in actual], expected
    )


def test_salt_bucket_count_balances_skew_against_replication_cost(spark):
    def make_rows(key, count, seconds=0):
        return [record(0, key, "{}", seconds)] * count

    drinks = (
        make_rows("crowded", 200)
        + make_rows("costly to copy", 200)
        + make_rows("quiet", 3)
    )
    nutrition = (
        make_rows("crowded", 5)
        + make_rows("costly to copy", 200, 7200)
        + make_rows("quiet", 3)
    )
    salt_buckets_df = plan_lanes(
        records(spark, drinks), records(spark, nutrition), lane_work=100
    )
    assert dict(salt_buckets_df.collect()) == {"crowded": 8, "costly to copy": 3}


def test_salting_has_no_limit_on_number_of_hot_keys(spark):
    input_df = records(spark, [record(0, str(n % 1_500), "{}") for n in range(30_000)])
    assert plan_lanes(input_df, input_df, lane_work=100).count() == 1_500
    salt_buckets_df = plan_time_bucket_salting(
        input_df, input_df, timedelta(minutes=5), lane_records=15
    )
    assert rows_of(salt_buckets_df.groupBy("lanes").count()) == [(3, 1_500)]


def test_merge_preserves_numbers_beyond_double_range_or_precision(spark, tmp_path):
    extreme_numbers = ["1e999", "-1E-999", "7" * 43, "0." + "3" * 50]
    text = json.dumps('"1e999')
    numbers = ",".join(["1.5", *extreme_numbers])
    drink = (
        f'{{"product_name":"A","calories":2e2,"a":[{numbers}],"text":{text},"x":1e1}}'
    )
    tables = {
        DRINKS: [record(1, "k", drink)],
        NUTRITION: [record(1, "k", '{"size":1e999,"x":0}')],
    }
    data_dir = write_data_folder(tmp_path, tables)

    (pair,) = merge_open_payloads(spark, data_dir).collect()
    merged = json.loads(pair.merged, parse_float=Decimal, parse_int=Decimal)
    assert merged["a"] == [Decimal(literal) for literal in ("1.5", *extreme_numbers)]
    assert (merged["size"], merged["text"], pair.calories) == (
        Decimal("1e999"),
        '"1e999',
        200,
    )
    assert rows_of(backfill_complete_drinks(spark, data_dir).select("size")) == [
        (None,)
    ]


def test_skewed_time_bucket_is_detected_by_sampling_and_split_across_tasks(spark):
    def make_skewed_df(num_rows):
        constants = {"rec_key": "busy", "payload": "{}", "rec_time": START}
        offsets_df = spark.range(num_rows).toDF("rec_offset")
        return offsets_df.withColumns(
            {name: lit(value) for name, value in constants.items()}
        )

    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        pairs_df = pair_records(
            materialize(make_skewed_df(4000)), materialize(make_skewed_df(1000))
        )
        partition_sizes = [
            size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 2_000_000


def test_salting_hot_keys_preserves_join_results(spark, odd_dir):
    drinks_df, nutrition_df = (
        read_table(spark, odd_dir, name) for name in (DRINKS, NUTRITION)
    )
    salt_buckets_df = make_df(
        spark, [(SKEWED_NAME, 8), ("latte", 3)], SALT_BUCKET_SCHEMA
    )
    pairs_df = interval_join(
        prepare_join_side(drinks_df, "drink"),
        prepare_join_side(nutrition_df, "nutrition"),
        lanes=salt_buckets_df,
    )
    left, right = read_join_inputs(odd_dir)
    expected = [
        (d["rec_offset"], n["rec_offset"]) for d in left for n in right if near(d, n)
    ]
    assert_rows_equal(pairs_df.select("drink_offset", "nutrition_offset"), expected)


def test_ten_billion_pairs_are_ranked_and_counted_without_materialization(spark):
    num_rows = 100_000
    skewed_df = spark.range(num_rows).select(
        col("id").alias("rec_offset"),
        timestamp_millis("id").alias("rec_time"),
        *(lit("busy").alias(name) for name in ("rec_key", "product_name", "payload")),
    )
    last_offset = num_rows - 1
    assert rows_of(latest_pairs(skewed_df, skewed_df)) == [
        ("busy", last_offset * 1000, last_offset, last_offset)
    ]
    assert rows_of(coverage_by_key(skewed_df, skewed_df)) == [
        ("busy", num_rows, num_rows, num_rows * num_rows, num_rows, num_rows)
    ]


def test_backfill_equals_brute_force(spark, small_dir):
    assert_rows_equal(
        backfill_complete_drinks(spark, small_dir), complete_drinks(small_dir)
    )


def test_backfill_is_idempotent_and_independent_of_range_splits_and_order(
    spark, odd_dir, tmp_path
):
    table = complete_drinks_table(spark, str(tmp_path / "complete"))
    drinks_df, nutrition_df = (
        read_table(spark, odd_dir, name) for name in (DRINKS, NUTRITION)
    )
    split_time = START + timedelta(hours=14, minutes=45)
    for start, end, periods in [
        (split_time, None, 3),
        (None, split_time, 1),
        (None, split_time, 1),
    ]:
        backfill_range(drinks_df, nutrition_df, table, start, end, periods)
    assert_rows_equal(table.read(), complete_drinks(odd_dir))
