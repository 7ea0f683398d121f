"""Test that sketches and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from brewline.plans.topics.audits import draw_sample, stratified_audit_sample
from brewline.plans.topics.sketches import (
    approx_distinct_products,
    approx_key_overlap,
    approx_nutrient_quantiles,
    distinct_keys_by_period,
    key_overlap,
    sketch_days,
)
from brewline.schemas import NUTRIENT_FIELDS
from brewline.sources.dataset import (
    ALL_RECORDS,
    DRINKS,
    NUTRITION,
    RESULT_RECORDS,
    read_table,
)
from brewline.sources.tables import new_table
from brewline.streaming.counts import (
    HEAVY_KEY_SCHEMA,
    approx_heavy_keys,
    start_heavy_keys,
)
from tests.brute_force import parse_object, read_field
from tests.builders import read_stored_rows
from tests.comparison import assert_rows_equal, rows_of


def read_keyed_rows(data_dir, *tables):
    return [
        row for row in read_stored_rows(data_dir, *tables) if row["rec_key"] is not None
    ]


def make_unique_key_records(spark, topic, start, end):
    """Build a DataFrame with one record per key, spread over ten days."""
    return spark.range(start, end).select(
        lit(topic).alias("topic"),
        col("id").alias("rec_offset"),
        col("id").cast("string").alias("rec_key"),
        timestamp_seconds(col("id") % 10 * 86_400).alias("rec_time"),
    )


def test_low_cardinality_distinct_counts_are_exact(spark, odd_dir):
    keys_by_group = defaultdict(list)
    for row in read_keyed_rows(odd_dir, *ALL_RECORDS):
        day = row["rec_time"].date()
        for period in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", None),
        ]:
            keys_by_group[row["topic"], *period].append(row["rec_key"])
    expected = [
        (*group, len(keys), len(set(keys))) for group, keys in keys_by_group.items()
    ]
    assert_rows_equal(approx_distinct_products(spark, odd_dir), expected)


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    df = make_unique_key_records(spark, "t", 0, 400_000)
    baseline_df = distinct_keys_by_period(sketch_days(df))
    assert all(
        row.distinct_keys == pytest.approx(row.records, rel=0.05)
        for row in baseline_df.collect()
    )
    with_duplicates_df = distinct_keys_by_period(
        sketch_days(df.union(df).repartition(3))
    )
    assert_rows_equal(
        with_duplicates_df.drop("records"), rows_of(baseline_df.drop("records"))
    )


def test_small_overlaps_are_exact(spark, odd_dir):
    keys = defaultdict(set)
    for row in read_keyed_rows(odd_dir, *ALL_RECORDS):
        keys[row["topic"]].add(row["rec_key"])
    expected = [
        (a, b, len(keys[a] | keys[b]), len(keys[a] & keys[b]))
        for a, b in combinations(sorted(keys), 2)
    ]
    assert_rows_equal(approx_key_overlap(spark, odd_dir), expected)


def test_large_overlaps_are_within_tolerance(spark):
    df = make_unique_key_records(spark, "a", 0, 200_000).union(
        make_unique_key_records(spark, "b", 150_000, 300_000)
    )
    (overlap,) = key_overlap(df).collect()
    assert overlap.either_keys == pytest.approx(300_000, abs=15_000)
    assert overlap.shared_keys == pytest.approx(50_000, abs=15_000)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_quantiles_are_within_rank_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings = defaultdict(list)
    for row in read_stored_rows(data_dir, NUTRITION):
        parsed_payload = parse_object(row["payload"])
        for name in NUTRIENT_FIELDS:
            if (value := read_field(parsed_payload, name)) is not None:
                readings[row["rec_time"].date().replace(day=1), name].append(value)
    actual = approx_nutrient_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(readings)
    for row in actual:
        values = sorted(readings[row.month_start, row.nutrient])
        quantile = row.percentile / 100
        assert row.readings == len(values) and row.estimate in values
        assert bisect_left(values, row.estimate) <= (quantile + 0.002) * len(values)
        assert bisect_right(values, row.estimate) >= (quantile - 0.002) * len(values)


def test_heavy_hitters_are_within_error_bounds_on_sample_data(spark, medium_dir):
    counts = Counter(row["rec_key"] for row in read_keyed_rows(medium_dir, DRINKS))
    total = counts.total()
    actual = approx_heavy_keys(spark, medium_dir).collect()
    assert {key for key in counts if counts[key] >= 0.002 * total} <= {
        row.rec_key for row in actual
    }
    for key, estimate, keyed_records in actual:
        assert keyed_records == total and counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= 0.0005 * total


def test_detects_heavy_hitters_when_cardinality_exceeds_state_capacity(
    spark, topics, run
):
    heavy_keys_table = new_table(spark, "heavy", HEAVY_KEY_SCHEMA)
    offset = col("rec_offset")
    key = (
        when(offset % 500 == 0, "rare")
        .when(offset % 4 == 1, "")
        .otherwise(col("rec_key"))
    )
    for start in (0, 200_000):
        topics.forward(
            make_unique_key_records(spark, "t", start, start + 200_000).withColumn(
                "rec_key", key
            )
        )
        (query,) = start_heavy_keys(topics.stream("t"), heavy_keys_table, run)
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    estimates = {
        row.rec_key: row.estimated_records for row in heavy_keys_table.read().collect()
    }
    assert estimates == pytest.approx({"rare": 800, "": 100_000}, abs=200)


def test_stratified_sample_is_uniform_and_deterministic(spark, medium_dir):
    sampled_rows = stratified_audit_sample(spark, medium_dir).collect()
    offsets_by_topic = defaultdict(list)
    for row in read_stored_rows(medium_dir, RESULT_RECORDS):
        offsets_by_topic[row["topic"]].append(row["rec_offset"])
    for topic, population in offsets_by_topic.items():
        ranks = {offset: rank for rank, offset in enumerate(sorted(population))}
        sample = [row for row in sampled_rows if row.topic == topic]
        assert (
            len({row.rec_offset for row in sample})
            == len(sample)
            == min(200, len(population))
        )
        assert {row.weight for row in sample} == {len(population) / len(sample)}
        quartile_counts = Counter(
            4 * ranks[row.rec_offset] // len(population) for row in sample
        )
        assert len(sample) < 200 or all(
            22 <= quartile_counts[quartile] <= 78 for quartile in range(4)
        )
    assert_rows_equal(
        draw_sample(read_table(spark, medium_dir, RESULT_RECORDS).repartition(5)),
        sampled_rows,
    )
