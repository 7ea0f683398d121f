"""Test the side outputs that jobs write in addition to their query results."""

import json

import pytest

from brewline.conventions import PRODUCTS_TOPIC, dead_letter_topic
from brewline.operators.traffic import (
    FRACTIONAL_FIELDS,
    INTEGER_FIELD_RANGES,
    generate_random_products,
)
from brewline.plans.catalog import quality
from brewline.plans.topics.rewrite import branch_by_milk, rekey_topic
from brewline.schemas import PRODUCT_SCHEMA
from brewline.sources.dataset import PRODUCTS
from brewline.sources.tables import new_table
from tests.builders import drink, make_product, products, record, records
from tests.comparison import assert_rows_equal, rows_of


def test_deduplication_maps_dropped_ids_to_retained_id(spark):
    rows = [
        make_product(1, product_name=" LATTE"),
        make_product(2),
        make_product(3),
        make_product(4, milk=None),
    ]
    cleaned_table = new_table(spark, "cleaned", quality.CLEANED_SCHEMA)
    id_map = new_table(spark, "ids", quality.ID_MAP_SCHEMA)
    quality.deduplicate_variants(products(spark, rows), cleaned_table, id_map)
    assert_rows_equal(id_map.read(), [(1, 3), (2, 3)])


def test_splits_all_rows_into_valid_and_flagged_tables(spark):
    rows = [
        make_product(1),
        make_product(2, milk=9, whip=2),
        make_product(3, calories=None),
    ]
    valid_table = new_table(spark, "sound", PRODUCT_SCHEMA)
    flagged_table = new_table(spark, "flagged", quality.FLAGGED_SCHEMA)
    quality.split_by_plausibility(products(spark, rows), valid_table, flagged_table)
    assert_rows_equal(valid_table.read().select("id"), [(1,), (3,)])
    assert rows_of(flagged_table.read().select("id", "problems")) == [
        (2, ["unknown_milk", "unknown_whip"])
    ]


def test_unroutable_records_go_to_dead_letter_topics(spark, topics):
    input_df = records(spark, [record(1, "old", drink()), record(2, "kept", "{}")])
    branch_by_milk(input_df, topics)
    rekey_topic(input_df, topics, "named")
    rekey_topic(topics.read("named"), topics, "named-again")
    key_by_topic = {
        "other_milk": "old",
        dead_letter_topic(PRODUCTS_TOPIC): "kept",
        "named": "Latte",
        "named-again": "Latte",
        dead_letter_topic("named"): "kept",
    }
    assert_rows_equal(
        topics.read(*key_by_topic).select("topic", "rec_key"), key_by_topic.items()
    )


def test_random_products_have_expected_ranges_and_are_deterministic(spark):
    names_df = spark.range(20_000).selectExpr("string(id) AS product_name")
    pdf = generate_random_products(names_df, seed=3).toArrow().to_pandas()
    for name, choices in INTEGER_FIELD_RANGES.items():
        assert set(pdf[name]) == set(choices)
    assert all(
        pdf[name].between(0, 1, inclusive="left").all() for name in FRACTIONAL_FIELDS
    )
    proportions = {0: 0.2, 1: 0.125, 2: 0.125, 3: 0.125, 4: 0.125, 5: 0.3}
    assert dict(pdf["milk"].value_counts(normalize=True)) == pytest.approx(
        proportions, abs=0.015
    )
    sample_df = names_df.limit(50)
    assert_rows_equal(
        generate_random_products(sample_df.repartition(3), 3),
        rows_of(generate_random_products(sample_df, 3)),
    )
    assert rows_of(generate_random_products(sample_df, 4)) != rows_of(
        generate_random_products(sample_df, 3)
    )
