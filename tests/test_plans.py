"""Test that physical plans are suitable for large inputs."""

import re

import pytest
from pyspark.sql.functions import col, md5, when
from brewline.operators.keyed import join_lookup
from brewline.operators.routing import route_by_milk, compute_running_totals
from brewline.plans.catalog.names import similar_product_names
from brewline.plans.catalog.reports import milk_distribution, top_calorie_drinks
from brewline.plans.joins.coverage import join_window_sweep, unmatched_records
from brewline.plans.joins.nearest import nutrition_as_of_drink
from brewline.plans.joins.pairs import drink_nutrition_pairs, merge_open_payloads
from brewline.plans.topics import monitoring
from brewline.plans.topics.audits import stratified_audit_sample
from brewline.plans.topics.monitoring import consumer_lag, find_late_records
from brewline.plans.topics.totals import running_totals_history
from brewline.sources.dataset import CSV_LINES, PRODUCT_RECORDS, read_table
from brewline.streaming.exports import caption_running_totals
from tests.builders import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(milk_distribution(spark, small_dir))
    assert "GreaterThan(calories,200)" in plan
    assert "ReadSchema: struct<milk:int,calories:int>" in plan


def test_routing_parses_once_and_never_shuffles(spark, small_dir, plan_of):
    records_df = read_table(spark, small_dir, PRODUCT_RECORDS)
    plan = plan_of(route_by_milk(records_df))
    assert plan.count("parseJson") == 1 and "Exchange" not in plan
    assert plan_of(compute_running_totals(records_df)).count("parseJson") == 1


@pytest.mark.parametrize("query", [top_calorie_drinks, stratified_audit_sample])
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query",
    [
        drink_nutrition_pairs,
        merge_open_payloads,
        join_window_sweep,
        unmatched_records,
        nutrition_as_of_drink,
        similar_product_names,
        running_totals_history,
        consumer_lag,
    ],
)
def test_plan_avoids_nested_loops_single_partitions_and_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not [
        node
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "Python")
        if node in plan
    ]


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, plan_of):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 200_000, numPartitions=16).select(
        key, md5(col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 200_000
        assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_captions_are_not_shuffled(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(caption_running_totals(spark, small_dir))


def test_late_records_are_found_without_sorting_payloads(
    spark, small_dir, plan_of, monkeypatch
):
    original_materialize = monitoring.materialize
    captured_plans = []
    monkeypatch.setattr(
        monitoring,
        "materialize",
        lambda df: captured_plans.append(plan_of(df)) or original_materialize(df),
    )
    final_plan = plan_of(
        find_late_records(read_table(spark, small_dir, PRODUCT_RECORDS), "topic")
    )
    assert (
        "Sort" in captured_plans[0]
        and "payload" not in captured_plans[0]
        and "Sort" not in final_plan
    )
