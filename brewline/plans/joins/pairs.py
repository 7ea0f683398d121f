"""Interval joins of the stored drink and nutrition topics, including late-arriving records."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    isnotnull,
    struct,
    unix_millis,
    when,
)

from brewline.conventions import JOIN_BOUND
from brewline.functions.payloads import join_id
from brewline.operators.decode import with_fields, with_members
from brewline.operators.interval_join import (
    prepare_join_side,
    interval_join,
    filter_joinable,
    plan_lanes,
)
from brewline.operators.merging import merge_inputs, with_merged_payload
from brewline.session import materialize
from brewline.sources.dataset import DRINKS, NUTRITION, read_for_parsing, read_table

_OUTPUT_FIELDS = ("size", "calories", "join_id")


def pair_records(
    drinks: DataFrame, nutrition: DataFrame, bound: timedelta = JOIN_BOUND
) -> DataFrame:
    """Return all same-key record pairs within ``bound``, with the nutrition lag and join id."""
    parsed_drinks = with_fields(filter_joinable(drinks), "product_name")
    pairs = interval_join(
        prepare_join_side(parsed_drinks, "drink", "product_name"),
        prepare_join_side(filter_joinable(nutrition), "nutrition"),
        bound,
        lanes=materialize(plan_lanes(drinks, nutrition, bound)),
    )
    return pairs.select(
        "drink_offset",
        "nutrition_offset",
        "rec_key",
        "pair_time",
        (unix_millis("nutrition_time") - unix_millis("drink_time")).alias("lag_ms"),
        join_id(col("product_name"), col("pair_time")).alias("join_id"),
    )


def merge_pairs(
    drinks: DataFrame, nutrition: DataFrame, bound: timedelta = JOIN_BOUND
) -> DataFrame:
    """Return the ``merged`` payload and its main fields for each drink-nutrition pair.

    Only drinks with a product name and nutrition records with a JSON object payload are joined.
    """
    parsed_drinks = with_members(
        filter_joinable(drinks), "product_name", "size", "calories"
    )
    parsed_nutrition = with_members(filter_joinable(nutrition), *_OUTPUT_FIELDS)
    pairs = interval_join(
        prepare_join_side(
            parsed_drinks.filter(isnotnull("product_name")),
            "drink",
            *merge_inputs("drink"),
            *("product_name", "size", "calories"),
        ),
        prepare_join_side(
            parsed_nutrition.filter("is_object"),
            "nutrition",
            *merge_inputs("nutrition"),
            struct(*_OUTPUT_FIELDS).alias("copied"),
        ),
        bound,
        lanes=materialize(plan_lanes(drinks, nutrition, bound)),
    ).withColumn("join_id", join_id(col("product_name"), col("pair_time")))

    def get_merged_field(name: str) -> Column:
        is_in_nutrition = array_contains("nutrition_names", name)
        return (
            when(is_in_nutrition, col("copied")[name]).otherwise(col(name)).alias(name)
        )

    return with_merged_payload(pairs).select(
        "drink_offset",
        "nutrition_offset",
        "merged",
        "field_count",
        array_join("overwritten", ",").alias("overwritten"),
        "product_name",
        *map(get_merged_field, _OUTPUT_FIELDS),
    )


def drink_nutrition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drink-nutrition pairs with the same key and timestamps within five minutes."""
    return pair_records(
        read_for_parsing(spark, data_dir, DRINKS),
        read_table(spark, data_dir, NUTRITION),
    )


def merge_open_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's merged payload and the drink fields its nutrition record overwrote."""
    return merge_pairs(
        read_for_parsing(spark, data_dir, DRINKS),
        read_for_parsing(spark, data_dir, NUTRITION),
    )
