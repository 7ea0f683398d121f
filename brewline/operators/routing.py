"""Route drink records to topics and compute their contributions to the running totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnotnull, isnull, lit, when

from brewline.conventions import (
    CALORIE_THRESHOLD,
    COUNT_TOPIC,
    DRINKS_TOPIC,
    NO_MILK_CODE,
    PRODUCTS_TOPIC,
    SUM_TOPIC,
    dead_letter_topic,
)
from brewline.functions.checks import ERROR_FIELD_TYPES
from brewline.functions.drinks import band_topic, exceeds_calorie_threshold, milk_topic
from brewline.operators.decode import filter_valid_records, with_required_fields
from brewline.schemas import RECORD_FIELDS

# Drink fields required by the router and the joiner, in validation order.
ROUTER_FIELDS = ("milk", "calories")
JOINER_FIELDS = ("calories", "product_name")

TOTAL_KEY = "total"


def address(decoded: DataFrame, topic: Column, source: str, *headers: str) -> DataFrame:
    """Assign a topic to records from ``with_required_fields``, so one write can publish them all.

    Valid records are routed to ``topic``, or dropped where it is null. Invalid records go to the
    dead-letter topic of ``source``, with the error details as headers.
    """
    destination = when(isnull("reason"), topic).otherwise(dead_letter_topic(source))
    routed = decoded.withColumn("topic", destination).filter(isnotnull("topic"))
    return routed.select(*RECORD_FIELDS, *ERROR_FIELD_TYPES, *headers)


def route_by_milk(
    records: DataFrame, threshold: int = CALORIE_THRESHOLD, source: str = PRODUCTS_TOPIC
) -> DataFrame:
    """Route drinks over the calorie ``threshold`` to their milk topic and drop other valid drinks."""
    return route_decoded(
        with_required_fields(records, *ROUTER_FIELDS), threshold, source
    )


def route_decoded(decoded: DataFrame, threshold: int, source: str) -> DataFrame:
    """Like ``route_by_milk``, for records whose ``ROUTER_FIELDS`` are already decoded."""
    return address(
        decoded, when(exceeds_calorie_threshold(threshold), milk_topic()), source
    )


def split_by_calories(
    records: DataFrame, threshold: int = CALORIE_THRESHOLD, source: str = DRINKS_TOPIC
) -> DataFrame:
    """Route each drink to the high- or low-calorie topic."""
    return address(
        with_required_fields(records, "calories"), band_topic(threshold), source
    )


def compute_total_contributions(
    records: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Return the ``amount`` that each record contributes to the total in ``topic``.

    The count covers drinks over ``threshold``; the sum covers the calories of drinks without milk.
    """
    return compute_drink_contributions(
        filter_valid_records(records, *ROUTER_FIELDS), threshold
    )


def compute_drink_contributions(drinks: DataFrame, threshold: int) -> DataFrame:
    """Like ``compute_total_contributions``, for records with valid ``milk`` and ``calories`` columns."""
    amounts = create_map(
        lit(COUNT_TOPIC),
        when(exceeds_calorie_threshold(threshold), 1),
        lit(SUM_TOPIC),
        when(col("milk") == NO_MILK_CODE, col("calories")),
    )
    return drinks.select(
        "rec_offset", explode(amounts).alias("topic", "amount")
    ).dropna()


def total_record_columns(total: Column) -> list[Column]:
    """Return the key and payload columns used to publish a total."""
    return [lit(TOTAL_KEY).alias("rec_key"), total.cast("string").alias("payload")]


def compute_running_totals(
    records: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Return both 64-bit totals as records, omitting any total with no contributions.

    Partial aggregation runs before the shuffle, so all drinks sharing one key causes no skew.
    """
    return sum_contributions(compute_total_contributions(records, threshold))


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum ``amount`` by ``topic`` and return one record per total."""
    return contributions.groupBy("topic").agg(*total_record_columns(F.sum("amount")))
