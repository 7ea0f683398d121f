"""Rules for classifying drinks by milk category and calories."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from brewline.conventions import (
    CALORIE_THRESHOLD,
    COCONUT_MILK,
    COCONUT_MILK_CODE,
    HIGH_CALORIE_TOPIC,
    LOW_CALORIE_TOPIC,
    MILK_CATEGORIES,
    MILK_TOPICS,
    NO_MILK,
    NO_MILK_CODE,
    OTHER_MILK,
)


def _map_milk_code(labels: Mapping[str, str]) -> Column:
    milk_code = col("milk")
    return (
        when(milk_code == NO_MILK_CODE, labels[NO_MILK])
        .when(milk_code == COCONUT_MILK_CODE, labels[COCONUT_MILK])
        .otherwise(labels[OTHER_MILK])
    )


def milk_category() -> Column:
    """Map the ``milk`` column to its category. Unknown and null codes map to "other"."""
    return _map_milk_code({category: category for category in MILK_CATEGORIES})


def milk_topic() -> Column:
    """Map the ``milk`` column to the output topic for its category."""
    return _map_milk_code(MILK_TOPICS)


def exceeds_calorie_threshold(threshold: int = CALORIE_THRESHOLD) -> Column:
    """Return the router's predicate: ``calories`` is strictly above the threshold."""
    return col("calories") > threshold


def is_high(threshold: int = CALORIE_THRESHOLD) -> Column:
    """Return the calorie split's predicate: ``calories`` is at or above the threshold."""
    return col("calories") >= threshold


def calorie_band(threshold: int = CALORIE_THRESHOLD) -> Column:
    """Return the drink's calorie band, "high" or "low"."""
    return when(is_high(threshold), "high").otherwise("low")


def band_topic(threshold: int = CALORIE_THRESHOLD) -> Column:
    """Return the output topic for the drink's calorie band."""
    return when(is_high(threshold), HIGH_CALORIE_TOPIC).otherwise(LOW_CALORIE_TOPIC)
