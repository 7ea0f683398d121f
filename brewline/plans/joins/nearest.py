"""As-of and nearest-in-time joins that match each drink to at most one nutrition record."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, unix_millis, when

from brewline.conventions import JOIN_BOUND
from brewline.functions.drinks import calorie_band, milk_category
from brewline.functions.times import utc_date
from brewline.operators.decode import filter_valid_records, with_fields
from brewline.operators.timeline import with_nearest_record, with_asof_record
from brewline.sources.dataset import DRINKS, NUTRITION, read_for_parsing, read_table

_ASOF_FIELDS = ("total_fat_g", "sugar_g", "caffeine_mg")
_DAILY_FIELDS = ("sugar_g", "caffeine_mg")


def join_nutrition_asof(drinks: DataFrame, nutrition: DataFrame) -> DataFrame:
    """Join each drink to its key's latest nutrition record as of its send time, with no age limit.

    A tombstone invalidates the previous nutrition record; a malformed payload is ignored.
    """
    drink_events = drinks.filter(isnotnull("payload")).select(
        "rec_key", "rec_offset", "rec_time"
    )
    versions = with_fields(nutrition, *_ASOF_FIELDS).filter(
        "is_object OR payload IS NULL"
    )
    joined = with_asof_record(drink_events, versions, ["is_object", *_ASOF_FIELDS])
    version = when(col("partner.is_object"), col("partner"))
    return joined.select(
        col("rec_offset").alias("drink_offset"),
        "rec_key",
        version["rec_offset"].alias("nutrition_offset"),
        (unix_millis("rec_time") - version["sent_ms"]).alias("age_ms"),
        *(version[name].alias(name) for name in _ASOF_FIELDS),
    )


def build_daily_report(
    drinks: DataFrame, nutrition: DataFrame, bound: timedelta = JOIN_BOUND
) -> DataFrame:
    """Compute mean calories, sugar and caffeine per UTC day, milk category and calorie band.

    Each drink is counted once and matched to the nearest nutrition record within ``bound``, if any.
    """
    valid_drinks = filter_valid_records(drinks, "milk", "calories").drop(
        "topic", "payload"
    )
    valid_nutrition = with_fields(nutrition, *_DAILY_FIELDS).filter("is_object")
    return (
        with_nearest_record(valid_drinks, valid_nutrition, _DAILY_FIELDS, bound)
        .groupBy(
            utc_date(col("rec_time")).alias("rec_date"),
            milk_category().alias("category"),
            calorie_band().alias("band"),
        )
        .agg(
            count("*").alias("drinks"),
            count("partner").alias("matched"),
            avg("calories").alias("mean_calories"),
            *(avg(f"partner.{name}").alias(f"mean_{name}") for name in _DAILY_FIELDS),
        )
    )


def nutrition_as_of_drink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored drink with the nutrition record in effect when it was sent."""
    return join_nutrition_asof(
        read_table(spark, data_dir, DRINKS),
        read_for_parsing(spark, data_dir, NUTRITION),
    )


def daily_nutrition_by_milk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily nutrition report from the stored drink and nutrition topics."""
    return build_daily_report(
        read_for_parsing(spark, data_dir, DRINKS),
        read_for_parsing(spark, data_dir, NUTRITION),
    )
