"""Approximate distinct key counts, key overlap and quantiles using mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    date_sub,
    explode,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    weekday,
    xxhash64,
)

from brewline.functions.times import utc_date
from brewline.operators.decode import with_fields
from brewline.schemas import NUTRIENT_FIELDS
from brewline.session import materialize
from brewline.sources.dataset import (
    ALL_RECORDS,
    NUTRITION,
    read_for_parsing,
    read_tables,
)
from brewline.sources.tables import write_new_table

PERCENTILES = (1, 25, 50, 75, 99)

# A theta sketch of 2**14 hashes takes 128 KiB. It is exact up to that many keys, and has a
# standard error of 0.8% at higher cardinalities.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def sketch_keys(records: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the records with non-null keys and build a theta sketch of the keys for each group."""
    # Hash the keys first, because sketches ignore empty strings.
    sketch = theta_sketch_agg(xxhash64("rec_key"), _SKETCH_BITS)
    grouped = records.filter(isnotnull("rec_key")).groupBy(*group_cols)
    return grouped.agg(count("*").alias("records"), sketch.alias("sketch"))


def sketch_days(records: DataFrame) -> DataFrame:
    """Build key sketches per topic and UTC ``day``. Sketches of new records can be appended."""
    return sketch_keys(records, "topic", utc_date(col("rec_time")).alias("day"))


def distinct_keys_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct key estimates by day, week (from Monday) and all time."""
    day = col("day")
    period_starts = create_map(
        *(lit("day"), day),
        *(lit("week"), date_sub(day, weekday(day))),
        *(lit("all"), lit(None)),
    )
    merged_sketch = theta_union_agg("sketch", _SKETCH_BITS)
    return (
        daily_sketches.select(
            "*", explode(period_starts).alias("grain", "period_start")
        )
        .groupBy("topic", "grain", "period_start")
        .agg(
            F.sum("records").alias("records"),
            theta_sketch_estimate(merged_sketch).alias("distinct_keys"),
        )
    )


def key_overlap(records: DataFrame) -> DataFrame:
    """Estimate the size of the key union and intersection for each pair of topics.

    The records are scanned once to build one sketch per topic; pairs are generated from the topic
    names only.
    """
    sketches = materialize(sketch_keys(records, "topic"))
    topic_names = sketches.agg(sort_array(collect_list("topic")).alias("names"))
    subsequent_names = F.slice("names", col("place") + 2, size("names"))
    pairs = topic_names.select(
        "names", posexplode("names").alias("place", "topic_a")
    ).select("topic_a", explode(subsequent_names).alias("topic_b"))
    for side in ("a", "b"):
        side_sketches = sketches.select(
            col("topic").alias(f"topic_{side}"), col("sketch").alias(side)
        )
        pairs = pairs.join(side_sketches, f"topic_{side}")
    union_size = theta_sketch_estimate(theta_union("a", "b", _SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        "topic_a",
        "topic_b",
        union_size.alias("either_keys"),
        least(intersection_size, union_size).alias("shared_keys"),
    )


def monthly_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles per UTC month and nutrient, ignoring null and unparseable values."""
    month = trunc(utc_date(col("rec_time")), "month").alias("month_start")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        with_fields(records, *NUTRIENT_FIELDS)
        .unpivot([month], list(NUTRIENT_FIELDS), "nutrient", "amount")
        .filter(isnotnull("amount"))
        .groupBy("month_start", "nutrient")
        .agg(
            count("*").alias("readings"),
            percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
                "percentile", "estimate"
            ),
        )
        .select("month_start", "nutrient", "percentile", "readings", "estimate")
    )


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct keys by day, week and overall from stored daily sketches."""
    sketch_table = write_new_table(
        sketch_days(read_tables(spark, data_dir, ALL_RECORDS)), "daily-key-sketches"
    )
    return distinct_keys_by_period(sketch_table.read())


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key overlap of each pair of topics to show whether they are worth joining."""
    return key_overlap(read_tables(spark, data_dir, ALL_RECORDS))


def approx_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles for each nutrient in the nutrition topic."""
    return monthly_quantiles(read_for_parsing(spark, data_dir, NUTRITION))
