"""Profiling, validation and cleaning of the product table."""

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    length,
    lit,
    max_by,
    regexp_replace,
    stddev_pop,
    struct,
    translate,
    trim,
    when,
)

from brewline.conventions import MILK_CODES
from brewline.functions.numbers import finite_or_null, is_finite
from brewline.operators.keyed import join_lookup, union_all
from brewline.operators.medians import compute_weighted_medians
from brewline.schemas import (
    MEASURE_FIELDS,
    NUTRIENT_FIELDS,
    PRODUCT_FIELDS,
    PRODUCT_SCHEMA,
    PRODUCT_TYPES,
    VARIANT_FIELDS,
)
from brewline.session import create_literal_df, materialize
from brewline.sources.dataset import PRODUCTS, read_for_parsing, read_table
from brewline.sources.tables import Table, new_table

CLEANED_SCHEMA = f"{PRODUCT_SCHEMA}, copies bigint, calories_conflict boolean"
ID_MAP_SCHEMA = "dropped_id bigint, kept_id bigint"
FLAGGED_SCHEMA = f"{PRODUCT_SCHEMA}, problems array<string>"

OUTLIER_FIELDS = ("calories", "sodium_mg", "caffeine_mg")


def profile_columns(products: DataFrame) -> DataFrame:
    """Compute missing, present and distinct counts, min, max, mean and stddev per product column.

    Non-finite numbers count as missing. Numeric statistics for strings use their length.
    """
    cells = products.select(inline(array(*map(_profiled_cell, PRODUCT_FIELDS))))
    placeholder_rows = create_literal_df(
        products.sparkSession, column_name=PRODUCT_FIELDS
    )
    return (
        union_all([cells, placeholder_rows])
        .groupBy("column_name")
        .agg(
            count_if("is_missing").alias("missing"),
            count("number").alias("present"),
            count_distinct("text", "number").alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            avg("number").alias("mean_value"),
            stddev_pop("number").alias("spread"),
        )
    )


def _profiled_cell(name: str) -> Column:
    if PRODUCT_TYPES[name] == "string":
        text, number = col(name), length(name)
    else:
        text = lit("")
        number = finite_or_null(col(name))
    return struct(
        lit(name).alias("column_name"),
        text.alias("text"),
        number.cast("double").alias("number"),
        number.isNull().alias("is_missing"),
    )


def problems() -> Column:
    """Return an array of the validation rules a product row fails. Null numeric values pass."""
    amounts = map(col, ("calories", *NUTRIENT_FIELDS))

    def any_part_exceeds(total: str, *parts: str) -> Column:
        return greatest(
            *(finite_or_null(col(part)) for part in parts)
        ) > finite_or_null(col(total))

    rules = {
        "no_name": col("product_name").isNull() | (trim("product_name") == ""),
        "unknown_milk": ~col("milk").isin(*MILK_CODES),
        "unknown_whip": ~col("whip").isin(0, 1),
        "no_volume": col("serv_size_m_l") <= 0,
        "bad_amount": reduce(
            or_, ((amount < 0) | ~is_finite(amount) for amount in amounts)
        ),
        "fat_exceeds_total": any_part_exceeds(
            "total_fat_g", "saturated_fat_g", "trans_fat_g"
        ),
        "carbs_exceed_total": any_part_exceeds("total_carbs_g", "sugar_g", "fiber_g"),
    }
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )


def split_by_plausibility(
    products: DataFrame, valid_table: Table, flagged_table: Table
) -> None:
    """Overwrite ``valid_table`` with rows that pass validation and ``flagged_table`` with the rest."""
    checked = products.withColumn("problems", problems())
    flagged_table.replace(checked.filter(F.size("problems") > 0))
    valid_table.replace(checked.filter(F.size("problems") == 0).drop("problems"))


def deduplicate_variants(
    products: DataFrame, cleaned_table: Table, id_map_table: Table
) -> None:
    """Overwrite ``cleaned_table`` with one row per variant.

    Matching ignores ASCII case and extra spaces. The latest duplicate supplies the id and spelling,
    and each measure takes its latest non-null value. ``id_map_table`` is overwritten with the
    mapping from dropped ids to retained ids.
    """
    keyed = products.withColumn("variant", _variant_dedup_key())
    deduplicated = materialize(
        keyed.groupBy("variant").agg(
            F.max("id").alias("id"),
            *(max_by(name, "id").alias(name) for name in VARIANT_FIELDS),
            *(
                max_by(name, when(col(name).isNotNull(), col("id"))).alias(name)
                for name in MEASURE_FIELDS
            ),
            count("*").alias("copies"),
            (~F.min("calories").eqNullSafe(F.max("calories"))).alias(
                "calories_conflict"
            ),
        )
    )
    retained_ids = deduplicated.filter(col("copies") > 1).select(
        "variant", col("id").alias("kept_id")
    )
    id_mapping = join_lookup(
        keyed.select("variant", col("id").alias("dropped_id")),
        retained_ids,
        ["variant"],
    )
    id_map_table.replace(
        id_mapping.filter(col("dropped_id") != col("kept_id")).drop("variant")
    )
    cleaned_table.replace(deduplicated.drop("variant"))


def _variant_dedup_key() -> Column:
    """Build the deduplication key. Incomplete variants include the row id so they never merge."""
    name = _normalize_text("product_name")
    size = _normalize_text("size")
    milk, whip = col("milk"), col("whip")
    is_complete = (name != "") & size.isNotNull() & milk.isNotNull() & whip.isNotNull()
    fallback_id = when(is_complete, None).otherwise(col("id"))
    return struct(
        name.alias("name"), size.alias("size"), milk, whip, fallback_id.alias("own_id")
    )


def _normalize_text(column: str) -> Column:
    lowercased = translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_replace(trim(lowercased), " {2,}", " ")


def find_outliers(
    products: DataFrame, mad_threshold: float = 6, min_group_size: int = 5
) -> DataFrame:
    """Find values over ``mad_threshold`` median absolute deviations (MAD) from their group median.

    Products are grouped by size, milk and whip. Groups with fewer than ``min_group_size`` values or
    a MAD of zero are skipped.
    """
    group_keys = ["size", "milk", "whip", "field_name"]
    amounts = products.unpivot(
        ["id", *group_keys[:-1]], list(OUTLIER_FIELDS), "field_name", "amount"
    )
    amounts = amounts.dropna(subset="amount")
    abs_deviation = F.abs(col("amount") - col("peer_median"))

    histogram = materialize(amounts.groupBy(*group_keys, "amount").count())
    medians = compute_weighted_medians(
        histogram, group_keys, col("amount"), "peer_median"
    ).drop("count")
    with_medians = join_lookup(histogram, medians, group_keys)
    group_stats = materialize(
        compute_weighted_medians(
            with_medians, [*group_keys, "peer_median"], abs_deviation, "peer_deviation"
        ).filter((col("count") >= min_group_size) & (col("peer_deviation") > 0))
    )
    return (
        join_lookup(amounts, group_stats, group_keys)
        .filter(abs_deviation > mad_threshold * col("peer_deviation"))
        .select("id", "field_name", "amount", "peer_median", "peer_deviation")
    )


def product_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the product table's 15 fields."""
    return profile_columns(read_table(spark, data_dir, PRODUCTS))


def nutrition_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correctly typed but implausible values, with one row per product and failed rule."""
    flagged_table = new_table(spark, "flagged-products", FLAGGED_SCHEMA)
    valid_table = new_table(spark, "sound-products", PRODUCT_SCHEMA)
    split_by_plausibility(
        read_table(spark, data_dir, PRODUCTS), valid_table, flagged_table
    )
    return flagged_table.read().select(
        "id", explode("problems").alias("problem"), "product_name"
    )


def dedupe_product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table deduplicated to one merged row per variant."""
    cleaned_table = new_table(spark, "cleaned-products", CLEANED_SCHEMA)
    id_map_table = new_table(spark, "product-id-map", ID_MAP_SCHEMA)
    deduplicate_variants(
        read_for_parsing(spark, data_dir, PRODUCTS), cleaned_table, id_map_table
    )
    return cleaned_table.read()


def nutrition_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors in calories, sodium and caffeine."""
    return find_outliers(read_table(spark, data_dir, PRODUCTS))
