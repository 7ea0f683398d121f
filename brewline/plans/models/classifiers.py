"""Classifiers that predict missing routing attributes, each evaluated on a holdout set."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    get,
    lit,
    try_divide,
    unix_millis,
    when,
)

from brewline.conventions import MILK_CATEGORIES, MILK_CODES
from brewline.functions.drinks import is_high, milk_category
from brewline.functions.times import duration_millis
from brewline.operators.decode import filter_valid_records, with_fields
from brewline.operators.forest import with_class_probabilities
from brewline.operators.ordered import before, with_running_aggregates
from brewline.operators.timeline import with_nearest_record
from brewline.schemas import NUTRIENT_FIELDS
from brewline.session import materialize, work_folder
from brewline.sources.dataset import (
    DRINKS,
    NUTRITION,
    PRODUCTS,
    read_for_parsing,
    read_table,
)
from brewline.sources.tables import Table, new_table

ACCURACY_SCHEMA = "held_out_rows bigint, accuracy double"
ROC_SCHEMA = "held_out_high bigint, held_out_low bigint, area_under_roc double"

_HOLD_OUT_EVERY = 5
_HOLD_OUT_SPAN = timedelta(days=14)

# Nutrient ratios predict milk type better than absolute amounts, which scale with serving size.
_MILK_RATIOS = (
    ("saturated_fat_g", "total_fat_g"),
    ("cholesterol_mg", "total_fat_g"),
    ("total_fat_g", "serv_size_m_l"),
    ("cholesterol_mg", "serv_size_m_l"),
    ("sodium_mg", "serv_size_m_l"),
)


def classify_milk(
    products: DataFrame, model_path: str, metrics_table: Table
) -> DataFrame:
    """Predict every product's milk category from its whip, volume, calories and nutrients.

    Rows whose id is a multiple of five are held out of training, and the holdout accuracy is
    written to ``metrics_table``.
    """
    labeled = products.withColumns(
        {
            "known_category": when(col("milk").isin(*MILK_CODES), milk_category()),
            "held_out": col("id") % _HOLD_OUT_EVERY == 0,
        }
    )
    features = [
        col(name) for name in ("whip", "serv_size_m_l", "calories", *NUTRIENT_FIELDS)
    ]
    features += [
        try_divide(numerator, denominator) for numerator, denominator in _MILK_RATIOS
    ]
    categories = lit(list(MILK_CATEGORIES))
    label = when(
        ~col("held_out"), array_position(categories, col("known_category")) - 1
    )
    scored = with_class_probabilities(
        labeled, "id", features, label, len(MILK_CATEGORIES), model_path
    )

    argmax_position = array_position("probabilities", array_max("probabilities")).cast(
        "int"
    )
    predicted = element_at(categories, argmax_position).alias("predicted_category")
    result = materialize(scored.select("id", "known_category", "held_out", predicted))
    is_correct = col("known_category") == col("predicted_category")
    metrics_table.replace(
        result.filter("held_out").agg(
            count("known_category").alias("held_out_rows"),
            avg(is_correct.cast("double")).alias("accuracy"),
        )
    )
    return result


def score_high_calorie(
    drinks: DataFrame, nutrition: DataFrame, model_path: str, metrics_table: Table
) -> DataFrame:
    """Predict the probability that each nutrition record belongs to a high-calorie drink.

    Labels come from the matching drink record nearest in time. The topic's last 14 days are held
    out of training, and the holdout ROC AUC is written to ``metrics_table``.
    """
    event_ms = unix_millis("rec_time")
    max_event_ms = nutrition.agg(F.max(event_ms)).first()[0] or 0
    parsed = with_fields(nutrition, *NUTRIENT_FIELDS).filter("is_object")
    joined = with_nearest_record(
        parsed.select("rec_key", "rec_offset", "rec_time", *NUTRIENT_FIELDS),
        filter_valid_records(drinks, "calories").withColumn("is_high", is_high()),
        ["is_high"],
    )
    held_out = (event_ms > max_event_ms - duration_millis(_HOLD_OUT_SPAN)).alias(
        "held_out"
    )
    labeled = materialize(
        joined.select("rec_offset", "partner.is_high", held_out, *NUTRIENT_FIELDS)
    )

    # Fat has 9 kcal per gram and carbohydrates have 4.
    estimated_kcal = 9 * col("total_fat_g") + 4 * col("total_carbs_g")
    features = [*map(col, NUTRIENT_FIELDS), estimated_kcal]
    label = when(~col("held_out"), col("is_high").cast("int"))
    scored = with_class_probabilities(
        labeled, "rec_offset", features, label, 2, model_path
    )
    score = coalesce(get("probabilities", 1), lit(0.5)).alias("score")
    result = materialize(scored.select("rec_offset", "is_high", "held_out", score))
    metrics_table.replace(area_under_roc(result.filter("held_out")))
    return result


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``score`` against the ``is_high`` label, counting ties as 0.5."""
    positives, negatives = col("high"), col("low")
    by_score = scored.groupBy("score").agg(
        count_if("is_high").alias("high"), count_if(~col("is_high")).alias("low")
    )
    ranked = with_running_aggregates(
        by_score, [], ["score"], {"low_below": before(F.sum, negatives)}
    )
    u_statistic = F.sum(positives * (coalesce("low_below", lit(0)) + negatives / 2))
    return ranked.agg(
        F.sum(positives).alias("held_out_high"),
        F.sum(negatives).alias("held_out_low"),
        try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )


def impute_milk_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a milk category for every product, even if its milk code is missing or unknown."""
    return classify_milk(
        read_table(spark, data_dir, PRODUCTS),
        work_folder(spark, "milk-model"),
        new_table(spark, "milk-model-quality", ACCURACY_SCHEMA),
    )


def predict_high_calorie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a high-calorie score for every nutrition record, so unmatched ones can be routed."""
    return score_high_calorie(
        read_for_parsing(spark, data_dir, DRINKS),
        read_for_parsing(spark, data_dir, NUTRITION),
        work_folder(spark, "high-calorie-model"),
        new_table(spark, "high-calorie-model-quality", ROC_SCHEMA),
    )
