"""Least-squares models of a drink's calories."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop, isnotnull

from brewline.conventions import MILK_CATEGORIES
from brewline.functions.drinks import milk_category
from brewline.functions.numbers import all_finite
from brewline.operators.effects import with_additive_fit
from brewline.operators.keyed import join_lookup
from brewline.schemas import VARIANT_FIELDS, to_ddl
from brewline.session import create_literal_df
from brewline.sources.dataset import PRODUCTS, read_table
from brewline.sources.tables import Table, new_table

PREDICTORS = ("total_fat_g", "total_carbs_g", "sugar_g", "serv_size_m_l")
_TERMS = ("intercept", *(f"per_{name}" for name in PREDICTORS))
COEFFICIENT_SCHEMA = to_ddl({"category": "string"} | dict.fromkeys(_TERMS, "double"))

_MIN_TRAINING_ROWS = 20
_COLLINEARITY_TOLERANCE = 1e-12


def estimate_calories(products: DataFrame, coefficients_table: Table) -> DataFrame:
    """Predict calories from fat, carbs, sugar and volume with a linear regression per milk category.

    Every row with finite predictors is scored, even if its calories are null. The fit is saved to
    ``coefficients_table``. Categories with too few training rows have null coefficients and
    predictions.
    """
    features = products.filter(all_finite(PREDICTORS)).withColumn(
        "category", milk_category()
    )
    coefficients_table.replace(_fit_categories(features.filter(isnotnull("calories"))))
    predicted = sum(
        (col(name) * col(f"per_{name}") for name in PREDICTORS), col("intercept")
    )
    return join_lookup(features, coefficients_table.read(), ["category"]).select(
        "id", "category", "calories", predicted.alias("predicted")
    )


def _fit_categories(training_data: DataFrame) -> DataFrame:
    """Fit each category exactly from its means and covariances, computed in a single pass."""
    variables = [*PREDICTORS, "calories"]
    pairs = combinations_with_replacement(variables, 2)
    moments = training_data.groupBy("category").agg(
        count("*").alias("rows"),
        array(*map(avg, variables)).alias("means"),
        array(*(covar_pop(*pair) for pair in pairs)).alias("covariances"),
    )
    coefficients = dict.fromkeys(MILK_CATEGORIES, [None] * len(_TERMS))
    coefficients |= {
        row.category: _solve_coefficients(row)
        for row in moments.collect()
        if row.rows >= _MIN_TRAINING_ROWS
    }
    term_columns = dict(zip(_TERMS, zip(*coefficients.values())))
    coefficients_df = create_literal_df(
        training_data.sparkSession, category=list(coefficients), **term_columns
    )
    return coefficients_df.withColumns(
        {term: col(term).cast("double") for term in _TERMS}
    )


def _solve_coefficients(moments: Row) -> list[float]:
    means = np.array(moments.means)
    upper_indices = np.triu_indices(len(means))
    covariance = np.zeros((len(means), len(means)))
    covariance[upper_indices] = covariance.T[upper_indices] = moments.covariances

    # Solve on the correlation matrix so the collinearity check is independent of predictor units.
    stddev = np.sqrt(covariance.diagonal()[:-1])
    stddev[stddev == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
    slopes = (
        np.linalg.lstsq(
            correlation, covariance[:-1, -1] / stddev, _COLLINEARITY_TOLERANCE
        )[0]
        / stddev
    )
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def explain_calories(products: DataFrame) -> DataFrame:
    """Fit calories as a sum of product, size, milk and whip effects, and return per-row residuals."""
    complete_rows = products.select("id", *VARIANT_FIELDS, "calories").dropna()
    fitted = with_additive_fit(
        complete_rows, "calories", "product_name", ["size", "milk", "whip"]
    )
    return fitted.select(
        "id", "calories", "fitted", (col("calories") - col("fitted")).alias("residual")
    )


def fit_calorie_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate calories from nutrients, including for rows that would otherwise be published with 0."""
    coefficients_table = new_table(spark, "calorie-coefficients", COEFFICIENT_SCHEMA)
    return estimate_calories(read_table(spark, data_dir, PRODUCTS), coefficients_table)


def additive_calorie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's calorie residual after accounting for product, size, milk and whip."""
    return explain_calories(read_table(spark, data_dir, PRODUCTS))
