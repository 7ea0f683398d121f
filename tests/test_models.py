"""Test models against exact solutions and held-out data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql.functions import col, when

from brewline.operators.effects import with_additive_fit
from brewline.operators.nearest_points import nearest_points
from brewline.plans.models import calories, classifiers, similarity, volume
from brewline.schemas import VARIANT_FIELDS
from brewline.sources.dataset import (
    DRINKS,
    JOIN_INPUTS,
    NUTRITION,
    PRODUCTS,
    read_table,
)
from brewline.sources.tables import new_table
from tests.brute_force import near, parse_object, read_field, sent_ms
from tests.builders import make_product, products, record, records, read_stored_rows
from tests.comparison import assert_rows_equal, rows_of


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_products_as_pandas(data_dir, finite_cols=()):
    pdf = pd.read_parquet(f"{data_dir}/{PRODUCTS}.parquet").set_index("id").sort_index()
    pdf["category"] = (
        pdf["milk"].map({0: "no_milk", 5: "coconut_milk"}).fillna("other_milk")
    )
    return pdf[np.isfinite(pdf[list(finite_cols)]).all(axis=1)]


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().set_index("id").sort_index()


def standardised(pdf):
    return (pdf - pdf.mean()) / pdf.std(ddof=0)


def fit_additive_model(pdf, factors):
    design = pd.get_dummies(pdf[factors].astype(str)).to_numpy(float)
    return design @ np.linalg.lstsq(design, pdf["calories"].to_numpy(float), 1e-10)[0]


def test_calorie_model_matches_least_squares_fit(spark, data_dir):
    pdf = read_products_as_pandas(data_dir, calories.PREDICTORS)
    result = to_pandas_by_id(calories.fit_calorie_model(spark, data_dir))
    assert result["category"].equals(pdf["category"])
    for _, group in pdf.groupby("category"):
        design = group[list(calories.PREDICTORS)].assign(intercept=1).to_numpy(float)
        has_label = group["calories"].notna()
        weights = np.linalg.lstsq(design[has_label], group["calories"][has_label])[0]
        np.testing.assert_allclose(
            result["predicted"][group.index], design @ weights, 0, 0.01
        )


def test_calorie_model_handles_collinearity_and_too_few_rows(spark):
    rows = [
        make_product(n, total_fat_g=n, sugar_g=2 * n, calories=9 * n + 5)
        for n in range(20)
    ]
    rows += [
        make_product(30, total_fat_g=30, sugar_g=60, calories=None),
        make_product(31, milk=5),
    ]
    coefficients = new_table(spark, "coefficients", calories.COEFFICIENT_SCHEMA)
    predicted = to_pandas_by_id(
        calories.estimate_calories(products(spark, rows), coefficients)
    )["predicted"]
    assert predicted[30] == pytest.approx(275) and np.isnan(predicted[31])
    assert coefficients.read().dropna().count() == 1


def test_additive_effects_match_least_squares_fit(spark, data_dir):
    pdf = read_products_as_pandas(data_dir).dropna(subset=[*VARIANT_FIELDS, "calories"])
    result = to_pandas_by_id(calories.additive_calorie_effects(spark, data_dir))
    assert result.index.equals(pdf.index)
    np.testing.assert_allclose(
        result["fitted"], fit_additive_model(pdf, list(VARIANT_FIELDS)), 0, 0.01
    )


@pytest.mark.parametrize("sizes", [10, 1_000])
def test_additive_effects_are_accurate_at_low_and_high_cardinality(spark, sizes):
    rng = np.random.default_rng(0)
    levels = {"name": 100, "size": sizes, "calories": 500}
    pdf = pd.DataFrame(
        {name: rng.integers(n, size=4_000) for name, n in levels.items()}
    )
    df = spark.createDataFrame(pdf.reset_index(names="id"))
    result = to_pandas_by_id(with_additive_fit(df, "calories", "name", ["size"]))
    np.testing.assert_allclose(
        result["fitted"], fit_additive_model(pdf, ["name", "size"]), 0, 0.01
    )


def test_lighter_alternatives_are_nearest_neighbours(spark, data_dir):
    pdf = read_products_as_pandas(
        data_dir, ["calories", *similarity.ALTERNATIVE_FIELDS]
    )
    points = standardised(pdf[list(similarity.ALTERNATIVE_FIELDS)])
    result = to_pandas_by_id(similarity.lighter_alternatives(spark, data_dir))
    assert result["category"].equals(pdf["category"][pdf["calories"] >= 200])
    for category, group in result.groupby("category"):
        low_cal = points[(pdf["calories"] < 200) & (pdf["category"] == category)]
        high_cal = points.loc[group.index].to_numpy()
        expected = np.linalg.norm(high_cal[:, None] - low_cal.to_numpy(), axis=2).min(
            axis=1
        )
        actual = np.linalg.norm(
            high_cal - low_cal.loc[group["alternative_id"]].to_numpy(), axis=1
        )
        np.testing.assert_allclose(
            [group["distance"], actual], [expected, expected], 1e-6, 1e-12
        )


def test_nearest_points_searches_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("brewline.operators.nearest_points._QUERIES_PER_TASK", 25)
    rng = np.random.default_rng(0)
    targets = rng.normal(size=(1500, 3))
    queries = rng.normal(1, 2, size=(400, 3))

    def to_df(points, groups):
        pdf = pd.DataFrame(points, columns=list("xyz")).assign(group=groups)
        return spark.createDataFrame(pdf.reset_index(names="id"))

    groups = ["full"] * 399 + ["without targets"]
    result = to_pandas_by_id(
        nearest_points(
            to_df(queries, groups), to_df(targets, "full"), "group", list("xyz")
        )
    )
    expected_ids = np.linalg.norm(queries[:, None] - targets, axis=2).argmin(axis=1)
    assert list(result["nearest_id"][:399]) == list(expected_ids[:399])
    assert result.loc[399, ["nearest_id", "distance"]].isna().all()


def test_segments_are_compact_and_converged(spark, data_dir):
    fields = list(similarity.SEGMENT_FIELDS)
    pdf = read_products_as_pandas(data_dir, fields)[fields]
    centres = new_table(spark, "centres", similarity.CENTRE_SCHEMA)
    result = to_pandas_by_id(
        similarity.segment_products(read_table(spark, data_dir, PRODUCTS), centres)
    )
    assert result.index.equals(pdf.index) and set(result["segment"]) == set(range(8))
    points = standardised(pdf)
    means = points.groupby(result["segment"]).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - means, axis=2)
    assigned_distances = distances[np.arange(len(pdf)), result["segment"]]
    np.testing.assert_allclose(result["distance"], assigned_distances, 1e-6, 1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert (assigned_distances**2).sum() <= 0.4 * (points**2).to_numpy().sum()
    saved_centres = centres.read().orderBy("segment").select(*fields).collect()
    np.testing.assert_allclose(saved_centres, pdf.groupby(result["segment"]).mean())


@pytest.mark.parametrize("profiles", [1, 8])
def test_each_distinct_profile_gets_its_own_segment(spark, profiles):
    rows = [make_product(n) for n in range(500)]
    rows += [make_product(500 + n, calories=150 + 4**n) for n in range(1, profiles)]
    centres = new_table(spark, "centres", similarity.CENTRE_SCHEMA)
    result = to_pandas_by_id(
        similarity.segment_products(products(spark, rows), centres)
    )
    assert result["segment"].nunique() == profiles and result["distance"].max() < 1e-9


def test_milk_classifier_is_accurate_without_label_leakage(spark, medium_dir, tmp_path):
    df = read_table(spark, medium_dir, PRODUCTS)
    metrics = new_table(spark, "quality", classifiers.ACCURACY_SCHEMA)
    result = to_pandas_by_id(
        classifiers.classify_milk(df, str(tmp_path / "model"), metrics)
    )
    labelled = result.dropna(subset="known_category")
    held_out = labelled[labelled["held_out"]]
    majority_class = labelled["known_category"][~labelled["held_out"]].mode()[0]
    error_rate = (held_out["predicted_category"] != held_out["known_category"]).mean()
    assert result["predicted_category"].notna().all()
    assert error_rate <= (held_out["known_category"] != majority_class).mean() / 3
    assert_rows_equal(metrics.read(), [(len(held_out), float(1 - error_rate))])
    assert RandomForestClassificationModel.load(str(tmp_path / "model")).numClasses == 3

    relabelled_df = df.withColumn(
        "milk", when(col("id") % 5 == 0, 0).otherwise(col("milk"))
    )
    relabelled_result = to_pandas_by_id(
        classifiers.classify_milk(
            relabelled_df.repartition(3), str(tmp_path / "again"), metrics
        )
    )
    assert relabelled_result["predicted_category"].equals(result["predicted_category"])


def test_milk_classifier_handles_edge_case_rows(spark, odd_dir):
    result = to_pandas_by_id(classifiers.impute_milk_category(spark, odd_dir))
    pdf = read_products_as_pandas(odd_dir)
    assert result["predicted_category"].notna().all()
    assert (
        result["known_category"]
        .dropna()
        .equals(pdf["category"][pdf["milk"].between(0, 5)])
    )


def test_high_calorie_scores_meet_held_out_auc_threshold(spark, medium_dir, tmp_path):
    metrics = new_table(spark, "quality", classifiers.ROC_SCHEMA)
    inputs = (read_table(spark, medium_dir, name) for name in JOIN_INPUTS)
    result = classifiers.score_high_calorie(
        *inputs, str(tmp_path / "model"), metrics
    ).collect()
    positive_scores, negative_scores = (
        np.array([row.score for row in result if row.held_out and row.is_high is label])
        for label in (True, False)
    )
    auc = float(np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)
    assert auc >= 0.93
    assert_rows_equal(
        metrics.read(), [(len(positive_scores), len(negative_scores), auc)]
    )


def test_high_calorie_labels_come_from_nearest_drink(spark, odd_dir):
    drinks = read_stored_rows(odd_dir, DRINKS)
    calories_by_offset = {
        row["rec_offset"]: read_field(parse_object(row["payload"]), "calories")
        for row in drinks
    }
    expected = []
    for row in read_stored_rows(odd_dir, NUTRITION):
        if parse_object(row["payload"]) is not None:
            candidates = [
                (-abs(sent_ms(drink) - sent_ms(row)), drink["rec_offset"])
                for drink in drinks
                if near(drink, row)
                and calories_by_offset[drink["rec_offset"]] is not None
            ]
            is_high = (
                calories_by_offset[max(candidates)[1]] >= 200 if candidates else None
            )
            expected.append((row["rec_offset"], is_high, True, 0.5))
    assert_rows_equal(classifiers.predict_high_calorie(spark, odd_dir), expected)


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    rows_by_source = defaultdict(list)
    for source, *values in sorted(
        rows_of(volume.forecast_hourly_volume(spark, medium_dir))
    ):
        rows_by_source[source].append(values)
    for name in JOIN_INPUTS:
        counts = Counter(
            sent_ms(row) // 3_600_000 for row in read_stored_rows(medium_dir, name)
        )
        test_hours = range(max(counts) - 167, max(counts) + 1)
        hour_starts, actual, forecast = map(np.array, zip(*rows_by_source[name]))
        assert list(hour_starts) == [hour * 3_600_000_000 for hour in test_hours]
        assert list(actual) == [counts[hour] for hour in test_hours]
        baseline = np.array([counts[hour - 168] for hour in test_hours])
        assert ((actual - forecast) ** 2).sum() <= 0.95 * (
            (actual - baseline) ** 2
        ).sum()


def test_forecast_extrapolates_trend_without_test_week_leakage(spark):
    weekly_counts = [10, 20, 30, 40, 999]
    rows = [
        record(0, "k", "", week * 604_800, "growing")
        for week, n in enumerate(weekly_counts)
        for _ in range(n)
    ]
    rows.append(record(0, "k", "", topic="new"))
    result = volume.forecast_last_week(records(spark, rows), "topic").collect()
    assert Counter(row.topic for row in result) == {"growing": 168, "new": 168}
    nonzero = [
        (row.topic, row.actual, row.forecast)
        for row in result
        if row.actual or row.forecast
    ]
    assert_rows_equal(nonzero, [("growing", 999, 50.0), ("new", 1, 0.0)])


@pytest.mark.parametrize(
    "query",
    [
        calories.fit_calorie_model,
        calories.additive_calorie_effects,
        classifiers.impute_milk_category,
        similarity.nutrition_segments,
        similarity.lighter_alternatives,
        volume.forecast_hourly_volume,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_far_future_timestamp_does_not_inflate_forecast_row_count(spark):
    rows = [record(0, "k", "", seconds) for seconds in (0, 7_900 * 365 * 86_400)]
    forecast_df = volume.forecast_last_week(records(spark, rows), "topic")
    assert Counter(rows_of(forecast_df.select("actual"))) == {(0,): 167, (1,): 1}
