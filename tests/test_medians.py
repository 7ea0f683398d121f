"""Test exact medians computed from value counts."""

from collections import defaultdict
from random import Random
from statistics import median

from pyspark.sql.functions import col

from brewline.operators.medians import compute_weighted_medians
from tests.builders import make_df
from tests.comparison import assert_rows_equal


def test_weighted_medians_equal_medians_of_expanded_values(spark):
    rng = Random(1)
    rows = [("hot", rng.randrange(-500, 500), rng.randint(1, 4)) for _ in range(1500)]
    rows += [("even", 1, 2), ("even", 4, 2), (None, 7, 1), ("huge", 2**31 - 1, 2)]
    rows += [("lopsided", 1, 1), ("lopsided", 2, 1), ("lopsided", 9, 3)]
    values_by_key = defaultdict(list)
    for key, value, count in rows:
        values_by_key[key] += [value] * count

    counts_df = make_df(spark, rows, "key string, value int, count bigint")
    assert_rows_equal(
        compute_weighted_medians(counts_df, ["key"], col("value"), "median"),
        [
            (key, float(median(values)), len(values))
            for key, values in values_by_key.items()
        ],
    )
