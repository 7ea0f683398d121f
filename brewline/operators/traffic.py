"""Seeded synthetic data for the joiner: one drink and one nutrition record per product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, pmod, when, xxhash64

from brewline.conventions import COCONUT_MILK_CODE, NO_MILK_CODE
from brewline.schemas import PRODUCT_FIELDS, PRODUCT_TYPES

# Distributions of the generated values: the sizes, the no-milk and coconut milk percentages,
# the ranges of the integer fields, and the fields drawn from [0, 1).
SIZES = ["short", "tall"]
NO_MILK_PERCENT = 20
COCONUT_MILK_PERCENT = 30
INTEGER_FIELD_RANGES = {
    "whip": range(2),
    "serv_size_m_l": range(100, 600),
    "calories": range(300),
    "cholesterol_mg": range(50),
    "sodium_mg": range(200),
    "total_carbs_g": range(100),
    "sugar_g": range(50),
    "caffeine_mg": range(200),
}
FRACTIONAL_FIELDS = ("total_fat_g", "saturated_fat_g", "trans_fat_g", "fiber_g")

_FRACTION_STEPS = 1 << 53


def generate_random_products(names: DataFrame, seed: int = 0) -> DataFrame:
    """Generate a row with all 15 product fields for each ``product_name`` in ``names``.

    Values are derived from a hash of the seed, product name and field, so they are deterministic
    across task retries and repartitioning.
    """

    def random_int(label: str, choices: range) -> Column:
        hash_value = xxhash64(lit(seed), "product_name", lit(label))
        return pmod(hash_value, lit(len(choices))) + choices.start

    percent = random_int("milk share", range(100))
    values = {
        name: random_int(name, choices)
        for name, choices in INTEGER_FIELD_RANGES.items()
    }
    values |= {
        name: random_int(name, range(_FRACTION_STEPS)) / _FRACTION_STEPS
        for name in FRACTIONAL_FIELDS
    }
    values["size"] = get(lit(SIZES), random_int("size", range(len(SIZES))).cast("int"))
    values["milk"] = (
        when(percent < NO_MILK_PERCENT, NO_MILK_CODE)
        .when(percent < NO_MILK_PERCENT + COCONUT_MILK_PERCENT, COCONUT_MILK_CODE)
        .otherwise(random_int("milk", range(NO_MILK_CODE + 1, COCONUT_MILK_CODE)))
    )
    typed_cols = {
        name: value.cast(PRODUCT_TYPES[name]) for name, value in values.items()
    }
    return names.withColumns(typed_cols).select(*PRODUCT_FIELDS)
