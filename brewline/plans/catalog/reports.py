"""Reports on the calories in the product table."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count_if,
    desc,
    grouping_id,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from brewline.conventions import CALORIE_THRESHOLD, MILK_CATEGORIES, MILK_CODES
from brewline.functions.drinks import exceeds_calorie_threshold, milk_category
from brewline.operators.keyed import latest_per_key, join_lookup, top_n_per_key
from brewline.operators.medians import compute_weighted_medians
from brewline.session import materialize
from brewline.sources.dataset import PRODUCTS, read_table


def report_products(
    products: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Count all products and those over ``threshold``, overall and by milk category, in one pass.

    The two totals always appear. Categories with no products over the threshold are omitted.
    """
    is_over_threshold = exceeds_calorie_threshold(threshold)
    totals = {
        "all_products": F.count("*"),
        f"over_{threshold}": count_if(is_over_threshold),
    }
    category_counts = {
        name: count_if(is_over_threshold & (milk_category() == name))
        for name in sorted(MILK_CATEGORIES)
    }
    lines = [
        struct(lit(measure).alias("measure"), count.alias("products"))
        for measure, count in (totals | category_counts).items()
    ]
    included_lines = F.filter(
        "lines", lambda line, index: (index < len(totals)) | (line["products"] > 0)
    )
    return (
        products.agg(array(*lines).alias("lines"))
        .select(posexplode(included_lines).alias("index", "line"))
        .select((col("index") + 1).alias("report_line"), "line.*")
    )


def count_by_milk(products: DataFrame, threshold: int = CALORIE_THRESHOLD) -> DataFrame:
    """Count the ``products`` over ``threshold`` per milk ``category``, omitting empty categories."""
    by_category = products.filter(exceeds_calorie_threshold(threshold)).groupBy(
        milk_category().alias("category")
    )
    return by_category.agg(F.count("*").alias("products"))


def cube_calories(products: DataFrame) -> DataFrame:
    """Build a cube of calorie metrics over milk category, size and whip.

    ``rolled_up`` is the grouping id, with a bit set for each rolled-up dimension. Rows are
    pre-aggregated at the finest grain so the cube does not expand the whole table eightfold.
    """
    dimensions = ["category", "size", "whip"]
    pre_aggregated = (
        products.withColumn("category", milk_category())
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("products"),
            count_if(exceeds_calorie_threshold()).alias("over"),
            F.count("calories").alias("known"),
            F.sum("calories").alias("total"),
            F.max("calories").alias("highest"),
        )
    )
    return pre_aggregated.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("products").alias("products"),
        F.sum("over").alias("over_200"),
        F.sum("total").alias("total_calories"),
        try_divide(F.sum("total"), F.sum("known")).alias("mean_calories"),
        F.max("highest").alias("max_calories"),
    )


def rank_by_calories(products: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` products per milk category and size by each name's highest-calorie row."""
    group_keys = ["category", "size"]
    candidates = products.dropna(subset=["product_name", "calories"]).select(
        milk_category().alias("category"), "size", "id", "product_name", "calories"
    )
    max_calorie_rows = latest_per_key(
        candidates, [*group_keys, "product_name"], ["calories", bitwise_not("id")]
    )
    ranked = top_n_per_key(
        max_calorie_rows, group_keys, [desc("calories"), "id"], top_n
    )
    return ranked.select(*group_keys, "place", "id", "product_name", "calories")


def compare_milks(products: DataFrame, threshold: int = CALORIE_THRESHOLD) -> DataFrame:
    """Summarize the calorie change for each milk swap between otherwise identical drinks.

    Each drink is pivoted to one row with its latest calories for each of the six milk codes, so the
    15 possible swaps can be computed without a self-join.
    """
    drink_keys = ["product_name", "size", "whip"]
    latest_calories = (
        max_by("calories", when(col("milk") == code, col("id"))).alias(f"milk_{code}")
        for code in MILK_CODES
    )
    swaps = (
        struct(
            lit(from_milk).alias("from_milk"),
            lit(to_milk).alias("to_milk"),
            col(f"milk_{from_milk}").cast("bigint").alias("before"),
            col(f"milk_{to_milk}").cast("bigint").alias("after"),
        )
        for from_milk, to_milk in combinations(MILK_CODES, 2)
    )
    swap_keys = ["from_milk", "to_milk"]
    before = col("before")
    after = col("after")
    count = col("count")
    changes = materialize(
        products.dropna(subset=[*drink_keys, "calories"])
        .groupBy(*drink_keys)
        .agg(*latest_calories)
        .select(inline(array(*swaps)))
        .dropna()
        .groupBy(*swap_keys, (after - before).alias("change"))
        .agg(
            F.count("*").alias("count"),
            count_if((before > threshold) != (after > threshold)).alias("crossings"),
        )
    )
    return (
        join_lookup(
            changes,
            compute_weighted_medians(changes, swap_keys, col("change"), "median").drop(
                "count"
            ),
            swap_keys,
        )
        .groupBy(*swap_keys)
        .agg(
            F.sum(count).alias("swaps"),
            (F.sum(col("change") * count.cast("double")) / F.sum(count)).alias(
                "mean_change"
            ),
            F.max("median").alias("median_change"),
            F.sum("crossings").alias("crossings"),
        )
    )


def product_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total product count and the count over 200 kcal, with a milk category breakdown."""
    return report_products(read_table(spark, data_dir, PRODUCTS))


def milk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each milk topic's expected record count from the product table, sorted by category."""
    return count_by_milk(read_table(spark, data_dir, PRODUCTS)).orderBy("category")


def calorie_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calories for every combination of milk category, size and whip, with subtotals."""
    cube = cube_calories(read_table(spark, data_dir, PRODUCTS))
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def top_calorie_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-calorie products for each milk category and size."""
    return rank_by_calories(read_table(spark, data_dir, PRODUCTS))


def milk_swap_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many calories each milk swap adds to an otherwise identical drink."""
    return compare_milks(read_table(spark, data_dir, PRODUCTS))
