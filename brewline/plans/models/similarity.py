"""Drink similarity: nutrition clustering and nearest-neighbour search for lighter alternatives."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, lit, sqrt, struct

from brewline.conventions import CALORIE_THRESHOLD
from brewline.functions.drinks import is_high, milk_category
from brewline.functions.numbers import all_finite
from brewline.operators.keyed import join_lookup
from brewline.operators.nearest_points import nearest_points
from brewline.operators.scaling import ColumnStats, compute_column_stats
from brewline.schemas import to_ddl
from brewline.session import materialize
from brewline.sources.dataset import PRODUCTS, read_table
from brewline.sources.tables import Table, new_table

SEGMENT_FIELDS = ("calories", "total_fat_g", "sugar_g", "sodium_mg", "caffeine_mg")
CENTRE_SCHEMA = to_ddl(
    {"segment": "int", "drinks": "bigint"} | dict.fromkeys(SEGMENT_FIELDS, "double")
)
ALTERNATIVE_FIELDS = ("serv_size_m_l", "sugar_g", "caffeine_mg")

# K-means has converged when no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


def segment_products(
    products: DataFrame, centroid_table: Table, k: int = 8
) -> DataFrame:
    """Cluster products with k-means on five standardised features.

    Returns each product's ``segment`` and its ``distance`` from the centroid, and overwrites
    ``centroid_table`` with the centroids in their original units. Duplicate nutrition profiles are
    clustered as one weighted point.
    """
    valid = products.filter(all_finite(SEGMENT_FIELDS))
    stats = compute_column_stats(valid, SEGMENT_FIELDS)
    profiles = materialize(
        valid.groupBy(*SEGMENT_FIELDS).agg(count("*").alias("drinks"))
    )
    assigned = _cluster(profiles, stats, k)

    # K-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
    while True:
        centroids = materialize(_segment_means(assigned))
        distances = _with_distance(assigned, centroids, stats)
        sizes = {row.segment: row.profiles for row in centroids.collect()}
        empty_segments = set(range(k)) - set(sizes)
        if not empty_segments or all(size == 1 for size in sizes.values()):
            break
        farthest = (
            distances.filter(col("profiles") > 1).orderBy(desc("distance")).limit(1)
        )
        reassigned = farthest.select(
            *SEGMENT_FIELDS, lit(min(empty_segments)).alias("new_segment")
        )
        assigned = join_lookup(
            assigned, materialize(reassigned), SEGMENT_FIELDS
        ).select(*profiles.columns, coalesce("new_segment", "segment").alias("segment"))

    centroid_table.replace(centroids.select("segment", "centre.*"))
    return join_lookup(valid, distances, SEGMENT_FIELDS).select(
        "id", "segment", "distance"
    )


def _cluster(profiles: DataFrame, stats: list[ColumnStats], k: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*(stat.standardised() for stat in stats)))
    points = profiles.withColumn("features", feature_vector)
    k_means = KMeans(
        k=k,
        weightCol="drinks",
        predictionCol="segment",
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        seed=0,
        # The block solver fails when fewer than k initial centroids are found.
        solver="row",
    )
    return k_means.fit(points).transform(points).drop("features")


def _segment_means(assigned: DataFrame) -> DataFrame:
    drink_count = F.sum("drinks")
    means = (
        (F.sum(col(name).cast("double") * col("drinks")) / drink_count).alias(name)
        for name in SEGMENT_FIELDS
    )
    return assigned.groupBy("segment").agg(
        count("*").alias("profiles"),
        struct(drink_count.alias("drinks"), *means).alias("centre"),
    )


def _with_distance(
    assigned: DataFrame, centroids: DataFrame, stats: list[ColumnStats]
) -> DataFrame:
    squared_diffs = (
        ((col(stat.name) - col("centre")[stat.name]) / stat.deviation) ** 2
        for stat in stats
        if stat.deviation > 0
    )
    distance = sqrt(sum(squared_diffs, lit(0.0)))
    return join_lookup(assigned, centroids, ["segment"]).withColumn(
        "distance", distance
    )


def find_alternatives(
    products: DataFrame, threshold: int = CALORIE_THRESHOLD
) -> DataFrame:
    """Match each drink at or above ``threshold`` calories to its nearest neighbour below it.

    The search is exact, is limited to the same milk category, and uses Euclidean distance over
    standardised volume, sugar and caffeine.
    """
    valid = products.filter(all_finite(["calories", *ALTERNATIVE_FIELDS]))
    features = (
        stat.standardised().alias(stat.name)
        for stat in compute_column_stats(valid, ALTERNATIVE_FIELDS)
    )
    points = valid.select(
        "id", milk_category().alias("category"), "calories", *features
    )
    is_high_calorie = is_high(threshold)
    matches = nearest_points(
        points.filter(is_high_calorie),
        points.filter(~is_high_calorie),
        "category",
        ALTERNATIVE_FIELDS,
    )
    return matches.select(
        "id", "category", col("nearest_id").alias("alternative_id"), "distance"
    )


def nutrition_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build eight nutrition segments as an alternative to the fixed calorie and milk split."""
    centroid_table = new_table(spark, "segment-centres", CENTRE_SCHEMA)
    return segment_products(read_table(spark, data_dir, PRODUCTS), centroid_table)


def lighter_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a similar low-calorie drink for every high-calorie drink."""
    return find_alternatives(read_table(spark, data_dir, PRODUCTS))
