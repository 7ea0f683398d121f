"""Pearson and Spearman correlations between product measures."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count_if,
    covar_pop,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from brewline.functions.numbers import finite_or_null
from brewline.operators.keyed import join_lookup, union_all
from brewline.operators.ordered import before, with_running_aggregates
from brewline.schemas import MEASURE_FIELDS
from brewline.session import materialize
from brewline.sources.dataset import PRODUCTS, read_table


def correlate(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of ``fields``.

    ``df`` must have a unique ``id`` column. Each pair uses only the rows where both fields are
    finite. Both coefficients are null if either field is constant across those rows.
    """
    # Adding zero normalizes -0.0 to 0.0.
    values = array(*(finite_or_null(col(name).cast("double")) + 0.0 for name in fields))
    cells = (
        df.select("id", values.alias("values"))
        .select(
            "id", transform("values", isnotnull).alias("known"), posexplode("values")
        )
        .toDF("id", "known", "field", "value")
    )
    ranked = join_lookup(
        cells, _rank_and_scale_values(cells.dropna(), len(fields)), ["field", "value"]
    )
    sorted_stats = sort_array(collect_list(struct("field", "standings")))["standings"]

    index_a, index_b = zip(*combinations(range(len(fields)), 2))
    pairs = inline(
        arrays_zip(lit(list(index_a)).alias("one"), lit(list(index_b)).alias("other"))
    )
    index_a = col("one")
    index_b = col("other")
    stats = col("standings")
    observations = (
        ranked.groupBy("id")
        .agg(sorted_stats.alias("standings"))
        .select(stats, pairs)
        .select(
            index_a,
            index_b,
            stats[index_a][index_b].alias("a"),
            stats[index_b][index_a].alias("b"),
        )
    )

    # Add a null placeholder row per pair so every pair is reported, even for empty input.
    observations = union_all([observations, df.sparkSession.range(1).select(pairs)])

    both_present = isnotnull("a") & isnotnull("b")
    field_names = lit(list(fields))

    def compute_correlation(stat_name: str) -> Column:
        a, b = (when(both_present, col(side)[stat_name]) for side in "ab")
        return try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))

    return observations.groupBy(
        field_names[index_a].alias("field_a"), field_names[index_b].alias("field_b")
    ).agg(
        count_if(both_present).alias("products"),
        compute_correlation("scaled").alias("pearson"),
        compute_correlation("rank").alias("spearman"),
    )


def _rank_and_scale_values(cells: DataFrame, num_fields: int) -> DataFrame:
    """Rank and scale each field's distinct values over the rows where each other field is non-null.

    ``rank`` is the average rank among ties. ``scaled`` is the value divided by the maximum absolute
    value, so squaring it cannot overflow.
    """
    field_indices = range(num_fields)
    abs_value = F.abs("value")
    counts = materialize(
        cells.groupBy("field", "value").agg(
            *(count_if(col("known")[n]).alias(f"equal_{n}") for n in field_indices)
        )
    )
    preceding_counts = {
        f"smaller_{n}": before(F.sum, col(f"equal_{n}")) for n in field_indices
    }
    max_abs_values = counts.groupBy("field").agg(
        *(
            F.max(when(col(f"equal_{n}") > 0, abs_value)).alias(f"largest_{n}")
            for n in field_indices
        )
    )
    stats = (
        struct(
            (zeroifnull(f"smaller_{n}") + (col(f"equal_{n}") + 1) / 2).alias("rank"),
            zeroifnull(try_divide("value", f"largest_{n}")).alias("scaled"),
        )
        for n in field_indices
    )
    joined = join_lookup(
        with_running_aggregates(counts, ["field"], ["value"], preceding_counts),
        max_abs_values,
        ["field"],
    )
    return materialize(
        joined.select("field", "value", array(*stats).alias("standings"))
    )


def nutrient_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations among serving size, calories and the nine nutrients."""
    return correlate(read_table(spark, data_dir, PRODUCTS), MEASURE_FIELDS)
