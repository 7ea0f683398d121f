"""Running aggregates over ordered rows, for groups of any size.

A plain window sorts each group in one task, which fails when a key is heavily skewed or there is
no partition key. This module range-partitions rows by key and sort order into slices of roughly
equal size. Windows run within each slice, and a group that spans several slices gets one carry-in
row per slice holding the aggregate of the preceding (or following) slices.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_first,
    from_json,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from brewline.session import shuffle_partitions

MAX_SLICES = 20_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding or following rows, excluding the current row.

    The aggregate must ignore nulls and be able to merge its partial results, as sum, min and max do.
    """

    aggregate: Callable[[str], Column]
    value: Column
    backward: bool


def before(aggregate: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Aggregate over the group's preceding rows; null if there are none."""
    return RunningAggregate(aggregate, value, backward=False)


def after(aggregate: Callable[[str], Column], value: Column) -> RunningAggregate:
    """Aggregate over the group's following rows; null if there are none."""
    return RunningAggregate(aggregate, value, backward=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, RunningAggregate],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add a column per aggregate in ``folds``, partitioned by ``keys`` and sorted by ``order``.

    The order columns must be non-null finite numbers or strings that uniquely identify a row in
    its group. ``df`` is scanned more than once. If that is expensive, pass a cheaper DataFrame with
    similar keys and order values as ``outline``: it affects only slice balance, never the result.
    """
    key_hash = xxhash64(lit(0), *keys)
    sort_cols = [key_hash.alias("_group"), *order]
    sort_keys = (df if outline is None else outline).select(*sort_cols)
    range_bounds = sample_range_bounds(sort_keys)
    sliced = df.withColumns(
        {"_slice": find_range_index(range_bounds, sort_keys.schema, struct(*sort_cols))}
        | {name: spec.value for name, spec in folds.items()}
    )

    # Only groups containing a range bound can span slices, so this has at most two rows per slice.
    slice_totals = (
        sliced.filter(
            key_hash.isin(sorted({bound["_group"] for bound in range_bounds}))
        )
        .groupBy(*keys, "_slice")
        .agg(*(spec.aggregate(name).alias(name) for name, spec in folds.items()))
    )
    carry_in = _apply_running_aggregates(slice_totals, keys, ["_slice"], folds)

    # Carry-in rows have null order columns, so they sort first and can be filtered out afterwards.
    seeded = sliced.unionByName(carry_in, allowMissingColumns=True)
    aggregated = _apply_running_aggregates(seeded, [*keys, "_slice"], order, folds)
    return aggregated.filter(col(order[0]).isNotNull()).drop("_slice")


def with_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers sorted by ``order``, beginning at ``start``."""
    counted = with_running_aggregates(
        df, [], order, {output_col: before(F.sum, lit(1))}
    )
    return counted.withColumn(output_col, coalesce(output_col, lit(0)) + start)


def slice_number(
    df: DataFrame, order: Sequence[Column | str], num_slices: int
) -> Column:
    """Return a 0-based index that splits ``df`` into at most ``num_slices`` ranges of similar size."""
    sort_keys = df.select(*order)
    return find_range_index(
        sample_range_bounds(sort_keys, num_slices), sort_keys.schema, struct(*order)
    )


def sample_range_bounds(
    sort_keys: DataFrame, num_slices: int | None = None
) -> list[Row]:
    """Estimate the lower bound of every slice but the first from a sample of bounded size.

    The bounds become literals in the query plan, so slice assignment is stable across task retries.
    """
    num_slices = num_slices or _SLICES_PER_PARTITION * shuffle_partitions(
        sort_keys.sparkSession
    )
    num_slices = min(num_slices, MAX_SLICES)
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(sort_keys.count(), 1))
    sample = sorted(sort_keys.sample(fraction, seed=0).collect())
    start_indices = {len(sample) * i // num_slices for i in range(1, num_slices)} - {0}
    return [sample[start] for start in sorted(start_indices)]


def find_range_index(
    range_bounds: Sequence[Row], schema: StructType, sort_key: Column
) -> Column:
    """Count the range bounds less than or equal to ``sort_key`` using binary search."""
    bounds_array = from_json(
        lit(json.dumps([bound.asDict() for bound in range_bounds])), ArrayType(schema)
    )
    steps = [
        1 << power for power in reversed(range(max(len(range_bounds), 1).bit_length()))
    ]

    def binary_search(key: Column) -> Column:
        def advance(rank: Column, step: Column) -> Column:
            return when(
                get(bounds_array, rank + step - 1) <= key, rank + step
            ).otherwise(rank)

        return F.aggregate(lit(steps), lit(0), advance)

    # Wrap the sort key in a single-element array so it is evaluated once instead of at every step.
    return transform(array(sort_key), binary_search)[0]


def _apply_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, RunningAggregate],
) -> DataFrame:
    columns = {}
    for name, spec in folds.items():
        direction = desc_nulls_first if spec.backward else asc_nulls_first
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        columns[name] = spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
    return df.withColumns(columns)
