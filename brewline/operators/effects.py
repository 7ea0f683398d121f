"""Least-squares fitting of additive fixed-effects models over multiple categorical factors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    explode,
    lit,
    zeroifnull,
)

from brewline.operators.keyed import join_lookup
from brewline.session import IterationCheckpointer, materialize

_TOLERANCE = 1e-4

# Relative tolerance below which a difference is treated as floating-point rounding error.
_ROUNDING = 1e-13


def with_additive_fit(
    df: DataFrame, target: str, main_factor: str, other_factors: Sequence[str]
) -> DataFrame:
    """Add ``fitted``, the least-squares fit of ``target`` on ``main_factor`` and ``other_factors``.

    ``main_factor`` is the highest-cardinality factor. Its effects are the mean residuals after
    subtracting the other effects, so it is absorbed first. That leaves one row per co-occurring
    pair of levels of the other factors. This system is solved on the cluster regardless of size.
    """
    cells = df.groupBy(main_factor, *other_factors).agg(
        count("*").cast("double").alias("rows"),
        F.sum(target).cast("double").alias("sum"),
    )
    effects = _solve_effects(
        materialize(_absorbed_equations(materialize(cells), main_factor, other_factors))
    )

    partial_fit = df.withColumn("_others", lit(0.0))
    for factor in other_factors:
        partial_fit = join_lookup(
            partial_fit.withColumn("level", _level(factor)), effects, ["level"]
        )
        partial_fit = partial_fit.withColumn(
            "_others", col("_others") + zeroifnull("effect")
        )
        partial_fit = partial_fit.drop("level", "effect")
    mean_residual = avg(col(target) - col("_others")).alias("_main")
    fitted = join_lookup(
        partial_fit, partial_fit.groupBy(main_factor).agg(mean_residual), [main_factor]
    )
    return fitted.select(*df.columns, (col("_main") + col("_others")).alias("fitted"))


def _level(factor: str) -> Column:
    return concat(lit(f"{factor}="), col(factor).cast("string"))


def _explode_levels(
    cells: DataFrame, factors: Sequence[str], output_column: str = "level"
) -> DataFrame:
    return cells.withColumn(output_column, explode(array(*map(_level, factors))))


def _absorbed_equations(
    cells: DataFrame, main_factor: str, other_factors: Sequence[str]
) -> DataFrame:
    """Build the normal equations with ``main_factor`` absorbed (a Schur complement).

    ``weight`` is the matrix entry at (``level``, ``other``). On the diagonal, ``wanted`` is the
    right-hand side, and ``rows`` and ``sum`` are the level's row count and target sum.
    """
    row_count = col("rows")
    target_sum = col("sum")
    gram_terms = _explode_levels(
        _explode_levels(cells, other_factors), other_factors, "other"
    ).select(
        "level",
        "other",
        row_count,
        target_sum,
        row_count.alias("weight"),
        target_sum.alias("wanted"),
    )
    main_stats = cells.groupBy(main_factor).agg(
        F.sum(row_count).alias("size"),
        (F.sum(target_sum) / F.sum(row_count)).alias("mean"),
    )
    level_counts = (
        _explode_levels(cells, other_factors)
        .groupBy(main_factor, "level")
        .agg(F.sum(row_count).alias("rows"))
    )
    other_counts = level_counts.toDF(main_factor, "other", "other_rows")
    corrections = join_lookup(
        join_lookup(level_counts, main_stats, [main_factor]),
        other_counts,
        [main_factor],
    ).select(
        "level",
        "other",
        (-row_count / col("size") * col("other_rows")).alias("weight"),
        (-row_count * col("mean")).alias("wanted"),
    )
    entries = gram_terms.unionByName(corrections, allowMissingColumns=True).groupBy(
        "level", "other"
    )
    return entries.agg(
        *(F.sum(name).alias(name) for name in ("weight", "wanted", "rows", "sum"))
    )


def _solve_effects(equations: DataFrame) -> DataFrame:
    """Solve for each level's ``effect`` by conjugate gradients, storing vectors in DataFrames.

    Uses a Jacobi (diagonal) preconditioner. Levels with a numerically zero diagonal are fully
    explained by the main factor and are excluded.
    """
    scale, residual, direction, matvec = map(
        col, ("scale", "residual", "direction", "image")
    )
    is_nonzero_diagonal = (col("level") == col("other")) & (
        col("weight") > _ROUNDING * col("rows")
    )
    diagonal = equations.filter(is_nonzero_diagonal)
    magnitude = diagonal.agg(F.sum(col("sum") ** 2 / col("weight"))).first()[0] or 0
    convergence_threshold = max(_TOLERANCE**2, _ROUNDING**2 * magnitude)
    state = diagonal.select(
        "level",
        col("weight").alias("scale"),
        lit(0.0).alias("effect"),
        col("wanted").alias("residual"),
        (col("wanted") / col("weight")).alias("direction"),
    )

    checkpointer = IterationCheckpointer()
    while True:
        terms = join_lookup(
            equations, state.select(col("level").alias("other"), direction), ["other"]
        )
        matvec_df = terms.groupBy("level").agg(
            F.sum(col("weight") * direction).alias("image")
        )
        state = checkpointer.advance(state.join(matvec_df, "level"))
        scaled_matvec = matvec / scale
        products = [
            residual**2 / scale,
            direction * matvec,
            residual * scaled_matvec,
            matvec * scaled_matvec,
        ]
        error, curvature, cross_term, matvec_norm_sq = state.agg(
            *map(F.sum, products)
        ).first()
        if (error or 0) <= convergence_threshold or curvature <= 0:
            return state.select("level", "effect")
        step = error / curvature
        next_error = max(error - 2 * step * cross_term + step**2 * matvec_norm_sq, 0.0)
        state = state.withColumns(
            {
                "effect": col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        ).drop("image")
        state = state.withColumn(
            "direction", residual / scale + next_error / error * direction
        )
