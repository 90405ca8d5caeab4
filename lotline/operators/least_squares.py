"""Fit least-squares models by aggregating the normal equations in Spark and solving them on the driver."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.joins import lookup_join
from lotline.scratch import materialize

_TOLERANCE = 1e-13

_MatrixVectorProduct = Callable[[np.ndarray], np.ndarray]


def matrix_term(row: Column, column: Column, weight: Column) -> Column:
    """Build a term that adds ``weight`` to the matrix entry at ``(row, column)`` and its symmetric counterpart."""
    return F.struct(
        row.alias("row"), column.alias("column"), weight.cast("double").alias("weight")
    )


def target_term(row: Column, weight: Column) -> Column:
    """Build a term that adds ``weight`` to the right-hand side at ``row``."""
    return matrix_term(row, F.lit(None), weight)


def solve_normal_equations(
    df: DataFrame, terms: list[Column], ridge: float
) -> DataFrame:
    """Solve ``(A + ridge * I) x = b`` by conjugate gradients, building A and b by summing ``terms`` over ``df``.

    Returns one row per unknown: ``row``, its entry on the ``diagonal`` of A, and its ``solution``. Spark aggregates the
    terms and the system is solved in driver memory, so the unknowns (e.g. months) should not grow with the row count.
    Use :func:`fit_factor_effects` when one factor's cardinality does.
    """
    entries_df = (
        df.select(F.inline(F.array(*terms)))
        .groupBy("row", "column")
        .agg(F.sum("weight").alias("weight"))
    )
    entries = entries_df.toArrow().sort_by(
        [("row", "ascending"), ("column", "ascending")]
    )
    unknowns = pc.unique(entries["row"])
    row_idx, col_idx = (
        pc.index_in(entries[axis], unknowns).fill_null(-1).to_numpy()
        for axis in ("row", "column")
    )
    weights = entries["weight"].to_numpy()
    is_off_diagonal = (col_idx >= 0) & (col_idx != row_idx)

    def sum_by_index(
        indices: np.ndarray, values: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        return np.bincount(indices[mask], values[mask], len(unknowns)).astype(float)

    def matvec(vector: np.ndarray) -> np.ndarray:
        triangle_products = (
            sum_by_index(i, weights * vector[j], is_off_diagonal)
            for i, j in ((row_idx, col_idx), (col_idx, row_idx))
        )
        return sum(triangle_products, (diagonal + ridge) * vector)

    diagonal = sum_by_index(row_idx, weights, col_idx == row_idx)
    solution = _conjugate_gradients(
        matvec, sum_by_index(row_idx, weights, col_idx < 0), diagonal + ridge
    )
    return df.sparkSession.createDataFrame(
        pa.table({"row": unknowns, "diagonal": diagonal, "solution": solution})
    )


def fit_factor_effects(
    cells_df: DataFrame,
    absorbed_factor: str,
    other_factors: Sequence[str],
    ridge: float,
) -> DataFrame:
    """Fit an exact ridge regression on a high-cardinality ``absorbed_factor`` and low-cardinality ``other_factors``.

    Each row of ``cells_df`` holds a level of every factor, an observation count (``rows``) and a response sum
    (``total``). Factors must not share levels. Returns each ``level`` with its ``rows`` and ``effect``.

    Levels of the same factor never co-occur, so the absorbed factor's block of the matrix is diagonal. One aggregation
    eliminates it (Schur complement), the reduced system is solved, and a join back-substitutes the absorbed effects.
    """
    sums = F.sum("rows").alias("rows"), F.sum("total").alias("total")
    level_pairs_df = materialize(
        cells_df.withColumn("level", F.explode(F.array(*other_factors)))
        .groupBy(absorbed_factor, "level")
        .agg(*sums)
    )
    # Each observation is counted once per low-cardinality factor.
    absorbed_rows, absorbed_total = (
        F.sum(name) / len(other_factors) for name in ("rows", "total")
    )

    direct_terms = [
        matrix_term(F.col(a), F.col(b), F.col("rows"))
        for a, b in combinations_with_replacement(other_factors, 2)
    ]
    direct_terms += [target_term(F.col(name), F.col("total")) for name in other_factors]
    neighbours = F.collect_list(F.struct("level", "rows")).alias("neighbours")
    pivots_df = level_pairs_df.groupBy(absorbed_factor).agg(
        neighbours,
        (absorbed_rows + ridge).alias("pivot"),
        absorbed_total.alias("total"),
    )
    level = F.col("level")
    multiplier = -F.col("rows") / F.col("pivot")
    upper_triangle = F.filter("neighbours", lambda other: other["level"] >= level)
    corrections = F.transform(
        upper_triangle,
        lambda other: matrix_term(level, other["level"], multiplier * other["rows"]),
    )
    corrections = F.array_append(
        corrections, target_term(level, multiplier * F.col("total"))
    )
    corrections_df = pivots_df.select("*", F.inline("neighbours")).select(
        F.explode(corrections)
    )
    terms_df = (
        cells_df.select(F.explode(F.array(*direct_terms)))
        .union(corrections_df)
        .toDF("term")
    )
    solution_df = (
        solve_normal_equations(terms_df, [F.col("term")], ridge)
        .select("row", "solution")
        .toDF("level", "effect")
    )

    pair_effects_df = lookup_join(level_pairs_df, solution_df, "level")
    absorbed_effect = (absorbed_total - F.sum(F.col("rows") * F.col("effect"))) / (
        absorbed_rows + ridge
    )
    other_effects_df = pair_effects_df.groupBy("level").agg(
        F.sum("rows").alias("rows"), F.max("effect").alias("effect")
    )
    return other_effects_df.union(
        pair_effects_df.groupBy(absorbed_factor).agg(
            absorbed_rows.cast("long"), absorbed_effect
        )
    )


def _conjugate_gradients(
    matvec: _MatrixVectorProduct, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = residual / diagonal
    error = residual @ direction
    convergence_threshold = error * _TOLERANCE**2
    while error > convergence_threshold:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + (error / previous_error) * direction
    return solution
