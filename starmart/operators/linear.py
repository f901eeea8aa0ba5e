"""Distributed sparse linear algebra with unknowns indexed by table keys, such as one value per agency.

Matrices use coordinate format (row, column, value), and duplicate entries are summed. Matrices and vectors
are never collected to the driver: each iteration is one join, one aggregation and one write.
"""

from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from starmart.operators.compare import union_by_name
from starmart.operators.joins import lookup
from starmart.scratch import materialize, materialize_step, new_scratch_path

TOLERANCE = 1e-12


class MatrixVectorMultiplier:
    """Iteratively multiplies a fixed matrix by a vector derived from the previous result."""

    def __init__(self, matrix: DataFrame):
        entries = matrix.groupBy("row", "column").agg(
            F.sum(col("value").cast("double")).alias("entry")
        )
        self.matrix = materialize(entries)
        # Double buffering: each result overwrites the one from two iterations ago, so two directories suffice.
        self._folders: Iterator[str] = cycle(
            [new_scratch_path(matrix.sparkSession, "vector") for _ in range(2)]
        )

    def with_image(
        self, state: DataFrame, vector_col: str, *metrics: Column
    ) -> tuple[DataFrame, list[float]]:
        """Add the product of the matrix and ``vector_col`` as ``image``. ``state`` has one record per ``row``.

        The result is materialized to truncate the lineage. It is returned with the sum of each of the
        ``metrics``, observed during the write.
        """
        state = state.drop("image")
        path = next(self._folders)
        observation = Observation()
        joined = lookup(
            self.matrix,
            state.select(col("row").alias("column"), vector_col),
            ["column"],
            "inner",
        )
        combined = union_by_name(
            [
                state,
                joined.select("row", (col("entry") * col(vector_col)).alias("image")),
            ]
        )
        column_sums = (
            zeroifnull(F.sum(name)).alias(name) for name in combined.drop("row").columns
        )
        result = combined.groupBy("row").agg(*column_sums)
        metric_sums = (
            zeroifnull(F.sum(metric)).alias(str(index))
            for index, metric in enumerate(metrics)
        )
        result.observe(observation, *metric_sums).write.parquet(path, mode="overwrite")
        materialized = state.sparkSession.read.schema(result.schema).parquet(path)
        return materialized, [
            observation.get[str(index)] for index in range(len(metrics))
        ]


def solve(matrix: DataFrame, rhs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Solve a symmetric positive definite system, given ``rhs`` as (row, value) with one row per unknown.

    Runs conjugate gradient with a Jacobi (diagonal) preconditioner until the relative residual is within
    ``tolerance``. The solution has the same two columns as ``rhs``.
    """
    return materialize_step(
        matrix.sparkSession,
        lambda: _solve_conjugate_gradient(
            MatrixVectorMultiplier(matrix), rhs, tolerance
        ),
    )


def _solve_conjugate_gradient(
    multiplier: MatrixVectorMultiplier, rhs: DataFrame, tolerance: float
) -> DataFrame:
    value, residual, direction, product, diagonal = map(
        col, ("value", "residual", "direction", "image", "diagonal")
    )
    diagonal_df = (
        multiplier.matrix.filter(col("row") == col("column"))
        .select("row", "entry")
        .toDF("row", "diagonal")
    )
    state = materialize(
        rhs.select("row", value.cast("double").alias("residual")).join(
            diagonal_df, "row"
        )
    )
    state = state.withColumns({"value": lit(0.0), "direction": residual / diagonal})
    threshold = None

    # The last two sums give the next iteration's error before its state is written, which saves a pass.
    metrics = [
        direction * product,
        residual * residual / diagonal,
        residual * product / diagonal,
        product * product / diagonal,
    ]
    while True:
        state, (curvature, error, cross_term, squared_term) = multiplier.with_image(
            state, "direction", *metrics
        )
        threshold = tolerance**2 * error if threshold is None else threshold
        if error <= threshold:
            return state.select("row", "value")
        if not curvature > 0:
            raise ArithmeticError(
                "The matrix is not positive definite, or a value is not finite."
            )
        alpha = error / curvature
        next_residual = residual - alpha * product
        beta = max(1 - (2 * alpha * cross_term - alpha**2 * squared_term) / error, 0)
        state = state.withColumns(
            {
                "value": value + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal + beta * direction,
            }
        )
