"""Ridge regression over any number of sparse features, solved from the aggregated normal equations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from starmart.operators.linear import solve


def term(name: Column | str, value: Column | float = 1.0) -> Column:
    """Build a (name, value) feature struct. To one-hot encode a category, derive the name from its value."""
    return struct(lit(name).alias("name"), lit(value).cast("double").alias("value"))


def fit_ridge(training_df: DataFrame, penalty: float) -> DataFrame:
    """Fit a ``coefficient`` per ``term``, minimising squared errors plus ``penalty`` times squared coefficients.

    ``training_df`` is pre-aggregated by feature vector, with the columns ``terms`` (an array of :func:`term`),
    ``records`` (the row count) and ``label_sum``. It is evaluated three times, so materialize it first.
    Unlike in MLlib, nothing is rescaled, so the penalty is applied exactly as given.
    """
    term_i, term_j = col("first"), col("second")
    exploded = training_df.withColumn("first", explode("terms"))
    rhs = exploded.groupBy(term_i["name"].alias("row")).agg(
        F.sum(term_i["value"] * col("label_sum")).alias("value")
    )
    gram_entries = exploded.withColumn("second", explode("terms")).select(
        term_i["name"].alias("row"),
        term_j["name"].alias("column"),
        (col("records") * term_i["value"] * term_j["value"]).alias("value"),
    )
    matrix = gram_entries.union(
        rhs.select("row", col("row").alias("column"), lit(float(penalty)))
    )
    return solve(matrix, rhs).toDF("term", "coefficient")
