"""Row count metrics for DataFrame writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count


def write_and_count(df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Pass ``df`` to ``write`` and return the row count observed during the write."""
    observation = Observation()
    write(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]
