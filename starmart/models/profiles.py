"""K-means clustering of person-years into pay profiles, such as full-time, part-time or overtime-heavy."""

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
)

from starmart.concurrency import map_concurrently
from starmart.functions.aggregates import safe_divide, sum_columns
from starmart.functions.payroll import FULL_TIME_HOURS, PAY_COMPONENT_COLUMNS, pay
from starmart.jobs import job
from starmart.scratch import materialize, materialize_and_count
from starmart.sources.raw import read_employee_pay_records
from starmart.sources.stores import open_zone

SHARE_COLUMNS = ("ot_share", "other_share", "time_share")
PROFILES_TABLE = "pay_profiles"

# K-means converges once no centroid moves by more than this fraction of the data's overall standard deviation.
TOLERANCE = 1e-3
# K-means can converge to a poor local optimum, so run it with several seeds and keep the best model.
SEEDS = (1, 2, 3)
# MLlib caches points as objects several times their stored size, so file splits would make tasks too large.
POINTS_PER_TASK = 250_000


@job
def pay_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    profiles: int = 5,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each person-year with its overtime, other-pay and full-time shares and its nearest cluster.

    Cluster centroids and sizes are written to the ``pay_profiles`` table. Person-years with no pay or a
    negative total (refund) in any pay component are excluded because their shares are not meaningful.
    """
    person_years = materialize(_compute_pay_shares(spark, data_dir))
    clustered = person_years.withColumn(
        "cluster_id", _nearest_centroid_id(_fit_centroids(person_years, profiles))
    )
    cluster_stats = clustered.groupBy("cluster_id").agg(
        *_mean_share_columns(), count("*").alias("person_years")
    )
    open_zone(spark, model_dir).replace(PROFILES_TABLE, cluster_stats)
    return clustered


def _compute_pay_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_employee_pay_records(spark, data_dir, "fiscal_year")
    totals = records.groupBy("employee_id", "fiscal_year").agg(
        *sum_columns([*PAY_COMPONENT_COLUMNS, "regular_hours"])
    )
    time_share = col("regular_hours").cast("double") / FULL_TIME_HOURS
    return totals.filter((least(*PAY_COMPONENT_COLUMNS) >= 0) & (pay() > 0)).select(
        "employee_id",
        "fiscal_year",
        safe_divide(col("total_ot_paid"), pay()).alias("ot_share"),
        safe_divide(col("total_other_pay"), pay()).alias("other_share"),
        least(greatest(time_share, lit(0.0)), lit(1.0)).alias("time_share"),
    )


def _mean_share_columns() -> list[Column]:
    return [avg(name).alias(name) for name in SHARE_COLUMNS]


def _fit_centroids(person_years: DataFrame, k: int) -> list[list[float]]:
    """Fit k-means on all rows, aggregating duplicates into weighted points, and return the sorted centroids."""
    points, n_points = materialize_and_count(
        person_years.groupBy(*SHARE_COLUMNS).agg(count("*").alias("weight"))
    )
    if n_points < 2:
        return [[0.0] * len(SHARE_COLUMNS)]
    stddev = person_years.agg(
        sqrt(sum(var_pop(name) for name in SHARE_COLUMNS))
    ).first()[0]

    def fit(df: DataFrame, seed: int) -> KMeansModel:
        # MLlib fails if initialisation finds fewer than k distinct points; each init step finds at least one.
        kmeans = KMeans(
            k=min(k, n_points),
            initSteps=k,
            weightCol="weight",
            maxIter=100,
            tol=TOLERANCE * stddev,
        )
        return kmeans.setSeed(seed).fit(
            df.withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
        )

    spark = points.sparkSession
    n_partitions = math.ceil(n_points / POINTS_PER_TASK)
    if n_partitions <= spark.sparkContext.defaultParallelism:
        models = map_concurrently(spark, SEEDS, lambda seed: fit(points, seed))
    else:
        # Initialisation samples points by position, so row order must be deterministic across task attempts.
        partitioned = (
            points.repartition(n_partitions, *SHARE_COLUMNS)
            .sortWithinPartitions(*SHARE_COLUMNS)
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            # Fit sequentially: one fit uses all cores, and concurrent fits would each cache a copy of the points.
            models = [fit(partitioned, seed) for seed in SEEDS]
        finally:
            partitioned.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid_id(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - value) ** 2 for name, value in zip(SHARE_COLUMNS, centroid)
        )

    candidates = (
        struct(squared_distance(c).alias("distance"), lit(i).alias("id"))
        for i, c in enumerate(centroids)
    )
    return array_min(array(*candidates))["id"]
