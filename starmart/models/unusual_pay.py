"""Anomaly detection that ranks pay records for audit by their deviation from their peer group.

Features cover pay rate, hours, overtime, other pay and the consistency between them. Each feature's
baseline is its median and its lower and upper spread per title and pay basis. Quantiles are used
because the outliers being detected would distort a mean. The two spreads are separate because pay
is skewed: many employees work far less than full time, but none work far more.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from starmart.functions.payroll import FULL_TIME_HOURS, pay_basis_hours
from starmart.functions.text import clean_label
from starmart.jobs import job
from starmart.operators.joins import lookup
from starmart.operators.ordered import GroupOrdering
from starmart.scratch import materialize
from starmart.sources.raw import read_raw

QUANTILES = (0.05, 0.5, 0.95)
QUANTILE_ACCURACY = 200
# Shrinkage strength: at this record count, a title's quantiles and those of its pay basis are weighted equally.
PRIOR_RECORDS = 20
# Features are logarithms or ratios, so this floor keeps differences of a few percent from scoring as anomalies.
MIN_SPREAD = 0.15


def anomaly_features() -> dict[str, Column]:
    """Return the feature expressions by name. A null input gives a null feature, which adds nothing to the score."""
    hours = col("regular_hours").cast("double")
    overtime_hours = col("ot_hours").cast("double")
    hourly_rate = col("base_salary").cast("double") / pay_basis_hours()

    def scale_amount(amount: Column) -> Column:
        # asinh is log-like for large amounts, but defined for zero and refunds, and insensitive to small amounts.
        return asinh(amount.cast("double") / 1000)

    return {
        "rate": asinh(hourly_rate),
        "hours": hours / FULL_TIME_HOURS,
        "pay_for_hours": scale_amount(col("regular_gross_paid"))
        - scale_amount(hours * hourly_rate),
        "overtime_hours": asinh(overtime_hours / 200),
        "pay_for_overtime": scale_amount(col("total_ot_paid"))
        - scale_amount(1.5 * overtime_hours * hourly_rate),
        "other_pay": scale_amount(col("total_other_pay")),
    }


@job
def unusual_pay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pay record's anomaly ``score``, top feature (``main_reason``) and 1-based ``audit_rank``.

    The score is the Euclidean distance from the peer group's medians, with each feature scaled by its
    spread. Most records score below 1.5; scores above 4 warrant review.
    """
    features = anomaly_features()
    records = read_raw(spark, data_dir, "payroll").withColumn(
        "pay_basis", clean_label("pay_basis")
    )
    # Struct join keys are null-safe, so records with a null title or pay basis still match a peer group.
    keys = {"peers": struct("title_code", "pay_basis"), "basis": struct("pay_basis")}
    features_df = materialize(
        records.withColumns(keys | features).select(
            "record_id", "fiscal_year", *keys, *features
        )
    )

    distances = {name: _scaled_deviation(name) for name in features}
    reasons = (
        struct(distance.alias("distance"), lit(name).alias("name"))
        for name, distance in distances.items()
    )
    peer_quantiles = materialize(_compute_peer_quantiles(features_df, list(features)))
    scored = lookup(features_df, peer_quantiles, ["peers"], "inner").select(
        "record_id",
        "fiscal_year",
        "peers.*",
        sqrt(sum(distance**2 for distance in distances.values())).alias("score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )
    with_sort_key = materialize(scored).withColumn("order", -col("score"))
    ranked = GroupOrdering.of(
        with_sort_key, [], ["order", "record_id"]
    ).with_row_number(with_sort_key, "audit_rank")
    return ranked.drop("order").withColumn(
        "main_reason", when(col("score") > 0, col("main_reason"))
    )


def _compute_peer_quantiles(features_df: DataFrame, names: list[str]) -> DataFrame:
    """Compute ``usual_<feature>`` quantiles per peer group, shrinking small groups towards the pay basis quantiles."""
    quantiles = {
        name: percentile_approx(name, list(QUANTILES), QUANTILE_ACCURACY)
        for name in names
    }
    basis_stats = features_df.groupBy("basis").agg(
        *(quantiles[name].alias(f"overall_{name}") for name in names)
    )
    peer_stats = features_df.groupBy("peers", "basis").agg(
        *(
            struct(count(name).alias("records"), quantiles[name].alias("points")).alias(
                name
            )
            for name in names
        )
    )

    def shrink_quantiles(name: str) -> Column:
        weight = col(name)["records"] / (col(name)["records"] + PRIOR_RECORDS)
        blended = zip_with(
            col(name)["points"],
            f"overall_{name}",
            lambda a, b: weight * a + (1 - weight) * b,
        )
        return blended.alias(f"usual_{name}")

    return peer_stats.join(basis_stats, "basis").select(
        "peers", *map(shrink_quantiles, names)
    )


def _scaled_deviation(name: str) -> Column:
    low, median, high = (col(f"usual_{name}")[index] for index in range(len(QUANTILES)))
    spread = when(col(name) < median, median - low).otherwise(high - median)
    return zeroifnull(F.abs(col(name) - median) / greatest(spread, lit(MIN_SPREAD)))
