"""Employee attrition model that predicts who will be off the payroll a year later."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    exp,
    least,
    lit,
    zeroifnull,
)

from starmart.functions.dates import fiscal_year_of
from starmart.functions.payroll import is_active
from starmart.functions.text import clean_label
from starmart.jobs import job
from starmart.operators.years import next_year_value
from starmart.plans.payroll_star import earliest_start_date
from starmart.scratch import materialize, materialize_and_count
from starmart.sources.raw import read_employee_pay_records

# Exit risk can step up or down at each threshold: attrition peaks early in tenure and at retirement eligibility.
SERVICE_THRESHOLDS = (1, 2, 3, 5, 10, 20, 25, 30)
HOURS_THRESHOLDS = (500, 1200, 1800)

# Sample weights decay by this factor per year, so the model tracks drift in the exit rate.
YEARLY_DECAY = 0.8
REGULARISATION = 0.002


@job
def exit_risk_model(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Return the one-year exit ``risk`` and actual outcome for each employee active at the end of ``year``.

    Fits a logistic regression on earlier years. All features are binary indicators of a single person-year,
    so the training data is aggregated to a few thousand weighted combinations before fitting.
    """
    person_years = materialize(_read_active_person_years(spark, data_dir, year))
    weight = F.sum(
        F.pow(
            lit(YEARLY_DECAY), least(year - col("fiscal_year").cast("bigint"), lit(100))
        )
    )
    history = person_years.filter(col("fiscal_year") < year)
    examples, n_examples = materialize_and_count(
        history.groupBy("facts", "exited").agg(weight.alias("weight"))
    )

    current = person_years.filter(col("fiscal_year") == year)
    if n_examples == 0:
        return current.select("employee_id", "exited", lit(0.0).alias("risk")).limit(0)
    training = examples.withColumns(
        {
            "features": array_to_vector(col("facts")),
            "label": col("exited").cast("double"),
        }
    )
    model = LogisticRegression(
        weightCol="weight", regParam=REGULARISATION, family="binomial"
    ).fit(training)
    log_odds = model.intercept + sum(
        col("facts")[i] * float(coef)
        for i, coef in enumerate(model.coefficients.toArray())
    )
    return current.select(
        "employee_id", "exited", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _read_active_person_years(
    spark: SparkSession, data_dir: str, last_year: int
) -> DataFrame:
    """Return one row per active person-year through ``last_year``, with features (``facts``) and label (``exited``)."""
    status = col("leave_status_as_of_june30")
    basis = clean_label("pay_basis")
    active = read_employee_pay_records(spark, data_dir).filter(
        is_active() & (col("fiscal_year") <= last_year + 1)
    )
    service_years = col("fiscal_year").cast("bigint") - fiscal_year_of(
        earliest_start_date()
    )
    indicators = [
        bool_and(status == "ABSENT"),
        bool_and(status == "RESERVE"),
        bool_and(basis == "HOURLY"),
        bool_and(basis == "DAILY"),
        F.min("agency_id") != F.max("agency_id"),
        bool_or(col("ot_hours") > 0),
        service_years.isNull(),
        *_threshold_indicators(service_years, SERVICE_THRESHOLDS),
        *_threshold_indicators(F.sum("regular_hours"), HOURS_THRESHOLDS),
    ]
    features = array(*(zeroifnull(indicator.cast("int")) for indicator in indicators))
    person_years = active.groupBy("employee_id", "fiscal_year").agg(
        features.alias("facts")
    )
    labelled = person_years.withColumn(
        "exited", next_year_value("fiscal_year", ["employee_id"]).isNull()
    )
    return labelled.filter(col("fiscal_year") <= last_year)


def _threshold_indicators(value: Column, thresholds: Sequence[int]) -> list[Column]:
    return [value >= threshold for threshold in thresholds]
