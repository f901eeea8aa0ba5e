"""Ridge regression models of annual salary by title, agency, length of service and year.

Both models are log-linear, so each effect is a multiplier on the salary. Records are aggregated per
feature combination in a single pass, and the models are fitted on those aggregates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from starmart.functions.dates import fiscal_year_of, parse_date
from starmart.jobs import job
from starmart.operators.joins import lookup
from starmart.operators.regression import fit_ridge, term
from starmart.scratch import materialize
from starmart.sources.raw import read_records_with_pay_rate

CODE_COLUMNS = {"agency": "agency_id", "title": "title_code"}

# Start dates that imply more years of service than this are treated as invalid.
MAX_SERVICE_YEARS = 60
# Clamp the salary trend to this many years, because a few records have a year that is off by decades.
TREND_YEARS = 10
# A small ridge penalty, just enough to shrink the effects of rare codes towards zero.
SALARY_PENALTY = 0.1
# Bound on the absolute log salary that keeps its exponential a finite, positive double.
MAX_LOG_SALARY = 700.0


@job
def agency_title_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the salary multiplier of each agency and each title, controlling for the other.

    This separates an agency's own pay premium from its mix of titles. Log salaries are centred on
    their yearly mean, and an L2 penalty of 1 makes the solution unique.
    """
    records = _read_annual_salaries(spark, data_dir, *CODE_COLUMNS.values())
    group_stats = materialize(
        _aggregate_log_salaries(records, *CODE_COLUMNS.values(), "fiscal_year")
    )
    yearly_means = group_stats.groupBy("fiscal_year").agg(
        (F.sum("log_sum") / F.sum("records")).alias("year_mean")
    )
    centred_log_sum = col("log_sum") - col("records") * col("year_mean")
    pair_stats = (
        lookup(group_stats, yearly_means, ["fiscal_year"], "inner")
        .groupBy(*CODE_COLUMNS.values())
        .agg(
            F.sum("records").alias("records"), F.sum(centred_log_sum).alias("label_sum")
        )
    )
    pair_stats = materialize(pair_stats)
    terms = array(
        *(
            term(_categorical_term(dimension, code))
            for dimension, code in CODE_COLUMNS.items()
        )
    )
    effects = fit_ridge(pair_stats.withColumn("terms", terms), penalty=1)

    codes = pair_stats.withColumnsRenamed(
        {code: dimension for dimension, code in CODE_COLUMNS.items()}
    )
    return (
        codes.unpivot("records", list(CODE_COLUMNS), "dimension", "code")
        .groupBy("dimension", "code")
        .agg(F.sum("records").alias("records"))
        .join(effects, _categorical_term(col("dimension"), "code") == col("term"))
        .select("dimension", "code", "records", exp("coefficient").alias("pay_factor"))
    )


@job
def expected_salary_model(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Predict the expected salary for each annual-salary record in ``year``, training only on earlier years.

    Agencies and titles unseen in training have no effect on the prediction.
    """
    service_years = col("fiscal_year").cast("bigint") - fiscal_year_of(
        parse_date("agency_start_date")
    )
    records = _read_annual_salaries(spark, data_dir).withColumn(
        "service", service_years
    )
    records = records.withColumn(
        "service", when(col("service").between(0, MAX_SERVICE_YEARS), col("service"))
    )
    feature_cols = (*CODE_COLUMNS.values(), "fiscal_year", "service")
    current = records.filter(col("fiscal_year") == year).select(
        "record_id", "base_salary", *feature_cols
    )

    group_stats = materialize(
        _aggregate_log_salaries(
            records.filter(col("fiscal_year") < year), *feature_cols
        )
    )
    mean = group_stats.agg(F.sum("log_sum") / F.sum("records")).first()[0]
    if mean is None:
        return current.select(
            "record_id", "base_salary", lit(0.0).alias("expected_salary")
        ).limit(0)

    numeric = _numeric_terms(year)
    terms = [term(_categorical_term(*code)) for code in CODE_COLUMNS.items()] + [
        term(*item) for item in numeric.items()
    ]
    training = group_stats.withColumns(
        {"terms": array(*terms), "label_sum": col("log_sum") - col("records") * mean}
    )
    coefficients = fit_ridge(training, SALARY_PENALTY)

    slopes = dict(coefficients.filter(col("term").isin(*numeric)).collect())
    log_salary = mean + sum(slopes[name] * value for name, value in numeric.items())
    for dimension, code in CODE_COLUMNS.items():
        effects = coefficients.toDF("term", f"{dimension}_effect")
        current = lookup(
            current.withColumn("term", _categorical_term(dimension, code)),
            effects,
            ["term"],
        )
        log_salary += zeroifnull(f"{dimension}_effect")
    clamped_log_salary = least(
        greatest(log_salary, lit(-MAX_LOG_SALARY)), lit(MAX_LOG_SALARY)
    )
    return current.select(
        "record_id", "base_salary", exp(clamped_log_salary).alias("expected_salary")
    )


def _read_annual_salaries(
    spark: SparkSession, data_dir: str, *required: str
) -> DataFrame:
    return read_records_with_pay_rate(spark, data_dir, "fiscal_year", *required).filter(
        col("pay_basis") == "YEARLY"
    )


def _aggregate_log_salaries(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys).agg(
        count("*").alias("records"), F.sum(log("base_salary")).alias("log_sum")
    )


def _categorical_term(dimension: Column | str, code: str) -> Column:
    """Build a term name such as ``agency:7000``. Null codes use the dimension name alone and get their own effect."""
    return concat_ws(":", lit(dimension), code)


def _numeric_terms(year: int) -> dict[str, Column]:
    service_decades = zeroifnull("service") / 10
    return {
        "level": lit(1),
        "trend": greatest("fiscal_year", lit(year - TREND_YEARS)) - (year - 1),
        "service": service_decades,
        "service_squared": service_decades * service_decades,
        "service_unknown": isnull("service").cast("int"),
    }
