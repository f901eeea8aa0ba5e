"""Payroll spend forecast for next year's budget."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from starmart.functions.aggregates import total
from starmart.functions.payroll import pay
from starmart.functions.predicates import all_not_null
from starmart.jobs import job
from starmart.sources.raw import read_raw


@job
def spend_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2025, history_years: int = 10
) -> DataFrame:
    """Forecast spend per agency and title in ``year`` from a least-squares linear trend over the preceding years.

    Years without records count as zero spend. Over a fixed range of years, each fit depends on only two
    exact sums, so a single aggregation fits all groups without filling in missing years.
    """
    if history_years < 2:
        raise ValueError("A trend needs at least two years.")
    n = history_years
    first_year = year - history_years
    last_year = year - 1
    fiscal_year = col("fiscal_year")
    records = read_raw(spark, data_dir, "payroll").filter(
        all_not_null("agency_id", "title_code")
    )

    # The moment weights each payment by twice its offset from the midpoint of the history window.
    spend = total(pay())
    moment = total(pay() * (2 * fiscal_year - (first_year + last_year)))
    slope = (6 * moment).cast("double") / (n * (n * n - 1))
    forecast = ((n - 1) * spend + 3 * moment).cast("double") / (n * (n - 1))
    return (
        records.filter(fiscal_year.between(first_year, last_year))
        .groupBy("agency_id", "title_code")
        .agg(
            total(when(fiscal_year == last_year, pay())).alias("last_pay"),
            slope.alias("yearly_change"),
            greatest(forecast, lit(0.0)).alias("forecast_pay"),
        )
    )
