"""Payroll constants and column expressions shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, struct, when

from starmart.functions.predicates import all_not_null
from starmart.functions.text import clean_key, strip
from starmart.schemas import TOTAL_TYPE

# Sentinel id that source systems use for an unknown employee.
UNKNOWN_EMPLOYEE_ID = "999999999"

# Components of actual pay. Base salary is excluded because it is a rate.
PAY_COMPONENT_COLUMNS = ("regular_gross_paid", "total_ot_paid", "total_other_pay")

# Business key that matches a correction to the original record.
RECORD_KEY = ("employee_id", "fiscal_year", "agency_id")

EMPLOYEE_YEAR_KEY = ("employee_id", "fiscal_year")
AGENCY_YEAR_KEY = ("agency_id", "fiscal_year")

FULL_TIME_HOURS = 2088

# Working hours covered by the base salary, by pay basis.
HOURS_BY_PAY_BASIS = {"YEARLY": FULL_TIME_HOURS, "DAILY": 8, "HOURLY": 1}


def employee_id() -> Column:
    """Return the employee id as stored in the star schema: a trimmed string, or null if blank."""
    return clean_key("employee_id").alias("employee_id")


def person_id() -> Column:
    """Return the cleaned employee id, or null if it is blank or the unknown-employee sentinel."""
    return nullif(clean_key("employee_id"), lit(UNKNOWN_EMPLOYEE_ID)).alias(
        "employee_id"
    )


def has_person_id() -> Column:
    """Check whether :func:`person_id` is non-null. Cheaper in a filter than evaluating that expression."""
    return isnotnull("employee_id") & ~strip("employee_id").isin(
        "", UNKNOWN_EMPLOYEE_ID
    )


def pay() -> Column:
    """Return the sum of regular, overtime and other pay, treating nulls as 0."""
    regular, overtime, other = (
        coalesce(col_name, lit(0)) for col_name in PAY_COMPONENT_COLUMNS
    )
    return (regular + overtime + other).cast(TOTAL_TYPE).alias("pay")


def pay_basis_hours() -> Column:
    """Return the hours covered by the base salary, or null if the already cleaned ``pay_basis`` is unknown."""
    return coalesce(
        *(
            when(col("pay_basis") == basis, hours)
            for basis, hours in HOURS_BY_PAY_BASIS.items()
        )
    )


def is_active() -> Column:
    """Check whether employment was active at fiscal year end. An unknown status counts as active."""
    return ~col("leave_status_as_of_june30").eqNullSafe("ENDED")


def has_record_key() -> Column:
    """Check whether a row has the person id, fiscal year and agency needed to match corrections to it."""
    return all_not_null("fiscal_year", "agency_id") & has_person_id()


def correction_priority(id_col: str = "resend_id") -> Column:
    """Return a sort key that is highest for the latest correction, with ties broken by the highest id.

    Original rows rank below all corrections, since their null ``issued_at`` sorts before any timestamp.
    """
    return struct("issued_at", id_col)
