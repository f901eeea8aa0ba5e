"""Column definitions and schemas for the source files and raw tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use decimals for money and hours so that sums are exact and independent of aggregation order.
AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(28, 2)


class SourceColumn(NamedTuple):
    """A source column definition: table column name, CSV header and data type."""

    name: str
    header: str
    type: DataType


# Pay record columns, in the order expected in a payroll file.
SOURCE_COLUMNS = (
    SourceColumn("fiscal_year", "FiscalYear", IntegerType()),
    SourceColumn("payroll_number", "PayrollNumber", IntegerType()),
    SourceColumn("agency_id", "AgencyID", LongType()),
    SourceColumn("agency_name", "AgencyName", StringType()),
    SourceColumn("employee_id", "EmployeeID", StringType()),
    SourceColumn("last_name", "LastName", StringType()),
    SourceColumn("first_name", "FirstName", StringType()),
    SourceColumn("agency_start_date", "AgencyStartDate", StringType()),
    SourceColumn("work_location_borough", "WorkLocationBorough", StringType()),
    SourceColumn("title_code", "TitleCode", LongType()),
    SourceColumn("title_description", "TitleDescription", StringType()),
    SourceColumn("leave_status_as_of_june30", "LeaveStatusasofJune30", StringType()),
    SourceColumn("base_salary", "BaseSalary", AMOUNT_TYPE),
    SourceColumn("pay_basis", "PayBasis", StringType()),
    SourceColumn("regular_hours", "RegularHours", AMOUNT_TYPE),
    SourceColumn("regular_gross_paid", "RegularGrossPaid", AMOUNT_TYPE),
    SourceColumn("ot_hours", "OTHours", AMOUNT_TYPE),
    SourceColumn("total_ot_paid", "TotalOTPaid", AMOUNT_TYPE),
    SourceColumn("total_other_pay", "TotalOtherPay", AMOUNT_TYPE),
)

HEADERS = {column.name: column.header for column in SOURCE_COLUMNS}
MEASURES = tuple(column.name for column in SOURCE_COLUMNS if column.type == AMOUNT_TYPE)

# Measures summed in the aggregate table, in that table's column order (which differs from the fact table's).
SUMMED_MEASURES = (
    "base_salary",
    "regular_gross_paid",
    "total_ot_paid",
    "ot_hours",
    "total_other_pay",
)

FACT_COLUMNS = (
    "employee_id",
    "agency_id",
    "title_code",
    "fiscal_year",
    "payroll_number",
    *MEASURES,
)


def schema_of(*source_names: str, **extra_columns: DataType) -> StructType:
    """Build a schema from the named source columns, followed by any extra columns and their types."""
    source_types = {column.name: column.type for column in SOURCE_COLUMNS}
    types = {name: source_types[name] for name in source_names} | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


PAY_RECORD_COLUMNS = tuple(column.name for column in SOURCE_COLUMNS)
NAME_COLUMNS = ("last_name", "first_name")
EMPLOYEE_COLUMNS = ("employee_id", *NAME_COLUMNS)
AGENCY_COLUMNS = ("agency_id", "agency_name")
TITLE_COLUMNS = ("title_code", "title_description")

# A line archive stores a directory of text files as a table with one row per line.
LINE_ARCHIVE_SCHEMA = schema_of(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

RAW_TABLE_SCHEMAS = {
    "payroll": schema_of(
        *PAY_RECORD_COLUMNS,
        record_id=LongType(),
        file_name=StringType(),
        received_at=TimestampType()
    ),
    "payroll_resends": schema_of(
        *PAY_RECORD_COLUMNS,
        resend_id=LongType(),
        issued_at=TimestampType(),
        received_at=TimestampType()
    ),
    "employee_master": schema_of(
        *EMPLOYEE_COLUMNS, row_id=LongType(), received_at=TimestampType()
    ),
    "agency_master": schema_of(*AGENCY_COLUMNS),
    "title_master": schema_of(*TITLE_COLUMNS),
    "csv_lines": LINE_ARCHIVE_SCHEMA,
    "csv_lookup_lines": LINE_ARCHIVE_SCHEMA,
}
