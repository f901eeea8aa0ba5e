"""Test the star schema build on small synthetic datasets with hand-calculated expected results."""

import csv
from datetime import date
from decimal import Decimal

import pytest

from starmart.plans.employee_rollup import start_date_text_order
from starmart.plans.legacy import export_legacy_star
from starmart.plans.payroll_star import (
    PAYROLL_STAR,
    build_star_schema,
    csv_round_trip,
    fact_payroll,
    payroll_aggregate,
)
from starmart.plans.star import build_star, publish_star, read_star
from starmart.sources import csv_tables
from starmart.sources.stores import FolderStore, MissingColumnError, MissingTableError
from tests.support import sorted_rows, build_archive_rows

KEYS = ("employee_id", "agency_id", "title_code")
COLUMNS = (
    *KEYS,
    "agency_start_date",
    "work_location_borough",
    "base_salary",
    "total_other_pay",
)
RECORDS = [
    ("1", 10, 100, "9/12/2016", None, 100, 5),
    ("1", 10, 100, "10/1/2019", "EAST", 200, "-7.5"),
    ("2", 10, 200, "08/02/2010", "WEST", "50.25", None),
    ("1", 20, 100, "3/4/2018", "WEST", 300, 0),
    ("2", 10, 200, "08/02/2010", "WEST", "50.25", None),
    (" 3 ", None, 100, "1/5/2020", "NORTH", 999, 1),
    ("9", 20, 100, "2/2/2002", "SOUTH", 10, 2),
]


@pytest.fixture
def raw(spark, tmp_path):
    data_dir = build_archive_rows(
        tmp_path / "raw",
        payroll=[dict(zip(COLUMNS, record)) for record in RECORDS],
        employee_master=[
            {"employee_id": employee_id}
            for employee_id in ("1", "2", "2", "3\t", "4", "")
        ],
        agency_master=[{"agency_id": 10, "agency_name": ' "PARKS", ETC '}] * 2,
    )
    return FolderStore(spark, data_dir)


@pytest.mark.parametrize("format", ["parquet", "csv", "orc"])
def test_publish_star_round_trips_and_is_idempotent(spark, tmp_path, raw, format):
    store = FolderStore(spark, str(tmp_path / "star"), format)
    for _ in range(2):
        row_counts = publish_star(PAYROLL_STAR, build_star(PAYROLL_STAR, raw), store)
    assert row_counts == {
        "dim_employee": 6,
        "dim_agency": 2,
        "dim_title": 0,
        "fact_payroll": 7,
        "payroll_aggregate": 3,
    }

    tables = read_star(PAYROLL_STAR, store)
    assert {name: df.count() for name, df in tables.items()} == row_counts
    assert {
        name: df.schema.toNullable() for name, df in tables.items()
    } == PAYROLL_STAR.schemas
    assert sorted_rows(tables["dim_agency"]) == [(10, ' "PARKS", ETC ')] * 2
    assert sorted_rows(
        tables["dim_employee"].select(
            "employee_id", "agency_start_date", "work_location_borough"
        )
    ) == [
        (None, None, None),
        ("1", date(2016, 9, 12), "EAST"),
        ("2", date(2010, 8, 2), "WEST"),
        ("2", date(2010, 8, 2), "WEST"),
        ("3", date(2020, 1, 5), "NORTH"),
        ("4", None, None),
    ]
    assert sorted_rows(
        tables["payroll_aggregate"].select(
            "agency_id", "title_code", "base_salary", "total_other_pay"
        )
    ) == [
        (10, 100, 300, Decimal("-2.5")),
        (10, 200, Decimal("100.5"), 0),
        (20, 100, 310, 2),
    ]


def test_build_star_supports_csv_raw_tables(spark, tmp_path, sample_tables):
    parquet_store = FolderStore(spark, sample_tables)
    csv_store = FolderStore(spark, str(tmp_path), "csv")
    for table in ("payroll", "employee_master", "agency_master", "title_master"):
        csv_store.replace(table, parquet_store.read(table))
    from_csv = build_star(PAYROLL_STAR, csv_store)
    from_parquet = build_star(PAYROLL_STAR, parquet_store)
    for table in ("fact_payroll", "payroll_aggregate", "dim_employee"):
        name_cols = ("last_name", "first_name")
        assert sorted_rows(from_csv[table].drop(*name_cols)) == sorted_rows(
            from_parquet[table].drop(*name_cols)
        )


def test_lexicographic_and_chronological_start_date_order_differ(spark, raw):
    assert sorted_rows(start_date_text_order(spark, raw.root))[:2] == [
        ("1", 3, "10/1/2019", date(2016, 9, 12), True),
        ("2", 1, "08/02/2010", date(2010, 8, 2), False),
    ]


def test_missing_table_or_column_raises_and_publishes_nothing(spark, tmp_path, raw):
    incomplete_store = FolderStore(spark, str(tmp_path / "partial"))
    output_dir = tmp_path / "star"
    for table in ("payroll", "employee_master", "agency_master"):
        incomplete_store.replace(table, raw.read(table))
    with pytest.raises(MissingTableError, match="title_master"):
        build_star_schema(spark, incomplete_store.root, transformed_dir=str(output_dir))
    incomplete_store.replace(
        "title_master", raw.read("title_master").drop("title_description")
    )
    with pytest.raises(MissingColumnError, match="title_description"):
        build_star_schema(spark, incomplete_store.root, transformed_dir=str(output_dir))
    assert not output_dir.exists()


def test_fact_table_is_partitioned_by_fiscal_year(spark, tmp_path):
    data_dir = build_archive_rows(
        tmp_path / "raw",
        payroll=[{"fiscal_year": year} for year in (2020, 2020, 2021, None)],
    )
    assert fact_payroll(spark, data_dir, transformed_dir=str(tmp_path)).count() == 4
    assert (
        spark.read.parquet(
            str(tmp_path / "fact_payroll.parquet" / "fiscal_year=2020")
        ).count()
        == 2
    )


def test_aggregate_is_exported_in_key_order(spark, tmp_path, sample_tables, configure):
    configure("spark.sql.adaptive.enabled", False)
    aggregate_df = payroll_aggregate(spark, sample_tables, export_dir=str(tmp_path))
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(tmp_path.rglob("part-*"))
    ]
    assert len(files) > 1 and all(
        header == aggregate_df.columns for header, *_ in files
    )
    keys = [(int(row[0]), int(row[1])) for _, *rows in files for row in rows]
    assert keys == sorted_rows(aggregate_df.select("agency_id", "title_code"))


def test_legacy_export_preserves_legacy_names_and_start_dates(spark, tmp_path, raw):
    employees_df = export_legacy_star(spark, raw.root, export_dir=str(tmp_path / "out"))
    assert sorted_rows(employees_df.filter("EmployeeID = '1'")) == [
        ("1", None, None, "10/1/2019", "EAST")
    ]
    assert {
        path.parent.name: path.read_text().splitlines()[0]
        for path in (tmp_path / "out").rglob("part-*")
    } == {
        "DimEmployee.csv": "EmployeeID,LastName,FirstName,AgencyStartDate,WorkLocationBorough",
        "DimAgency.csv": "AgencyID,AgencyName",
        "DimTitle.csv": "TitleCode,TitleDescription",
        "FactPayroll_Table.csv": "EmployeeID,AgencyID,TitleCode,FiscalYear,PayrollNumber,"
        "BaseSalary,RegularHours,RegularGrossPaid,OTHours,TotalOTPaid,TotalOtherPay",
        "PayrollAggregate.csv": "AgencyID,TitleCode,BaseSalary,RegularGrossPaid,TotalOTPaid,OTHours,TotalOtherPay",
    }


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    FolderStore(spark, str(tmp_path), "csv").replace(
        "numbers", spark.range(250_000, numPartitions=1)
    )
    files = [path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))]
    assert [(header, len(lines)) for header, *lines in files] == [
        ("id", 100_000),
        ("id", 100_000),
        ("id", 50_000),
    ]
    assert [int(line) for _, *lines in files for line in lines] == list(range(250_000))


@pytest.mark.parametrize(("session_limit", "files"), [(0, 3), (1, 5)])
def test_multiline_fields_round_trip_across_multiple_csv_files(
    spark, tmp_path, configure, monkeypatch, session_limit, files
):
    monkeypatch.setattr(csv_tables, "ROWS_PER_FILE", 2)
    configure("spark.sql.files.maxRecordsPerFile", session_limit)
    name = 'MADE UP,\n"NAME"'
    data_dir = build_archive_rows(tmp_path / "raw", payroll=[{"last_name": name}] * 5)
    export_dir = tmp_path / "export"
    actual_df = csv_round_trip(spark, data_dir, export_dir=str(export_dir))
    assert sorted_rows(actual_df.select("record_id", "last_name")) == [
        (n, name) for n in range(1, 6)
    ]
    assert len(list(export_dir.rglob("part-*"))) == files
