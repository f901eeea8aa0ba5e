"""Test the data quality checks on small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from starmart.operators.compare import ReconciliationError
from starmart.plans.payroll_star import PAYROLL_AGGREGATE
from starmart.quality.records import (
    ACCEPTED,
    QUARANTINED,
    read_checked_records,
    validate_pay_records,
)
from starmart.quality.totals import reconcile
from starmart.schemas import HEADERS
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore
from tests.support import (
    archive_rows,
    parse_utc_timestamp,
    pay_records,
    sorted_rows,
    build_archive_rows,
)


def test_records_are_accepted_unchanged_or_quarantined_once(spark, tmp_path):
    payroll = pay_records(
        "employee_id agency_start_date base_salary ot_hours total_ot_paid",
        (" 1", "06/30/2020", "0.01", -1, -5),
        ("1", None, None, 0, None),
        ("\xa0", "7/1/2020", 0, 0, 5),
        ("1", "2/30/2020", 1, 0, 0),
    )
    data_dir = build_archive_rows(tmp_path / "raw", payroll=payroll)
    store = FolderStore(spark, str(tmp_path / "checked"))
    violations = [
        (3, rule)
        for rule in (
            "missing_key",
            "overtime_mismatch",
            "rate_not_positive",
            "start_after_year",
        )
    ]
    assert sorted_rows(
        validate_pay_records(spark, data_dir, checked_dir=store.root)
    ) == [*violations, (4, "bad_start_date")]
    raw_df = read_raw(spark, data_dir, "payroll")
    assert sorted_rows(
        read_checked_records(store, raw_df.schema, ACCEPTED)
    ) == sorted_rows(raw_df.filter("record_id <= 2"))
    assert sorted_rows(
        read_checked_records(store, raw_df.schema, QUARANTINED).select("record_id")
    ) == [(3,), (4,)]


def test_validated_records_are_written_without_sorting(spark, tmp_path, monkeypatch):
    original_replace, plans = FolderStore.replace, []

    def replace_and_capture_plan(store, name, df, partition_by):
        original_replace(store, name, df, partition_by)
        spark.sql(
            f"CREATE TABLE verdicts ({df.schema.toNullable().toDDL()}) USING parquet PARTITIONED BY (verdict)"
        )
        plans.append(
            spark.sql("EXPLAIN INSERT INTO verdicts SELECT * FROM {rows}", rows=df)
            .first()
            .plan
        )
        spark.sql("DROP TABLE verdicts")

    monkeypatch.setattr(FolderStore, "replace", replace_and_capture_plan)
    data_dir = build_archive_rows(
        tmp_path, payroll=pay_records("base_salary", (1,), (0,), (1,), (0,))
    )
    assert sorted_rows(validate_pay_records(spark, data_dir)) == [
        (2, "rate_not_positive"),
        (4, "rate_not_positive"),
    ]
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_validation_fails_if_row_is_neither_accepted_nor_quarantined(
    run_job, monkeypatch
):
    original_replace = FolderStore.replace
    monkeypatch.setattr(
        FolderStore,
        "replace",
        lambda store, name, df, cols: original_replace(store, name, df.limit(1), cols),
    )
    with pytest.raises(ReconciliationError, match="Of 2 rows, 1 were"):
        run_job("validate_pay_records", payroll=[{}, {}])


def test_reconcile_accepts_exact_totals_and_rejects_smallest_mismatch(spark, tmp_path):
    payroll = pay_records(
        "agency_id title_code ot_hours",
        (1, 1, 1),
        (1, 1, 1),
        (None, None, 4),
        (1, None, 8),
    )
    fact_df = read_raw(spark, build_archive_rows(tmp_path, payroll=payroll), "payroll")
    aggregate_df = PAYROLL_AGGREGATE.of(fact_df)
    assert ("ot_hours", 14, 2, 4, 8) in sorted_rows(reconcile(fact_df, aggregate_df))
    with pytest.raises(ReconciliationError, match=r"ot_hours.*0\.01"):
        reconcile(fact_df, aggregate_df.withColumn("ot_hours", expr("ot_hours - 0.01")))


def test_delivery_audit_uses_most_frequent_year_and_breaks_ties_by_latest(run_job):
    payroll = pay_records(
        "file_name fiscal_year",
        ("a", 2019),
        ("a", 2020),
        ("a", None),
        ("a", None),
        ("b", None),
    )
    arrival_date = date(2020, 8, 1)
    expected = [
        ("a", 4, 2020, 1, 2, arrival_date, 32),
        ("b", 1, None, 0, 1, arrival_date, None),
    ]
    assert run_job("delivery_audit", payroll=payroll) == expected


def test_header_drift(run_job):
    first, second, *rest = HEADERS.values()
    files = {
        "payroll_a.csv": [",".join([second, first, *rest]), "", "1"],
        "raw_Payroll": [",".join([*rest, "b", "A"])],
    }
    expected = [
        ("payroll_a.csv", 1, "", "", True),
        ("raw_Payroll", 0, "FiscalYear,PayrollNumber", "A,b", False),
    ]
    assert (
        run_job(
            "header_drift_report",
            csv_lines=archive_rows(files | {"Payroll_c.csv": ["x"]}),
        )
        == expected
    )


def test_null_rate_drift_is_flagged_only_above_five_standard_errors(run_job):
    # The overall null rate is 50%, so a file of n null names is sqrt(n) standard errors above it.
    payroll = pay_records(
        "file_name last_name",
        *[("a", None)] * 25,
        *[("b", None)] * 36,
        *[("c", "ASH")] * 61,
    )
    actual = [
        (row[0], *row[5:])
        for row in run_job("null_share_drift", payroll=payroll)
        if row[1] == "last_name"
    ]
    assert actual == [
        ("a", 5, False),
        ("b", 6, True),
        ("c", pytest.approx(-(61**0.5)), False),
    ]


def test_duplicates_reference_first_record_and_are_whitespace_sensitive(run_job):
    rows = [("a", "1", 5), ("a", "1 ", 5), ("a", "1", 5), ("b", "1", 5)]
    payroll = pay_records("file_name employee_id total_ot_paid", *rows)
    assert run_job("duplicate_pay_records", payroll=payroll) == [
        (3, 1, True, 5),
        (4, 1, False, 5),
    ]


def test_candidate_key_must_be_unique_and_non_null(run_job):
    payroll = pay_records(
        "payroll_number employee_id title_code",
        (1, "1", 1),
        (2, " 1", 2),
        (None, "01", 1),
    )
    assert run_job("fact_key_candidates", payroll=payroll) == [
        ("employee_year", 0, 2, 1, 2, False),
        ("employee_year_agency", 0, 2, 1, 2, False),
        ("employee_year_agency_title", 0, 3, 0, 1, True),
        ("payroll_number", 1, 2, 0, 1, False),
    ]


def test_reports_duplicate_and_null_master_keys(run_job):
    employees = [{"employee_id": key} for key in ("1", "1 ", "01", " ")]
    agencies = [{"agency_id": 1, "agency_name": name} for name in ("ZOO", "ZOO", None)]
    expected = [
        ("agency", "1", 3, 2),
        ("employee", None, 1, 1),
        ("employee", "1", 2, 1),
    ]
    assert (
        run_job(
            "master_key_conflicts", employee_master=employees, agency_master=agencies
        )
        == expected
    )


def test_name_mismatches_distinguish_formatting_from_value_differences(run_job):
    rows = [
        ("CITY ZOO", 2018),
        (" city\t zoo", 2019),
        ("PARKS", 2020),
        ("PARKS", 2022),
        (None, 2020),
    ]
    payroll = pay_records("agency_name fiscal_year", *rows)
    agencies = [{"agency_id": 1, "agency_name": "CITY ZOO"}] * 2
    assert run_job(
        "master_name_mismatches", payroll=payroll, agency_master=agencies
    ) == [
        ("agency", 1, " city\t zoo", "format", 1, 2019, 2019),
        ("agency", 1, "PARKS", "different", 2, 2020, 2022),
    ]


def test_reports_orphaned_unused_and_missing_keys(run_job):
    payroll = pay_records(
        "agency_id regular_gross_paid", (1, 1), (2, 2), (2, 4), (None, 8)
    )
    master_tables = {
        "employee_master": [{"employee_id": " 1"}],
        "title_master": [{"title_code": 1}, {}],
    }
    master_tables["agency_master"] = [{"agency_id": 1}, {"agency_id": 3}]
    actual = run_job("orphan_foreign_keys", payroll=payroll, **master_tables)
    assert [row[1:] for row in actual] == [
        (None, "no_key", 1, 8),
        ("2", "orphan", 2, 6),
        ("3", "unused", 0, 0),
    ]


def test_column_profiles(run_job):
    payroll = pay_records(
        "last_name ot_hours", ("É", -2), ("É\xa0", 3), ("É", 3), (None, None)
    )
    profiles = {
        name: stats
        for name, *stats in run_job("profile_payroll_columns", payroll=payroll)
    }
    assert len(profiles) == 19 and profiles["first_name"] == [4, 0, 0, None, None, None]
    assert (profiles["last_name"], profiles["ot_hours"]) == (
        [1, 2, 1, 2, None, None],
        [1, 2, None, None, -2, 3],
    )


def test_salary_outlier_must_exceed_five_mads_in_group_of_at_least_five(run_job):
    rates = {
        1: [95, 99, 100, 101, 100],
        2: [94, 99, 100, 101, 100],
        3: [1, 99, 100, 101],
        4: [1, 9, 9, 9, 9],
    }
    payroll = pay_records(
        "title_code base_salary",
        *((title, rate) for title in rates for rate in rates[title]),
    )
    assert run_job("salary_outliers", payroll=payroll) == [(6, 94, 5, 100, 1)]


def test_latest_issued_resend_counts_as_one_correction(run_job):
    payroll = pay_records(
        "employee_id regular_gross_paid", ("1", 10), ("1", 10), ("2", 5), ("3", 5)
    )
    resend_rows = [
        ("1", 23, parse_utc_timestamp("2020-09-02")),
        ("1", 99, parse_utc_timestamp("2020-09-01")),
        ("4", 7, parse_utc_timestamp("2020-09-01")),
    ]
    resends = pay_records("employee_id regular_gross_paid issued_at", *resend_rows)
    assert run_job("correction_rates", payroll=payroll, payroll_resends=resends) == [
        (1, 2020, 3, 1, 1, 0.5, 10)
    ]


def test_leading_zeros_are_restored_only_for_unambiguous_matches(run_job):
    payroll = pay_records("employee_id", ("7",), ("7",), ("8",), ("009",), ("5",))
    employees = [
        {"employee_id": key} for key in ("007", "007", "08", "008", "09", "5", "05")
    ]
    actual = run_job("restore_lost_zeros", payroll=payroll, employee_master=employees)
    assert actual == [("7", 2, 1, "007"), ("8", 1, 2, None)]
