"""Check that every job with a validation query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import starmart
from starmart.jobs import JOB_PACKAGES, discover_jobs
from starmart.sql_checks import get_validation_sql
from tests.support import assert_same_table, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_validation_sql(job)}
JOBS_REQUIRING_FILES = ("land_raw_files", "read_payroll_files")

# These jobs use a different query plan when there are hot keys or a table is too large to broadcast.
JOBS_WITH_HOT_KEY_SPLITTING = (
    "dim_employee",
    "duplicate_pay_records",
    "employee_name_history",
    "enrich_pay_records",
    "match_unlisted_employees",
    "merge_resends_into_fact",
    "monetary_unit_sample",
    "name_at_delivery",
    "pay_concentration",
    "pay_percentile_rank",
    "refresh_aggregate_from_changes",
    "resend_audit_trail",
    "salary_outliers",
    "spend_as_reported",
    "stream_overtime_alerts",
    "top_earners",
)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_validation_sql(
    spark, sample_tables, odd_tables, empty_tables, name
):
    job = JOBS[name]

    def validate_job(data_dir: str) -> None:
        if data_dir == empty_tables and name in JOBS_REQUIRING_FILES:
            with pytest.raises(FileNotFoundError):
                job(spark, data_dir)
            return
        expected = run_sql(data_dir, get_validation_sql(job))
        assert expected.num_rows > 0 or data_dir == empty_tables
        assert_same_table(job(spark, data_dir), expected)

    # Small jobs leave most cores idle, so run the three datasets concurrently unless they share session temp views.
    with ThreadPoolExecutor(1 if name == "query_star_with_sql" else 3) as pool:
        list(pool.map(validate_job, [sample_tables, odd_tables, empty_tables]))


@pytest.mark.parametrize("name", JOBS_WITH_HOT_KEY_SPLITTING)
def test_job_matches_validation_sql_with_skew_and_auto_broadcast_disabled(
    spark, configure, skewed_tables, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_table(
        JOBS[name](spark, skewed_tables),
        run_sql(skewed_tables, get_validation_sql(JOBS[name])),
    )


def test_every_sql_file_has_a_matching_job():
    root = Path(starmart.__file__).parent
    assert {
        path.stem
        for package in JOB_PACKAGES
        for path in root.glob(f"{package}/sql/*.sql")
    } == JOBS.keys()
