"""Test query plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql.functions import col

from starmart.jobs import discover_jobs
from starmart.operators.selection import top_n_per_group
from starmart.plans.ingest import AGENCY, PAYROLL
from starmart.plans.payroll_star import PAYROLL_STAR
from starmart.plans.star import build_table
from starmart.sources.csv_lines import CsvFiles
from starmart.sources.stores import FolderStore
from tests.support import pay_records, write_files, build_archive_rows

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_aggregate_prunes_columns_and_shuffles_partial_sums_once(
    spark, odd_tables, explain
):
    plan = explain(
        build_table(PAYROLL_STAR, FolderStore(spark, odd_tables), "payroll_aggregate")
    )
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(agency_id), IsNotNull(title_code)]" in plan
    assert "employee_id" not in plan and "last_name" not in plan


def test_fiscal_year_filter_prunes_fact_table_partitions(spark, odd_tables, explain):
    plan = explain(
        discover_jobs()["fact_payroll"](spark, odd_tables).filter("fiscal_year = 2021")
    )
    assert re.search(r"PartitionFilters: \[[^]]*fiscal_year#\d+ = 2021", plan)


def test_ingestion_scans_only_dataset_files_without_shuffle(spark, tmp_path, explain):
    folder = write_files(
        tmp_path, {"payroll.csv": ["AgencyID", "1"], "agency.csv": ["AgencyID", "1"]}
    )
    scans = [
        folder.scan(spark, f"{dataset.name}.csv", dataset.name)
        for dataset in (PAYROLL, AGENCY)
    ]
    plan = explain(PAYROLL.parse(CsvFiles.from_scans(scans)))
    assert plan.count("FileScan text") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, explain):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        explain(top_n_per_group(df, ["key"], [df.id], 3)),
    )


@pytest.mark.parametrize(
    "name", ["dim_employee", "enrich_pay_records", "spend_as_reported"]
)
def test_joins_respect_broadcast_threshold(spark, odd_tables, configure, explain, name):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    assert "Broadcast" not in explain(discover_jobs()[name](spark, odd_tables))


@pytest.mark.parametrize(
    "name", ["read_payroll_files", "read_files_without_schema", "infer_file_schemas"]
)
def test_line_parsing_codegen_stays_below_jit_method_size_limit(
    spark, odd_tables, explain, name
):
    generated_code = explain(discover_jobs()[name](spark, odd_tables), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_natural_keys_are_counted_only_after_one_shuffle_by_employee_and_year(
    spark, tmp_path, explain
):
    payroll = pay_records(
        "employee_id payroll_number", *((str(n), n) for n in range(100))
    )
    plan = explain(
        discover_jobs()["fact_key_candidates"](
            spark, build_archive_rows(tmp_path, payroll=payroll)
        )
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*employee_id.*), \d+\)",
        re.sub(r"#\d+L?", "", plan),
    )
    assert shuffle_keys == ["employee_id, fiscal_year"]
    scan_stage = plan.partition("Exchange hashpartitioning(employee_id")[2].partition(
        "FileScan"
    )[0]
    assert "Aggregate" not in scan_stage and "Generate" not in scan_stage
