"""Tests for the CLI and its deployment config. All names, hosts and passwords are fake."""

import json
from itertools import product
from pathlib import Path

import pytest

from starmart.cli import main
from starmart.config import ConfigError, read_deployment
from starmart.jobs import discover_jobs
from starmart.sources.stores import CatalogStore, FolderStore
from starmart.warehouse.loading import LoadMode
from tests.support import sorted_rows, write_files

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "deployment.toml"

FILES = {
    "city_2020.csv": [
        "EmployeeID,AgencyID,TitleCode,TitleDescription,OTHours",
        "1,10,5,CLERK,2",
        "1,10,5,CLERK,3",
    ],
    "EmpMaster.csv": ["EmployeeID,LastName", "1,ASH"],
    "AgencyMaster.csv": ["AgencyID,AgencyName", "10,PARKS"],
}
DEPLOYMENT_TOML = """
deliveries = { folder = "${ROOT}/in", naming = "manual", patterns = { payroll = "city_*.csv" } }
raw = { root = "${ROOT}/raw" }
transformed = { root = "${ROOT}/star", format = "csv" }

[targets.finance]
mode = "by_position"
store = { root = "${ROOT}/stg" }
edw = { root = "${ROOT}/edw" }
"""


@pytest.fixture
def deployment(tmp_path, monkeypatch) -> Path:
    monkeypatch.setenv("ROOT", str(tmp_path))
    write_files(tmp_path / "in", FILES)
    (tmp_path / "deployment.toml").write_text(DEPLOYMENT_TOML)
    return tmp_path / "deployment.toml"


@pytest.fixture
def starmart(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test Spark session and returns the exit code and stdout."""
    monkeypatch.setattr("starmart.cli.build_session", lambda: spark)

    def run(*args) -> tuple[int, str]:
        return main([str(arg) for arg in args]), capsys.readouterr().out

    return run


def test_stages_can_run_individually(spark, tmp_path, deployment, starmart):
    assert [
        starmart(stage, deployment)[0]
        for stage in ("ingest", "transform", "prepare", "load")
    ] == [0] * 4
    edw = FolderStore(spark, str(tmp_path / "edw"))
    assert sorted_rows(
        edw.read("payroll_aggregate").select("agency_id", "title_code", "ot_hours")
    ) == [(10, 5, 5)]
    assert sorted_rows(edw.read("dim_title")) == [(5, "CLERK", 1)]

    assert starmart("compare", deployment)[0] == 0
    edw.replace(
        "fact_payroll",
        FolderStore(spark, str(tmp_path / "stg")).read("fact_payroll").limit(1),
    )
    assert starmart("compare", deployment)[0] == 1
    starmart("promote", deployment, "--target", "finance", "--batch", 1)
    assert starmart("compare", deployment)[0] == 0


def test_sync_reports_changes(tmp_path, deployment, starmart):
    reports = [
        json.loads(starmart("sync", deployment, "--zone", tmp_path / "synced")[1])
        for _ in range(2)
    ]
    assert reports == [{"added": 3}, {"unchanged": 3}]


def test_prune_retains_latest_batches_and_all_dimension_members(
    spark, tmp_path, deployment, starmart
):
    staging = CatalogStore(spark, "pruned_by_command").create_database(
        str(tmp_path / "catalog")
    )
    catalog_config = f'kind = "catalog", database = "{staging.database}"'
    deployment.write_text(
        DEPLOYMENT_TOML.replace('root = "${ROOT}/stg"', catalog_config)
    )
    for table, batch_id in product(("fact_payroll", "dim_agency"), (1, 2)):
        staging.write_batch(
            table,
            spark.sql(f"SELECT {batch_id} AS agency_id, 'PARKS' AS agency_name"),
            batch_id,
        )
    starmart("prune", deployment, "--keep", 1, "--target", "finance")
    assert (staging.batches("fact_payroll"), staging.batches("dim_agency")) == (
        [2],
        [2],
    )
    assert sorted_rows(staging.read("dim_agency")) == [(1, "PARKS", 2), (2, "PARKS", 2)]


def test_prune_rejects_non_catalog_staging(deployment, starmart, capsys):
    with pytest.raises(SystemExit, match="2"):
        starmart("prune", deployment, "--keep", 1)
    assert "the staging of finance is no catalog database" in capsys.readouterr().err


def test_etl_reports_failed_loads_and_can_resume(tmp_path, deployment, starmart):
    etl_args = (
        "etl",
        deployment,
        "--keep-going",
        "--progress-dir",
        tmp_path / "progress",
    )
    exit_code, report = starmart(*etl_args)
    assert exit_code == 1 and all(load["error"] for load in json.loads(report)["loads"])

    starmart("prepare", deployment)
    write_files(tmp_path / "in", {"city_2021.csv": ["AgencyID", "10"]})
    exit_code, report = starmart(*etl_args)
    assert exit_code == 0 and json.loads(report)["raw"]["payroll"] == 2
    assert [load["rows_promoted"] for load in json.loads(report)["loads"]] == [
        1,
        1,
        1,
        2,
        1,
    ]


def test_runs_job_by_name_with_options(spark, tmp_path, odd_tables, starmart):
    starmart(
        "run",
        "preview_stages",
        odd_tables,
        "rows=2",
        "--output",
        tmp_path,
        "--format",
        "csv",
    )
    assert FolderStore(spark, str(tmp_path), "csv").read("preview_stages").count() == 6
    _, stdout = starmart(
        "run", "dim_employee_changes", odd_tables, "since=1990-01-01T00:00:00Z"
    )
    assert "added" in stdout and "changed|" not in stdout


def test_error_identifies_unknown_option(odd_tables, starmart, capsys):
    with pytest.raises(SystemExit):
        starmart("run", "top_earners", odd_tables, "number=3")
    assert "top_earners has no option number" in capsys.readouterr().err


def test_lists_all_jobs(starmart):
    _, stdout = starmart("jobs")
    assert [line.split()[0] for line in stdout.splitlines()[::2]] == list(
        discover_jobs()
    )


def test_example_deployment_is_valid_and_repr_omits_secrets(spark, monkeypatch):
    monkeypatch.setenv("REPORTING_PASSWORD", "made-up-password")
    monkeypatch.setenv("FINANCE_PASSWORD", "made-up-password")
    config = read_deployment(spark, EXAMPLE_CONFIG_PATH)
    assert {target.mode for target in config.targets} == set(LoadMode)
    assert config.targets[-1].table_name("fact_payroll") == "FactPayroll_Table"
    assert any(
        "made-up-password" in getattr(target.store, "options", {}).values()
        for target in config.targets
    )
    assert "made-up-password" not in repr(config)


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("${ROOT}", "${NOT_SET}"),
        ("by_position", "sideways"),
        ("payroll =", "wages ="),
        ("format", "shape"),
    ],
)
def test_config_error_identifies_invalid_setting(spark, deployment, right, wrong):
    deployment.write_text(DEPLOYMENT_TOML.replace(right, wrong))
    with pytest.raises(ConfigError, match=wrong.strip("${} =")):
        read_deployment(spark, deployment)
