"""Validate models against closed-form solutions and held-out records."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from starmart.models import profiles
from starmart.models.exits import exit_risk_model
from starmart.models.profiles import PROFILES_TABLE, SHARE_COLUMNS, pay_profile_clusters
from starmart.models.salary import agency_title_pay_effects, expected_salary_model
from starmart.models.unusual_pay import unusual_pay_scores
from starmart.reports.careers import agency_attraction_rank
from starmart.sources.stores import FolderStore
from starmart.sql_checks import with_shared_ctes
from tests.support import assert_same_table, sorted_rows, run_sql, build_archive_rows

YEARLY_RATES = "pay_records WHERE basis = 'YEARLY' AND base_salary > 0"

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_tables", "odd_tables", "empty_tables"]
)


def select(data_dir: str, sql: str):
    return run_sql(data_dir, with_shared_ctes(sql))


def write_payroll_variant(data_dir: str, output_dir: Path, sql: str) -> str:
    """Write a dataset whose payroll table is the result of running ``sql`` on ``data_dir``, and return its path."""
    build_archive_rows(output_dir)
    pq.write_table(run_sql(data_dir, sql), output_dir / "payroll.parquet")
    return str(output_dir)


@parametrize_datasets
def test_pay_effects_match_closed_form_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT agency_id, title_code, ln(base_salary) - avg(ln(base_salary)) OVER (PARTITION BY fiscal_year) AS value
        FROM rated_records WHERE basis = 'YEARLY' AND agency_id IS NOT NULL
    """
    training_pdf = select(data_dir, sql).to_pandas()
    agency_dummies, title_dummies = (
        pd.get_dummies(training_pdf[column], dtype=float)
        for column in ("agency_id", "title_code")
    )
    design = np.c_[agency_dummies, title_dummies]
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ training_pdf.value.to_numpy(),
    )

    actual_rows = sorted_rows(agency_title_pay_effects(spark, data_dir))
    assert [row[:2] for row in actual_rows] == [
        ("agency", code) for code in agency_dummies
    ] + [("title", code) for code in title_dummies]
    assert [row[2] for row in actual_rows] == list(design.sum(0))
    assert [row[3] for row in actual_rows] == pytest.approx(np.exp(effects), rel=1e-9)


@parametrize_datasets
def test_attraction_scores_satisfy_pagerank_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_pdf = (
        agency_attraction_rank(spark, data_dir)
        .toPandas()
        .set_index("agency_id")
        .sort_index()
    )
    agencies = select(
        data_dir, "SELECT DISTINCT agency_id FROM payroll WHERE agency_id IS NOT NULL"
    )
    assert [(agency,) for agency in scores_pdf.index] == sorted_rows(agencies)

    sql = """
        SELECT a.agency_id AS source, b.agency_id AS target FROM main_records a JOIN main_records b USING (person)
        WHERE a.fiscal_year::BIGINT + 1 = b.fiscal_year AND a.agency_id <> b.agency_id
    """
    transfers = pd.DataFrame(0, scores_pdf.index, scores_pdf.index)
    for source, target in sorted_rows(select(data_dir, sql)):
        transfers.loc[source, target] += 1
    assert list(scores_pdf.transfers_in) == list(transfers.sum(axis=0)) and list(
        scores_pdf.transfers_out
    ) == list(transfers.sum(axis=1))
    if n := len(scores_pdf):
        transition_matrix = transfers.div(transfers.sum(axis=1), axis=0).fillna(1 / n)
        assert list(scores_pdf.score) == pytest.approx(
            list(0.15 / n + 0.85 * scores_pdf.score @ transition_matrix), rel=1e-10
        )


def test_salary_model_outperforms_median_baseline(spark, sample_tables):
    predictions_pdf = (
        expected_salary_model(spark, sample_tables).toPandas().astype(float)
    )
    sql = (
        f"SELECT median(base_salary::DOUBLE) FROM {YEARLY_RATES} AND fiscal_year < 2024"
    )
    ((median,),) = sorted_rows(select(sample_tables, sql))
    assert len(predictions_pdf) >= 1000
    model_error, baseline_error = (
        (prediction - predictions_pdf.base_salary).abs().median()
        for prediction in (predictions_pdf.expected_salary, median)
    )
    assert model_error <= 0.2 * baseline_error


@parametrize_datasets
def test_every_yearly_record_gets_a_positive_estimate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_df = expected_salary_model(spark, data_dir)
    sql = f"SELECT record_id, base_salary FROM {YEARLY_RATES} AND fiscal_year = 2024"
    assert_same_table(predictions_df.drop("expected_salary"), select(data_dir, sql))
    assert all(0 < row.expected_salary < np.inf for row in predictions_df.collect())


def test_salary_model_excludes_prediction_year_from_training(
    spark, odd_tables, tmp_path
):
    sql = "SELECT * REPLACE (if(fiscal_year >= 2024 AND base_salary > 0, 1, base_salary) AS base_salary) FROM payroll"
    predictions_df = expected_salary_model(
        spark, write_payroll_variant(odd_tables, tmp_path / "changed", sql)
    ).drop("base_salary")
    assert_same_table(
        predictions_df,
        expected_salary_model(spark, odd_tables).drop("base_salary").toArrow(),
    )
    holdout_only_dir = write_payroll_variant(
        odd_tables, tmp_path / "untrained", "FROM payroll WHERE fiscal_year >= 2024"
    )
    assert expected_salary_model(spark, holdout_only_dir).isEmpty()


@parametrize_datasets
def test_every_active_employee_gets_an_exit_risk_and_label(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_df = exit_risk_model(spark, data_dir)
    sql = """
        SELECT person AS employee_id, NOT bool_or(fiscal_year = 2024) AS exited
        FROM person_records WHERE active GROUP BY person HAVING bool_or(fiscal_year = 2023)
    """
    assert_same_table(predictions_df.drop("risk"), select(data_dir, sql))
    assert all(0 <= row.risk <= 1 for row in predictions_df.collect())


def test_exit_risk_meets_auc_and_calibration_thresholds_without_leakage(
    spark, sample_tables, tmp_path
):
    predictions_pdf = (
        exit_risk_model(spark, sample_tables).toPandas().sort_values("employee_id")
    )
    num_exited = predictions_pdf.exited.sum()
    num_retained = (~predictions_pdf.exited).sum()
    auc = (
        predictions_pdf.risk.rank()[predictions_pdf.exited].sum()
        - num_exited * (num_exited + 1) / 2
    ) / (num_exited * num_retained)
    assert auc >= 0.62
    assert predictions_pdf.risk.mean() == pytest.approx(
        predictions_pdf.exited.mean(), abs=0.02
    )

    history_only_df = exit_risk_model(
        spark,
        write_payroll_variant(
            sample_tables, tmp_path, "FROM payroll WHERE fiscal_year <= 2023"
        ),
    )
    assert [risk for _, _, risk in sorted_rows(history_only_df)] == pytest.approx(
        list(predictions_pdf.risk), abs=1e-12
    )


@pytest.mark.parametrize(
    ("years", "risks"), [((2023,), []), ((2022, 2023), [0]), ((2020, 2023), [1])]
)
def test_exit_risk_with_empty_or_single_class_training_set(
    spark, tmp_path, years, risks
):
    data_dir = build_archive_rows(
        tmp_path, payroll=[{"employee_id": "1", "fiscal_year": year} for year in years]
    )
    assert [row.risk for row in exit_risk_model(spark, data_dir).collect()] == risks


@parametrize_datasets
def test_clusters_cover_all_person_years_with_expected_shares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT person AS employee_id, fiscal_year, overtime / whole AS ot_share, other / whole AS other_share,
               least(greatest(worked / 2088, 0), 1) AS time_share
        FROM (SELECT person, fiscal_year, sum(paid) AS whole, coalesce(sum(total_ot_paid), 0) AS overtime,
                     coalesce(sum(total_other_pay), 0) AS other, coalesce(sum(regular_hours), 0) AS worked
              FROM person_records GROUP BY ALL)
        WHERE whole > 0 AND overtime >= 0 AND other >= 0 AND whole >= overtime + other
    """
    assert_same_table(
        pay_profile_clusters(spark, data_dir).drop("cluster_id"), select(data_dir, sql)
    )


def test_clusters_are_compact_converged_and_persisted(spark, sample_tables, tmp_path):
    clustered_pdf = pay_profile_clusters(
        spark, sample_tables, model_dir=str(tmp_path)
    ).toPandas()
    points = clustered_pdf[list(SHARE_COLUMNS)].to_numpy()
    centroids = clustered_pdf.groupby("cluster_id")[list(SHARE_COLUMNS)].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        squared_distances[range(len(clustered_pdf)), clustered_pdf.cluster_id].sum()
        <= 0.2 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == clustered_pdf.cluster_id).mean() >= 0.99

    stored_pdf = (
        FolderStore(spark, str(tmp_path))
        .read(PROFILES_TABLE)
        .toPandas()
        .sort_values("cluster_id")
    )
    assert stored_pdf[list(SHARE_COLUMNS)].to_numpy() == pytest.approx(
        centroids.to_numpy()
    )
    assert list(stored_pdf.person_years) == list(
        clustered_pdf.groupby("cluster_id").size()
    )


def test_separates_five_closely_spaced_clusters(spark, tmp_path):
    overtime_by_employee = {str(n): 100 * (n % 5) + n % 7 for n in range(1000)}
    record = {"fiscal_year": 2020, "regular_gross_paid": 100_000}
    payroll = [
        record | {"employee_id": employee_id, "total_ot_paid": ot_paid}
        for employee_id, ot_paid in overtime_by_employee.items()
    ]
    actual_rows = pay_profile_clusters(
        spark, build_archive_rows(tmp_path, payroll=payroll)
    ).collect()
    assert {(int(row.employee_id) % 5, row.cluster_id) for row in actual_rows} == {
        (n, n) for n in range(5)
    }


def test_kmeans_fits_all_points_with_bounded_partition_sizes(
    spark, tmp_path, monkeypatch
):
    original_fit = KMeans.fit
    partition_sizes = []
    num_employees = 100 * (spark.sparkContext.defaultParallelism + 2)

    def fit_and_record_partition_sizes(estimator, points_df):
        partition_sizes.append(
            [
                row["count"]
                for row in points_df.groupBy(spark_partition_id()).count().collect()
            ]
        )
        return original_fit(estimator, points_df)

    monkeypatch.setattr(KMeans, "fit", fit_and_record_partition_sizes)
    monkeypatch.setattr(profiles, "POINTS_PER_TASK", 100)
    record = {"fiscal_year": 2020, "regular_gross_paid": 10**8}
    payroll = [
        record | {"employee_id": str(n), "total_ot_paid": 10**6 * (n % 5) + n}
        for n in range(num_employees)
    ]
    actual_rows = pay_profile_clusters(
        spark, build_archive_rows(tmp_path, payroll=payroll)
    ).collect()
    assert {(int(row.employee_id) % 5, row.cluster_id) for row in actual_rows} == {
        (n, n) for n in range(5)
    }
    assert [sum(sizes) for sizes in partition_sizes] == [num_employees] * len(
        profiles.SEEDS
    )
    assert max(map(max, partition_sizes)) <= 150


def test_salary_model_extrapolates_trend_beyond_training_range(spark, tmp_path):
    record = {"agency_id": 1, "title_code": 1, "pay_basis": "YEARLY"}
    payroll = [
        record | {"fiscal_year": 2020 + n, "base_salary": 10_000 * 2**n}
        for n in range(5)
    ] * 100
    predictions_df = expected_salary_model(
        spark, build_archive_rows(tmp_path, payroll=payroll)
    )
    assert predictions_df.first().expected_salary == pytest.approx(160_000, rel=0.01)


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_identical_person_years_share_a_cluster(spark, tmp_path, kinds):
    record = {"fiscal_year": 2020, "regular_gross_paid": 1}
    payroll = [
        record | {"employee_id": str(n), "total_ot_paid": n % kinds} for n in range(12)
    ]
    clustered_df = pay_profile_clusters(
        spark, build_archive_rows(tmp_path, payroll=payroll)
    )
    assert {row.cluster_id for row in clustered_df.collect()} == set(range(kinds))


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    rng = random.Random(1)

    def create_record(title_code: int) -> dict:
        base_salary = round(title_code * rng.uniform(40_000, 50_000))
        ot_hours = rng.randint(0, 100) if title_code == 1 else rng.randint(900, 1300)
        return {
            "title_code": title_code,
            "pay_basis": "YEARLY",
            "base_salary": base_salary,
            "regular_hours": 2088,
            "regular_gross_paid": base_salary,
            "ot_hours": ot_hours,
            "total_ot_paid": round(1.5 * ot_hours * base_salary / 2088),
            "total_other_pay": rng.randint(0, 900),
        }

    anomalies = {
        "rate": create_record(1)
        | {
            "base_salary": 900_000,
            "regular_gross_paid": 900_000,
            "ot_hours": 0,
            "total_ot_paid": 0,
        },
        "hours": create_record(1) | {"regular_hours": 20_880},
        "pay_for_hours": create_record(2) | {"regular_gross_paid": 400_000},
        "overtime_hours": create_record(1)
        | {"ot_hours": 1200, "total_ot_paid": 39_000},
        "pay_for_overtime": create_record(2) | {"total_ot_paid": 0},
        "other_pay": create_record(1) | {"total_other_pay": 60_000},
    }
    payroll = [
        *anomalies.values(),
        *(create_record(title_code) for title_code in (1, 2) for _ in range(400)),
    ]
    top_ranked_df = unusual_pay_scores(
        spark, build_archive_rows(tmp_path, payroll=payroll)
    ).where(f"audit_rank <= {len(anomalies)}")
    assert sorted_rows(top_ranked_df.select("record_id", "main_reason")) == list(
        enumerate(anomalies, 1)
    )


@parametrize_datasets
def test_every_record_gets_a_finite_score_and_audit_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_pdf = (
        unusual_pay_scores(spark, data_dir).toPandas().sort_values("audit_rank")
    )
    assert [(n,) for n in sorted(scores_pdf.record_id)] == sorted_rows(
        select(data_dir, "SELECT record_id FROM payroll")
    )
    assert list(scores_pdf.audit_rank) == list(range(1, len(scores_pdf) + 1))
    assert (
        scores_pdf.score.is_monotonic_decreasing and np.isfinite(scores_pdf.score).all()
    )
