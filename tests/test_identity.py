"""Tests for entity resolution on synthetic employee data with known ground truth."""

import random
import string
from collections import Counter
from itertools import starmap
from math import comb

import pytest

from starmart.identity.linking import match_unlisted_employees
from starmart.identity.resolution import resolve_people_probabilistic
from tests.support import sorted_rows, run_sql, build_archive_rows


def generate_synthetic_staff(n_people: int) -> tuple[list[dict], list[dict]]:
    """Generate payroll and employee master rows with id changes, dropped leading zeros, name changes and typos.

    Integer-dividing a row's id by 100 gives its ground-truth person id.
    """
    rng = random.Random(1)
    names = ["".join(rng.choices(string.ascii_uppercase, k=7)) for _ in range(900)]
    name_weights = [1 / (rank + 10) for rank in range(len(names))]
    payroll, employee_master = [], []
    for person in range(n_people):
        last_name, first_name, married_name = rng.choices(names, name_weights, k=3)
        start_date = (
            f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(1995, 2014)}"
        )
        row = {
            "employee_id": f"0{person + 1000}",
            "last_name": last_name,
            "first_name": first_name,
        }
        employee_master.append(row | {"row_id": 100 * person})
        row |= {"agency_start_date": start_date, "agency_id": rng.randrange(30)}
        for year in range(8):
            if rng.random() < 0.03:
                row["employee_id"] = f"9{year}{person + 1000}"
            if rng.random() < 0.02:
                row["last_name"] = married_name
            id_errors = [
                {},
                {"employee_id": row["employee_id"].lstrip("0")},
                {"employee_id": None},
            ]
            typos = [
                {},
                {"last_name": row["last_name"][:3] + row["last_name"][4:]},
                {"agency_start_date": "unknown"},
            ]
            (id_error,), (typo,) = rng.choices(id_errors, [94, 3, 3]), rng.choices(
                typos, [90, 7, 3]
            )
            payroll.append(row | id_error | typo | {"record_id": 100 * person + year})
    return payroll, employee_master


def test_resolution_meets_pairwise_precision_and_recall_thresholds(spark, tmp_path):
    payroll, employee_master = generate_synthetic_staff(2000)
    data_dir = build_archive_rows(
        tmp_path, payroll=payroll, employee_master=employee_master
    )
    rows = resolve_people_probabilistic(spark, data_dir).collect()
    # Rows with the same employee id match trivially, so only pairs of distinct identities are counted.
    identities = {
        (row.employee_id or row.source_id): (row.source_id // 100, row.person_id)
        for row in rows
    }.values()

    def count_pairs(labels) -> int:
        return sum(comb(size, 2) for size in Counter(labels).values())

    correct_pairs, true_pairs, predicted_pairs = count_pairs(identities), *map(
        count_pairs, zip(*identities)
    )
    assert true_pairs > 1000
    assert (
        correct_pairs / predicted_pairs >= 0.98 and correct_pairs / true_pairs >= 0.93
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_each_row_and_employee_id_resolves_to_exactly_one_person(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result_df = resolve_people_probabilistic(spark, data_dir)
    sql = "SELECT 'payroll', record_id FROM payroll UNION ALL SELECT 'employee_master', row_id FROM employee_master"
    resolved_df = result_df.filter("person_id IS NOT NULL").select(
        "source_table", "source_id"
    )
    assert sorted_rows(resolved_df) == sorted_rows(run_sql(data_dir, sql))
    id_mapping_df = (
        result_df.filter("employee_id IS NOT NULL")
        .select("employee_id", "person_id")
        .distinct()
    )
    assert (
        id_mapping_df.count() == id_mapping_df.select("employee_id").distinct().count()
    )


def test_employee_with_two_similar_names_counts_as_one_candidate(spark, tmp_path):
    def make_employee(employee_id: str, last_name: str | None) -> dict:
        return {"employee_id": employee_id, "last_name": last_name, "first_name": "BO"}

    master_rows = [
        ("10", "ASH"),
        ("10", "ASP"),
        ("9", "ASH"),
        ("8", "ASH"),
        ("7", "ASPEN"),
        ("999999999", "ASK"),
    ]
    payroll_rows = [
        ("1", "ask"),
        ("2", " ASP"),
        ("3", "OAK"),
        ("4", None),
        ("7", "ASH"),
    ]
    data_dir = build_archive_rows(
        tmp_path,
        payroll=starmap(make_employee, payroll_rows),
        employee_master=starmap(make_employee, master_rows),
    )
    assert sorted_rows(match_unlisted_employees(spark, data_dir)) == [
        ("1", "ASK BO", "10", 1, 3),
        ("2", "ASP BO", "10", 0, 1),
        ("3", "OAK BO", None, None, 0),
        ("4", None, None, None, 0),
    ]
