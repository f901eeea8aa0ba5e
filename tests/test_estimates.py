"""Tests that approximate aggregates stay within their error bounds, even when sketches are too small to be exact."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from starmart.reports.estimates import (
    HEADCOUNT_SKETCHES_TABLE,
    PERCENTILES,
    approx_headcount,
    approx_pay_percentiles,
    approx_staff_overlap,
)
from starmart.sources.stores import FolderStore
from starmart.sql_checks import with_shared_ctes
from tests.support import sorted_rows, run_sql, build_archive_rows


@pytest.fixture(scope="module")
def large_groups(tmp_path_factory):
    rng = random.Random(1)
    payroll = [
        {
            "agency_id": 1,
            "fiscal_year": year,
            "employee_id": str(n),
            "regular_gross_paid": rng.randint(-100, 10**6),
        }
        for year, first_id in ((2020, 0), (2021, 20_000), (2022, 70_000))
        for n in range(first_id, first_id + 50_000)
    ]
    return build_archive_rows(tmp_path_factory.mktemp("large"), payroll=payroll)


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables", "large_groups"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def records(data_dir):
    sql = "SELECT agency_id, fiscal_year, person, paid FROM pay_records WHERE agency_id NOTNULL AND fiscal_year NOTNULL"
    return sorted_rows(run_sql(data_dir, with_shared_ctes(sql)))


def test_headcounts_are_within_five_percent(spark, data_dir, records):
    groups = defaultdict(list, {(None, None): []})
    for agency, year, person, _ in records:
        for key in (
            ((agency, year), (agency, None), (None, year), (None, None))
            if person
            else ()
        ):
            groups[key].append(person)
    actual = approx_headcount(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for agency, year, record_count, headcount in actual:
        assert record_count == len(groups[agency, year])
        assert headcount == pytest.approx(
            len(set(groups[agency, year])), rel=0.05, abs=2
        )


def test_headcounts_are_computed_from_one_small_stored_sketch_per_group(
    spark, large_groups, tmp_path
):
    headcounts_df = approx_headcount(spark, large_groups, summary_dir=str(tmp_path))
    sketches_df = FolderStore(spark, str(tmp_path)).read(HEADCOUNT_SKETCHES_TABLE)
    assert [row[:3] for row in sorted_rows(sketches_df)] == [
        (1, year, 50_000) for year in (2020, 2021, 2022)
    ]
    assert max(len(row.people) for row in sketches_df.collect()) < 2**14 + 100
    assert set(headcounts_df.inputFiles()) == set(sketches_df.inputFiles())


def test_percentiles_are_within_rank_error_bound(spark, data_dir, records):
    groups = defaultdict(list)
    for agency, year, _, pay in records:
        groups[year, agency].append(float(pay))
        groups[year, None].append(float(pay))
    actual = approx_pay_percentiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for year, agency, n, *estimates in actual:
        values = sorted(groups[year, agency])
        assert n == len(values) and estimates == sorted(estimates)
        for p, estimate in zip(PERCENTILES.values(), estimates):
            min_rank = max(1, math.floor((p - 0.002) * n))
            max_rank = min(n, math.ceil((p + 0.002) * n + 1))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_overlap_error_is_within_five_percent_of_union_size(spark, data_dir, records):
    staff = defaultdict(lambda: defaultdict(set))
    for agency, year, person, _ in records:
        if person:
            staff[agency][year].add(person)
    actual = sorted_rows(approx_staff_overlap(spark, data_dir))
    expected_keys = [
        (agency, *years)
        for agency in sorted(staff)
        for years in combinations(sorted(staff[agency]), 2)
    ]
    assert [row[:3] for row in actual] == expected_keys
    for agency, first_year, second_year, estimate in actual:
        first_staff = staff[agency][first_year]
        second_staff = staff[agency][second_year]
        assert estimate >= 0 and abs(estimate - len(first_staff & second_staff)) <= max(
            2, 0.05 * len(first_staff | second_staff)
        )
