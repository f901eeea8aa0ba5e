"""Test the reports against hand-calculated results on small synthetic datasets with ties, null keys and boundary values."""

from datetime import timedelta
from decimal import Decimal

from tests.support import parse_utc_timestamp, pay_records

UNKNOWN_EMPLOYEE_ID = "999999999"


def test_rollup_counts_distinct_employees_per_level_and_keeps_null_groups(run_job):
    rows = [
        ("1", 1, 1, 1),
        (" 1", 1, 2, 2),
        ("1", None, 1, 4),
        ("2", 1, 1, 8),
        (UNKNOWN_EMPLOYEE_ID, 1, 1, 16),
    ]
    assert run_job(
        "spend_rollup",
        payroll=pay_records("employee_id agency_id title_code total_ot_paid", *rows),
    ) == [
        (0, None, None, None, 5, 2, 31),
        (1, 2020, None, None, 5, 2, 31),
        (2, 2020, None, None, 1, 1, 4),
        (2, 2020, 1, None, 4, 2, 27),
        (3, 2020, None, 1, 1, 1, 4),
        (3, 2020, 1, 1, 3, 2, 25),
        (3, 2020, 1, 2, 1, 1, 2),
    ]


def test_year_over_year_growth_requires_consecutive_years(run_job):
    rows = [(1, 2018, 10), (1, 2019, 15), (1, 2021, 5), (2, 2019, 45), (None, 2019, 99)]
    assert run_job(
        "agency_spend_trend",
        payroll=pay_records("agency_id fiscal_year regular_gross_paid", *rows),
    ) == [
        (1, 2018, 10, None, None, 1, 10),
        (1, 2019, 15, 10, 0.5, 0.25, 25),
        (1, 2021, 5, None, None, 1, 30),
        (2, 2019, 45, None, None, 0.75, 45),
    ]


def test_costliest_titles_stop_at_exactly_80_percent_and_break_ties_by_lowest_code(
    run_job,
):
    payroll = pay_records(
        "title_code regular_gross_paid", (3, 20), (2, 20), (9, 60), (4, -50), (None, 99)
    )
    assert run_job("costliest_titles", payroll=payroll) == [
        (2020, 1, 2, 2, 20, 0.8),
        (2020, 1, 9, 1, 60, 0.6),
    ]


def test_overtime_streak_requires_three_consecutive_years_above_25_percent(run_job):
    ot_paid = {
        "1": {2018: 26, 2019: 26, 2020: "25.01", 2021: 25},
        "2": {2017: 30, 2018: 30, 2020: 30},
    }
    rows = (
        (employee_id, year, 100, overtime)
        for employee_id in ot_paid
        for year, overtime in ot_paid[employee_id].items()
    )
    payroll = pay_records(
        "employee_id fiscal_year regular_gross_paid total_ot_paid", *rows
    )
    assert run_job("overtime_streaks", payroll=payroll) == [
        ("1", 2018, 2020, Decimal("77.01"), 300)
    ]


def test_resend_is_late_only_after_168_hours(run_job):
    issued_at = parse_utc_timestamp("2020-03-05 23:00")
    rows = [
        (n, issued_at, issued_at + timedelta(hours=168, microseconds=n), 5)
        for n in (0, 0, 1)
    ]
    resends = pay_records("resend_id issued_at received_at regular_gross_paid", *rows)
    assert run_job("stream_daily_resends", payroll_resends=resends) == [
        (issued_at.date(), 1, 1, 1, 5)
    ]


def test_borough_pivot_normalizes_names_and_groups_out_of_range_and_null_years(run_job):
    rows = [
        ("North ", 2015, 1),
        ("NORTH", 2024, 2),
        ("north", 2014, 4),
        ("NORTH", None, 8),
        (" ", 2016, 16),
    ]
    payroll = pay_records("work_location_borough fiscal_year total_other_pay", *rows)
    expected = [(1, None, 0, 16, *[0] * 9), (1, "NORTH", 1, *[0] * 8, 2, 12)]
    assert run_job("borough_spend_by_year", payroll=payroll) == expected


def test_hourly_overtime_cost_uses_only_rows_with_hours_and_pay(run_job):
    payroll = pay_records(
        "ot_hours total_ot_paid regular_gross_paid",
        (2, 60, 100),
        (3, 0, 100),
        (0, -10, None),
    )
    assert run_job("overtime_burden", payroll=payroll) == [
        (2020, 1, 1, 3, 2, 5, 50, 200, 0.25, 30)
    ]


def test_spend_bridge_decomposes_change_by_cause(run_job):
    rows = [
        ("1", 2019, 10),
        ("1", 2020, 11),
        ("2", 2019, 20),
        ("3", 2020, 40),
        (UNKNOWN_EMPLOYEE_ID, 2019, 3),
        (None, 2020, 8),
    ]
    payroll = pay_records("employee_id fiscal_year regular_gross_paid", *rows)
    assert run_job("spend_change_bridge", payroll=payroll) == [
        (1, 2020, 33, 40, 20, 1, 5, 59)
    ]


def test_first_record_is_primary_when_pay_is_tied(run_job):
    rows = [
        (2019, 1, 10, 40),
        (2019, 2, 10, 99),
        (2020, 1, None, 99),
        (2020, 2, -5, 50),
        (2022, 3, 1, 99),
    ]
    payroll = pay_records("fiscal_year agency_id regular_gross_paid base_salary", *rows)
    assert run_job("agency_transfer_flows", payroll=payroll) == [
        (2020, 1, 2, 1, 10, -5)
    ]
    assert run_job("salary_changes", payroll=payroll) == [
        ("1", 2020, 40, 50, 1.25, False, True)
    ]


def test_title_transition_requires_two_distinct_employees(run_job):
    careers = {"1": [1, 2, 3], "2": [1, 2], "3": [2, 3], "4": [3, 4, 3, 4]}
    rows = (
        (employee_id, year, title)
        for employee_id in careers
        for year, title in enumerate(careers[employee_id], 2018)
    )
    payroll = pay_records("employee_id fiscal_year title_code", *rows)
    assert run_job("title_career_paths", payroll=payroll) == [
        (1, 2, 1),
        (1, 3, 2),
        (2, 3, 1),
    ]


def test_cohort_size_is_fixed_and_rehires_count_as_retained(run_job):
    rows = [
        ("1", 2018, None),
        ("1", 2019, "ENDED"),
        ("1", 2020, "ended"),
        ("2", 2019, "ENDED"),
        ("2", 2017, None),
    ]
    payroll = pay_records("employee_id fiscal_year leave_status_as_of_june30", *rows)
    actual = run_job(
        "cohort_retention",
        payroll=[row | {"agency_start_date": "12/31/2018"} for row in payroll],
    )
    assert actual == [(2018, 2018, 2, 1, 0.5), (2018, 2020, 2, 1, 0.5)]


def test_missing_year_ends_employment_spell(run_job):
    payroll = pay_records(
        "fiscal_year regular_gross_paid",
        (2015, 1),
        (2016, 2),
        (2016, 2),
        (2018, 8),
        (None, 99),
    )
    assert run_job("employment_spells", payroll=payroll) == [
        ("1", 1, 2015, 2016, 5, None),
        ("1", 1, 2018, 2018, 8, 1),
    ]


def test_turnover_metrics_are_null_for_boundary_years(run_job):
    rows = [
        ("1", 2019, None),
        ("2", 2019, None),
        ("1", 2020, None),
        ("2", 2020, "ENDED"),
        ("3", 2020, None),
    ]
    payroll = pay_records("employee_id fiscal_year leave_status_as_of_june30", *rows)
    assert run_job("headcount_turnover", payroll=payroll) == [
        (1, 2019, 2, None, 1, 0.5),
        (1, 2020, 2, 1, None, None),
    ]


def test_multi_agency_earners_counts_only_active_records(run_job):
    rows = [
        ("1", 10, None, 1),
        ("1", 9, None, 2),
        ("1", 9, None, 2),
        ("2", 9, None, 1),
        ("2", 10, "ENDED", 1),
    ]
    payroll = pay_records(
        "employee_id agency_id leave_status_as_of_june30 regular_hours", *rows
    )
    assert run_job("multi_agency_earners", payroll=payroll) == [
        ("1", 2020, 2, "9,10", 5, 0)
    ]


def test_tenure_counts_completed_years_as_of_june_30(run_job):
    rows = [("6/30/2015", 1), ("7/1/2015", 2), ("6/30/2020", 4), ("7/1/2020", 8)]
    payroll = pay_records("agency_start_date regular_gross_paid", *rows)
    assert run_job("pay_by_tenure", payroll=payroll) == [
        (1, None, 1, 8, 0, 8),
        (1, 0, 2, 6, 0, 3),
        (1, 5, 1, 1, 0, 1),
    ]


def test_rates_are_annualized_by_pay_basis(run_job):
    # The annualized rates are 41,760, 20,880 and 62,640.
    rows = [
        ("YEARLY", 41_760, 2088, 30),
        (" daily", 80, 1044, 10),
        ("HOURLY", 30, 1044, 10),
        ("OTHER", 1, 2088, 10),
    ]
    payroll = pay_records(
        "pay_basis base_salary regular_hours regular_gross_paid", *rows
    )
    assert run_job("full_time_equivalents", payroll=payroll) == [
        (1, 2020, 4, 60, 3, 20, 41_760)
    ]


def test_tied_totals_share_rank_and_concentration_excludes_refunds(run_job):
    payroll = pay_records(
        "employee_id regular_gross_paid",
        ("1", 1),
        ("2", 1),
        ("3", 2),
        ("3", 2),
        ("4", 2),
        ("5", -1),
    )
    ranks = [row[3:] for row in run_job("pay_percentile_rank", payroll=payroll)]
    assert ranks == [(3, 0.6), (3, 0.6), (1, 1), (2, 0.8), (5, 0.2)]
    assert run_job("pay_concentration", payroll=payroll) == [(2020, 1, 4, 20 / 64, 0.5)]


def test_quartiles_are_interpolated_and_peer_agencies_are_weighted_by_row_count(
    run_job,
):
    payroll = pay_records(
        "agency_id base_salary", (1, 10), (2, 20), (2, 30), (3, 70), (3, 0)
    )
    assert run_job("salary_bands_by_title", payroll=payroll) == [
        (2020, 1, "YEARLY", 4, 10, 17.5, 25, 40, 70)
    ]
    assert run_job("title_pay_across_agencies", payroll=payroll)[0] == (
        2020,
        1,
        "YEARLY",
        1,
        1,
        10,
        3,
        40,
        0.25,
    )


def test_tied_top_earners_are_ordered_lexicographically_by_id(run_job):
    payroll = pay_records(
        "employee_id regular_gross_paid",
        *((str(n), 5) for n in range(1, 12)),
        (UNKNOWN_EMPLOYEE_ID, 9),
    )
    employees = [{"employee_id": "1", "last_name": name} for name in ("OAK", "ASH")]
    actual = run_job("top_earners", payroll=payroll, employee_master=employees)
    assert [row[3] for row in actual] == "1 10 11 2 3 4 5 6 7 8".split() and actual[0][
        5
    ] == "ASH"


def test_sampling_point_on_boundary_selects_earlier_record(run_job):
    payroll = pay_records(
        "regular_gross_paid", (500_000,), (0,), (999_999,), (-1_000_001,)
    )
    expected = [(1, 500_000, 500_000, 1), (4, -1_000_001, 2_500_000, 2)]
    assert run_job("monetary_unit_sample", payroll=payroll) == expected
