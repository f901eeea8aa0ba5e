"""Incremental loads must produce the same tables when replayed, reordered or interrupted."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from starmart.functions.dates import year_start_utc
from starmart.incremental.corrections import (
    REJECTED_CORRECTIONS_TABLE,
    CorrectedAggregate,
    CorrectedFact,
    merge_resends_into_fact,
    refresh_aggregate_from_changes,
)
from starmart.incremental.employees import (
    CurrentNames,
    EmployeeKeys,
    late_employee_members,
    upsert_dim_employee,
)
from starmart.incremental.loads import add_load_to_fact, split_into_loads
from starmart.schemas import FACT_COLUMNS, schema_of
from starmart.sources.change_log import ChangeLog
from starmart.sources.literals import create_literal_table
from starmart.sources.merge_table import MergeTable
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore
from starmart.sql_checks import get_validation_sql, with_shared_ctes
from tests.support import (
    assert_same_table,
    get_data_file_mtimes,
    sorted_rows,
    run_sql,
    build_archive_rows,
)


@pytest.fixture
def zone(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "zone"))


def split_into_three_loads(spark, data_dir, table):
    return split_into_loads(
        read_raw(spark, data_dir, table), year_start_utc(2020), year_start_utc(2023)
    )


def test_merging_resends_is_idempotent_and_order_independent(spark, odd_tables, zone):
    fact = CorrectedFact(zone)
    fact.start_from(read_raw(spark, odd_tables, "payroll"))
    loads = split_into_three_loads(spark, odd_tables, "payroll_resends")
    for index in (2, 0, 1, 0):
        fact.merge(loads[index], index + 1)

    merged_df = fact.table.read().select("origin", "source_id", *FACT_COLUMNS)
    assert_same_table(
        merged_df, run_sql(odd_tables, get_validation_sql(merge_resends_into_fact))
    )
    rejected_sql = "SELECT resend_id FROM payroll_resends ANTI JOIN usable_resends USING (resend_id)"
    assert_same_table(
        zone.read(REJECTED_CORRECTIONS_TABLE).select("resend_id"),
        run_sql(odd_tables, with_shared_ctes(rejected_sql)),
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, zone):
    records = [
        {"employee_id": "1", "agency_id": 1, "fiscal_year": year}
        for year in (2020, 2021, None)
    ]
    data_dir = build_archive_rows(
        tmp_path / "raw", payroll=records, payroll_resends=records[:1]
    )
    fact = CorrectedFact(zone)
    fact.start_from(read_raw(spark, data_dir, "payroll"))
    mtimes_before = get_data_file_mtimes(zone.path(fact.table.name))
    fact.merge(read_raw(spark, data_dir, "payroll_resends"), 1)
    changed_files = (
        mtimes_before.items() ^ get_data_file_mtimes(zone.path(fact.table.name)).items()
    )
    assert {name.partition("/")[0] for name, _ in changed_files} == {"fiscal_year=2020"}
    assert not get_data_file_mtimes(zone.path(f"{fact.table.name}.pending"))


def test_next_upsert_recovers_interrupted_overwrite(spark, zone, monkeypatch):
    def create_df(*rows):
        return create_literal_table(
            spark, rows, "employee_id string, last_name string, fiscal_year int"
        )

    table = MergeTable(
        zone, "t", schema_of("employee_id", "last_name", "fiscal_year"), "fiscal_year"
    )
    table.replace(
        create_df(("1", "old", 2020), ("2", "kept", 2020), ("3", "other", None))
    )
    original_write = MergeTable._write

    def truncate_partition_and_fail(self, merged, location, overwrite_mode):
        if overwrite_mode == "dynamic":
            merged.drop("fiscal_year").limit(0).write.parquet(
                f"{location.path}/fiscal_year=2020", mode="overwrite"
            )
            raise InterruptedError
        original_write(self, merged, location, overwrite_mode)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "_write", truncate_partition_and_fail)
        table.upsert(create_df(("1", "new", 2020)), ["employee_id"])
    table.upsert(create_df(("4", "added", None)), ["employee_id"])
    expected = [
        ("1", "new", 2020),
        ("2", "kept", 2020),
        ("3", "other", None),
        ("4", "added", None),
    ]
    assert sorted_rows(table.read()) == expected


def test_aggregate_applies_loads_exactly_once_after_failure_and_replay(
    spark, odd_tables, zone, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    aggregate = CorrectedAggregate(zone, read_raw(spark, odd_tables, "payroll"))
    aggregate.start()
    early_df, late_df = split_into_loads(
        read_raw(spark, odd_tables, "payroll_resends"), year_start_utc(2023)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "rewrite", raise_interrupted)
        aggregate.merge(early_df)
    for load_df in (late_df, early_df, early_df, late_df):
        aggregate.merge(load_df)
    assert_same_table(
        aggregate.read(),
        run_sql(odd_tables, get_validation_sql(refresh_aggregate_from_changes)),
    )


def test_title_change_moves_amounts_and_drops_empty_group(spark, tmp_path):
    record = {
        "employee_id": "1",
        "agency_id": 1,
        "fiscal_year": 2020,
        "title_code": 5,
        "base_salary": 10,
    }
    resend = record | {"title_code": 6, "base_salary": "12.5"}
    data_dir = build_archive_rows(
        tmp_path, payroll=[record, record], payroll_resends=[resend]
    )
    assert sorted_rows(refresh_aggregate_from_changes(spark, data_dir)) == [
        (1, 6, 1, Decimal("12.5"), 0, 0, 0, 0)
    ]


def test_appending_load_leaves_existing_files_unchanged(spark, odd_tables, zone):
    first_df, second_df, _ = split_into_three_loads(spark, odd_tables, "payroll")
    add_load_to_fact(zone, first_df, 1)
    mtimes_before = get_data_file_mtimes(zone.root)
    add_load_to_fact(zone, second_df, 2)
    assert mtimes_before.items() < get_data_file_mtimes(zone.root).items()


def test_current_names_are_independent_of_load_boundaries_and_order(
    spark, odd_tables, zone
):
    dimension = CurrentNames(zone, loads_per_compaction=1)
    loads = split_into_three_loads(spark, odd_tables, "employee_master")
    for index in (2, 0, 1, 0):
        dimension.merge(loads[index])
    assert_same_table(
        dimension.read(), run_sql(odd_tables, get_validation_sql(upsert_dim_employee))
    )


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_late_arriving_members_resolve_stubs_and_keep_surrogate_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    members_df = late_employee_members(spark, data_dir)
    states_sql = """
        SELECT id AS employee_id, min(state) FILTER (received_at < TIMESTAMPTZ '2021-01-01 00:00:00+00') AS first_state,
               min(state) AS final_state
        FROM (SELECT id, received_at, 'listed' AS state FROM staff_list
              UNION ALL SELECT id, received_at, 'stub' FROM pay_records)
        WHERE id IS NOT NULL GROUP BY id
    """
    assert_same_table(
        members_df.drop("first_key", "employee_key"),
        run_sql(data_dir, with_shared_ctes(states_sql)),
    )
    rows = members_df.collect()
    assert sorted(row.employee_key for row in rows) == list(range(1, len(rows) + 1))
    assert all(
        row.first_key == (row.employee_key if row.first_state else None) for row in rows
    )


def test_partial_load_does_not_reuse_keys_of_absent_members(spark, zone):
    def create_ids_df(*values):
        return create_literal_table(
            spark, [(value,) for value in values], "employee_id string"
        )

    keys = EmployeeKeys(zone)
    for payroll_df, master_df in [
        (create_ids_df("a", "b"), create_ids_df()),
        (create_ids_df("c"), create_ids_df()),
        (create_ids_df("c"), create_ids_df("a")),
    ]:
        keys.merge(payroll_df, master_df)
    assert sorted_rows(keys.read()) == [
        ("a", 1, "listed"),
        ("b", 2, "stub"),
        ("c", 3, "stub"),
    ]


def test_quarantined_rows_accumulate_across_merges(spark, tmp_path, zone):
    resends_df = read_raw(
        spark,
        build_archive_rows(tmp_path / "raw", payroll_resends=[{}, {}]),
        "payroll_resends",
    )
    for load_no in (1, 2):
        CorrectedFact(zone).merge(
            resends_df.filter(col("resend_id") == load_no), load_no
        )
    assert sorted_rows(zone.read(REJECTED_CORRECTIONS_TABLE).select("resend_id")) == [
        (1,),
        (2,),
    ]
    with pytest.raises(TypeError, match="load_no"):
        CorrectedFact(zone).merge(resends_df)


def test_small_load_writes_only_changed_rows(spark, sample_tables, zone):
    master_df = read_raw(spark, sample_tables, "employee_master")
    names = CurrentNames(zone)
    keys = EmployeeKeys(zone)
    existing_df = (
        master_df.filter("employee_id RLIKE '^[0-9]+$'")
        .dropDuplicates(["employee_id"])
        .orderBy("employee_id")
        .limit(30)
    )
    mtimes = []
    for load_df in (
        master_df,
        existing_df,
        existing_df.withColumns(
            {"last_name": lit("NEW"), "received_at": lit(year_start_utc(2040))}
        ),
    ):
        names.merge(load_df)
        keys.merge(load_df, load_df)
        mtimes.append(get_data_file_mtimes(zone.root))
    assert mtimes[0] == mtimes[1] and mtimes[1].items() < mtimes[2].items()
    assert (
        zone.read("employee_names_changes").count()
        == names.read().filter("last_name = 'NEW'").count()
        == 30
    )
    assert not zone.exists("employee_keys_changes")


def test_change_log_compacts_before_reusing_batch_ids(spark, zone, monkeypatch):
    def upsert(*rows):
        table.upsert(
            create_literal_table(spark, rows, "employee_id string, fiscal_year int")
        )

    def raise_interrupted(*_):
        raise InterruptedError

    table = ChangeLog(
        zone,
        "t",
        schema_of("employee_id", "fiscal_year"),
        "employee_id",
        loads_per_compaction=2,
    )
    for load_no in range(6):
        if load_no == 3:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(MergeTable, "_apply", raise_interrupted)
                upsert(("lost", load_no))
        upsert(("always", load_no), (f"only {load_no}", load_no))
        assert sorted_rows(table.read()) == [
            ("always", load_no),
            *((f"only {n}", n) for n in range(load_no + 1)),
        ]
    assert zone.batches("t_changes") == [1, 2]
