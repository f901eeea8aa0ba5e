"""Tests for loading, promotion, pruning and restarts across all store types. All names are synthetic."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from starmart.config import LAYOUTS
from starmart.plans.etl import run_etl, transform_and_load
from starmart.plans.ingest import uploaded_deliveries
from starmart.plans.payroll_star import PAYROLL_STAR, build_star_schema, fact_payroll
from starmart.plans.star import build_star, publish_star, read_star
from starmart.progress import PersistentProgress
from starmart.sources.literals import create_literal_table
from starmart.sources.stores import (
    CatalogStore,
    ConnectorStore,
    FolderStore,
    MissingTableError,
    empty_dataframe,
)
from starmart.warehouse.admission import LoadRejectedError, read_decisions
from starmart.warehouse.compaction import compact_fact_files
from starmart.warehouse.loading import (
    LoadMode,
    Target,
    create_staging_tables,
    create_folder_targets,
    build_load_report,
    load_table,
    load_warehouses,
)
from starmart.warehouse.promotion import promote, stage
from starmart.warehouse.retention import prune_batches, prune_staging
from starmart.warehouse.views import query_star_with_sql
from tests.support import (
    get_data_file_mtimes,
    sorted_rows,
    write_files,
    build_archive_rows,
)


def create_catalog_store(spark, folder: Path) -> CatalogStore:
    return CatalogStore(spark, f"db_{uuid4().hex}").create_database(str(folder))


@pytest.fixture(params=["folder", "csv", "catalog", "connector"])
def new_store(request, spark, tmp_path):
    """Return a factory for empty stores of one type. A file source simulates the external database connector."""

    def create_store(name: str):
        folder = tmp_path / name
        if request.param == "catalog":
            return create_catalog_store(spark, folder)
        if request.param == "connector":
            return ConnectorStore(
                spark,
                "orc",
                {},
                table_template=f"{folder}/{{table}}",
                table_option="path",
            )
        return FolderStore(
            spark, str(folder), "csv" if request.param == "csv" else "parquet"
        )

    return create_store


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    keys = {"employee_id": "1", "agency_id": 1, "title_code": 2, "fiscal_year": 2020}
    record = keys | {"ot_hours": 3, "total_ot_paid": 90}
    folder = build_archive_rows(
        tmp_path_factory.mktemp("raw"),
        payroll=[record, record, {}],
        employee_master=[
            {"employee_id": "1", "last_name": "ASH"},
            {"employee_id": " 1", "last_name": "OAK"},
            {},
        ],
        agency_master=[
            {"agency_id": 1, "agency_name": name} for name in ("ZOO", None, "PARKS")
        ],
    )
    return FolderStore(spark, folder)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory, raw):
    zone = FolderStore(spark, str(tmp_path_factory.mktemp("star")))
    publish_star(PAYROLL_STAR, build_star(PAYROLL_STAR, raw), zone)
    return zone


def read_star_rows(store) -> dict[str, list[tuple]]:
    return {
        name: sorted_rows(df) for name, df in read_star(PAYROLL_STAR, store).items()
    }


def test_load_modes_replace_or_append_by_name_or_position(spark, new_store):
    first_df = create_literal_table(spark, [("a1", "b1")], "a string, b string")
    second_df = create_literal_table(spark, [("b2", "a2")], "b string, a string")
    rows_by_mode = {}
    for mode in LoadMode:
        target = Target(mode, mode, new_store(mode))
        if mode == LoadMode.BY_POSITION:
            with pytest.raises(MissingTableError):
                load_table(target, "t", first_df, 1)
            target.store.create_batched("t", first_df.schema)
        assert [
            load_table(target, "t", df, n)
            for n, df in [(1, first_df), (2, second_df), (2, second_df)]
        ] == [1, 1, 1]
        rows_by_mode[mode] = sorted_rows(target.store.read("t", first_df.schema))
    assert rows_by_mode == {
        LoadMode.REPLACE: [("a2", "b2")],
        LoadMode.BY_NAME: [("a1", "b1"), ("a2", "b2")],
        LoadMode.BY_POSITION: [("a1", "b1"), ("b2", "a2")],
    }


def test_load_by_name_fills_missing_columns_and_rejects_unknown_columns(
    spark, tmp_path
):
    target = Target("t", LoadMode.BY_NAME, FolderStore(spark, str(tmp_path)))
    df = create_literal_table(spark, [(1, 2)], "a int, b int")
    load_table(target, "t", df, 1)
    load_table(target, "t", df.drop("a").toDF("B"), 2)
    with pytest.raises(ValueError, match="no columns c"):
        load_table(target, "t", df.withColumn("c", lit(3)), 3)
    assert sorted_rows(target.store.read("t")) == [(None, 2, 2), (1, 2, 1)]


def test_repeated_load_appends_to_staging_without_duplicating_edw_rows(
    published, new_store
):
    target = Target("warehouse", LoadMode.BY_NAME, new_store("stg"), new_store("edw"))
    load_warehouses(PAYROLL_STAR, published, [target])
    first_load_rows = read_star_rows(target.edw)
    assert all(
        outcome.rows_promoted is not None
        for outcome in load_warehouses(PAYROLL_STAR, published, [target])
    )

    assert target.store.batches("fact_payroll") == [1, 2]
    assert target.store.read("fact_payroll").count() == 6
    assert read_star_rows(target.edw) == first_load_rows
    assert first_load_rows["dim_agency"] == [(1, "PARKS")]
    assert first_load_rows["dim_employee"] == [("1", "OAK", None, None, None, 2)]
    assert first_load_rows["payroll_aggregate"] == [(1, 2, 0, 0, 180, 6, 0)]


def test_earlier_batch_can_be_promoted_without_modifying_staging(
    spark, tmp_path, published
):
    staging, edw = (
        FolderStore(spark, str(tmp_path / layer)) for layer in ("stg", "edw")
    )
    tables = read_star(PAYROLL_STAR, published)
    for name, df in tables.items():
        staging.write_batch(name, df, 1)
    staging.write_batch("fact_payroll", tables["fact_payroll"].limit(0), 2)
    staging.write_batch(
        "dim_agency", tables["dim_agency"].filter("agency_name IS NULL"), 2
    )
    with pytest.raises(LookupError, match="Batch 2 of dim_employee"):
        promote(PAYROLL_STAR, staging, edw, 2)
    assert not Path(edw.root).exists()
    for name in ("dim_employee", "dim_title"):
        staging.write_batch(name, tables[name].limit(0), 2)
    staging_mtimes = get_data_file_mtimes(staging.root)

    assert promote(PAYROLL_STAR, staging, edw, 2)["fact_payroll"] == 0
    assert sorted_rows(edw.read("dim_agency")) == [(1, None, 2)]
    assert promote(PAYROLL_STAR, staging, edw, 1)["fact_payroll"] == 3
    assert sorted_rows(edw.read("dim_agency")) == [(1, "PARKS", 1)]
    with pytest.raises(LookupError, match="Batch 3"):
        promote(PAYROLL_STAR, staging, edw, 3)
    assert get_data_file_mtimes(staging.root) == staging_mtimes


def test_failed_load_raises_and_promotes_nothing(spark, tmp_path, published):
    with pytest.raises(MissingTableError):
        load_warehouses(
            PAYROLL_STAR, published, create_folder_targets(spark, str(tmp_path))
        )
    assert not list(tmp_path.glob("*/edw"))


def test_keep_going_skips_promotion_only_for_the_failed_target(
    spark, tmp_path, published
):
    targets = create_folder_targets(spark, str(tmp_path))
    create_staging_tables(
        PAYROLL_STAR,
        targets[2].store,
        sorted(PAYROLL_STAR.schemas.keys() - {"dim_title"}),
    )
    report_df = build_load_report(
        PAYROLL_STAR,
        targets,
        load_warehouses(PAYROLL_STAR, published, targets, keep_going=True),
    )

    (failed_load,) = report_df.filter("status = 'failed'").collect()
    assert (failed_load.target, failed_load.table_name, failed_load.rows_held) == (
        "by_position",
        "dim_title",
        None,
    )
    assert "no table dim_title" in failed_load.error
    assert report_df.filter("rows_loaded = rows_held").count() == 14
    assert [path.parent.name for path in tmp_path.glob("*/edw")] == ["by_name"]


def test_pruning_deletes_old_batches_without_rewriting_retained_batches(
    spark, tmp_path
):
    staging = create_catalog_store(spark, tmp_path)
    for batch_id in (1, 9, 10):
        staging.write_batch("t", spark.range(batch_id), batch_id)
    retained_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(tmp_path).items()
        if "batch_id=1/" not in name
    }

    assert [prune_batches(staging, "t", keep=2) for _ in range(2)] == [[1], []]
    assert get_data_file_mtimes(tmp_path) == retained_mtimes
    assert sorted_rows(staging.read("t").groupBy("batch_id").count()) == [
        (9, 9),
        (10, 10),
    ]
    with pytest.raises(ValueError):
        prune_batches(staging, "t", keep=0)


def test_connector_rejects_retry_of_partially_written_batch(spark, tmp_path):
    store = ConnectorStore(
        spark, "orc", {}, table_template=f"{tmp_path}/{{table}}", table_option="path"
    )
    store.write_batch("t", spark.range(2), 1)
    with pytest.raises(RuntimeError, match="part of batch 1"):
        store.write_batch("t", spark.range(5), 1)


def test_connector_reads_batch_metadata_only_from_the_batch_log(
    spark, tmp_path, monkeypatch
):
    store = ConnectorStore(
        spark, "orc", {}, table_template=f"{tmp_path}/{{table}}", table_option="path"
    )
    store.append("t", spark.range(2).withColumn("batch_id", lit(7).cast("bigint")))
    assert store.batches("t") == [7]
    with pytest.raises(Exception, match="stopped"):
        store.write_batch(
            "t",
            spark.range(1).select(raise_error("stopped").cast("bigint").alias("id")),
            8,
        )
    assert not store.has_whole_batch("t", 8)

    original_read = ConnectorStore.read
    tables_read = set()
    monkeypatch.setattr(
        ConnectorStore,
        "read",
        lambda *args: tables_read.add(args[1]) or original_read(*args),
    )
    assert [store.write_batch("t", spark.range(3), 9) for _ in range(2)] == [3, 3]
    assert (
        store.batches("t") == [7, 8, 9]
        and store.has_whole_batch("t", 9)
        and tables_read == {"t_batches"}
    )
    assert (
        store.write_batch("t", spark.range(1), 8) == 1 and store.read("t").count() == 6
    )


def test_promotion_preserves_dimension_members_after_pruning(spark, tmp_path):
    staging = create_catalog_store(spark, tmp_path / "stg")
    edw = FolderStore(spark, str(tmp_path / "edw"))
    for batch_id, agency_ids in enumerate([(1, 2, 3), (2,), (3,)], 1):
        agencies = [
            {"agency_id": n, "agency_name": f"AS OF {batch_id}"} for n in agency_ids
        ]
        raw = build_archive_rows(
            tmp_path / f"raw{batch_id}", agency_master=agencies, payroll=[{}] * batch_id
        )
        stage(PAYROLL_STAR, FolderStore(spark, raw), staging, batch_id)
    promote(PAYROLL_STAR, staging, edw, 2)
    rows_before = read_star_rows(edw)

    assert prune_staging(PAYROLL_STAR, staging, keep=2) == dict.fromkeys(
        PAYROLL_STAR.schemas, [1]
    )
    assert not list(tmp_path.glob("stg/*/batch_id=1"))
    promote(PAYROLL_STAR, staging, edw, 2)
    assert read_star_rows(edw) == rows_before and rows_before["dim_agency"] == [
        (1, "AS OF 1"),
        (2, "AS OF 2"),
        (3, "AS OF 1"),
    ]


def test_loads_by_name_and_position_preserve_existing_table_schemas(
    spark, published, new_store
):
    layout = LAYOUTS["legacy"]
    schemas = PAYROLL_STAR.without_versions().schemas
    targets = [
        Target(mode, mode, new_store(mode), layout=layout)
        for mode in (LoadMode.BY_POSITION, LoadMode.BY_NAME)
    ]
    for target, step in zip(targets, (1, -1)):
        for table, schema in schemas.items():
            empty_df = empty_dataframe(spark, schema[::step]).withColumnsRenamed(
                layout.columns
            )
            target.store.replace(layout.tables[table], empty_df)

    for _ in range(2):
        loads = load_warehouses(PAYROLL_STAR, published, targets)
    assert [load.rows_loaded for load in loads] == [3, 3, 0, 3, 1] * 2
    for target, step in zip(targets, (1, -1)):
        employees_df = target.store.read("DimEmployee")
        assert (
            employees_df.columns[::step]
            == "EmployeeID LastName FirstName AgencyStartDate WorkLocationBorough".split()
        )
        totals_df = target.store.read("PayrollAggregate").selectExpr(
            "double(OTHours)", "double(TotalOTPaid)"
        )
        assert employees_df.count() == 6 and sorted_rows(totals_df) == [(6, 180)] * 2


@pytest.mark.parametrize(
    "columns",
    [
        "TitleCode long",
        "TitleCode long, Other string",
        "TitleCode long, TitleDescription long",
    ],
)
def test_target_schema_mismatch_fails_before_any_write(
    spark, tmp_path, published, columns
):
    target = Target(
        "older",
        LoadMode.BY_NAME,
        FolderStore(spark, str(tmp_path)),
        layout=LAYOUTS["legacy"],
    )
    for table, schema in PAYROLL_STAR.without_versions().schemas.items():
        target.store.replace(
            target.table_name(table),
            empty_dataframe(spark, schema).withColumnsRenamed(target.layout.columns),
        )
    target.store.replace("DimTitle", create_literal_table(spark, [], columns))
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="DimTitle|TitleDescription"):
        load_warehouses(PAYROLL_STAR, published, [target])
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_reporting_star_schema_has_five_employee_columns(spark, tmp_path, raw):
    build_star_schema(spark, raw.root, transformed_dir=str(tmp_path))
    assert len(FolderStore(spark, str(tmp_path)).read("dim_employee").columns) == 5


def test_run_without_payroll_files_fails_and_leaves_populated_warehouses_unchanged(
    spark, tmp_path
):
    raw, star = (FolderStore(spark, str(tmp_path / zone)) for zone in ("raw", "star"))
    targets = create_folder_targets(spark, str(tmp_path / "targets"))[:2]

    def run_with_file(
        file_name: str, selected_targets: list[Target], **options
    ) -> None:
        folder = write_files(tmp_path / file_name, {file_name: ["AgencyID", "1"]})
        run_etl(
            uploaded_deliveries(folder, folder), raw, star, selected_targets, **options
        )

    run_with_file("raw_Payroll_a.csv", targets)
    mtimes_before = get_data_file_mtimes(tmp_path / "targets")
    for target in targets:
        with pytest.raises(LoadRejectedError, match=target.name):
            run_with_file("Raw_Payroll_b.csv", [target])
    assert get_data_file_mtimes(tmp_path / "targets") == mtimes_before
    run_with_file("Raw_Payroll_b.csv", targets, force=True)
    assert read_star_rows(targets[1].edw)["fact_payroll"] == []


def test_load_with_row_count_drop_in_one_year_stays_staged_until_forced(
    spark, tmp_path, published
):
    staging, edw, star = (
        FolderStore(spark, str(tmp_path / layer)) for layer in ("stg", "edw", "star")
    )
    target = Target("warehouse", LoadMode.BY_NAME, staging, edw, hold_short_loads=True)
    load_warehouses(PAYROLL_STAR, published, [target])
    mtimes_before = get_data_file_mtimes(edw.root)

    raw = FolderStore(
        spark,
        build_archive_rows(
            tmp_path / "raw", payroll=[{"fiscal_year": 2020 + n // 2} for n in range(4)]
        ),
    )
    with pytest.raises(LoadRejectedError, match="Batch 2"):
        transform_and_load(PAYROLL_STAR, raw, star, [target])
    assert get_data_file_mtimes(edw.root) == mtimes_before and staging.batches(
        "fact_payroll"
    ) == [1, 2]
    decisions_df = (
        read_decisions(staging)
        .filter("batch_id = 2 AND NOT admitted")
        .drop("batch_id", "admitted")
    )
    assert sorted_rows(decisions_df) == [
        (None, 0, 1, True),
        (2020, 2, 2, False),
        (2021, 2, 0, False),
    ]
    load_warehouses(PAYROLL_STAR, star, [target], force=True)
    assert edw.read("fact_payroll").count() == 4


@pytest.mark.parametrize("format", ["parquet", "csv"])
def test_extra_columns_option_propagates_undeclared_master_columns_to_edw(
    spark, tmp_path, format
):
    files = {
        "raw_AgencyMaster1": ["AgencyID,Old.Code,agency_name", "1,007,x"],
        "raw_AgencyMaster2": ["AgencyID", "2"],
    }
    folder = write_files(tmp_path / "in", files)
    raw, star, stg, edw = (
        FolderStore(spark, str(tmp_path / zone), format)
        for zone in ("raw", "star", "stg", "edw")
    )
    deliveries = uploaded_deliveries(folder, folder)
    run_etl(
        deliveries,
        raw,
        star,
        [Target("warehouse", LoadMode.BY_NAME, stg, edw)],
        extra_columns=True,
    )
    assert sorted_rows(edw.read("dim_agency").select("Old_Code", "agency_name_")) == [
        (None, None),
        ("007", "x"),
    ]
    run_etl(deliveries, raw, star, [])
    assert star.read("dim_agency").columns == ["agency_id", "agency_name"]


class SimulatedInterruption(Exception):
    pass


class InterruptedProgress(PersistentProgress):
    """Track executed steps and interrupt the run after `last_step` executes but before it is checkpointed."""

    def __init__(self, spark, folder, last_step=None):
        super().__init__(spark, str(folder))
        self.last_step, self.ran = last_step, []

    def once(self, step, action):
        def run_and_track():
            result = action()
            if self.full_name(step) == self.last_step:
                raise SimulatedInterruption
            self.ran.append(self.full_name(step))
            return result

        return super().once(step, run_and_track)


@pytest.mark.parametrize(
    "last_step",
    ["star.dim_agency", "warehouse.stg.fact_payroll", "warehouse.edw.fact_payroll"],
)
def test_restart_skips_completed_steps_and_matches_an_uninterrupted_run(
    spark, tmp_path, raw, published, last_step
):
    star, staging, edw = (
        FolderStore(spark, str(tmp_path / layer)) for layer in ("star", "stg", "edw")
    )
    target = Target("warehouse", LoadMode.BY_NAME, staging, edw)
    interrupted, resumed = (
        InterruptedProgress(spark, tmp_path / "progress", step)
        for step in (last_step, None)
    )
    with pytest.raises(SimulatedInterruption):
        transform_and_load(PAYROLL_STAR, raw, star, [target], progress=interrupted)
    assert not edw.exists("payroll_aggregate")

    report = transform_and_load(PAYROLL_STAR, raw, star, [target], progress=resumed)
    assert last_step in resumed.ran and not set(interrupted.ran) & set(resumed.ran)
    assert read_star_rows(staging) == read_star_rows(published)
    assert {load.table_name: load.rows_loaded for load in report.loads} == report.star
    promoted_counts = {load.table_name: load.rows_promoted for load in report.loads}
    assert promoted_counts == {
        "dim_employee": 1,
        "dim_agency": 1,
        "dim_title": 0,
        "fact_payroll": 3,
        "payroll_aggregate": 1,
    }


@pytest.mark.parametrize(
    ("title_file", "titles"),
    [
        (None, [(5, "FIRST")]),
        (["TitleCode"], []),
        (["TitleCode,TitleDescription", "5,LISTED"], [(5, "LISTED")]),
    ],
    ids=["no file", "header only", "listed"],
)
def test_titles_fall_back_to_payroll_records_only_when_title_file_is_missing(
    spark, tmp_path, title_file, titles
):
    files = {
        "raw_Payroll_b": ["TitleCode,TitleDescription", "5,ANOTHER"],
        "raw_Payroll_a": ["TitleDescription,TitleCode", ",5", "FIRST,5"],
    }
    folder = write_files(
        tmp_path / "in",
        files | ({"raw_TitleMaster.csv": title_file} if title_file else {}),
    )
    raw, star, stg, edw = (
        FolderStore(spark, str(tmp_path / zone), "csv")
        for zone in ("raw", "star", "stg", "edw")
    )
    report = run_etl(
        uploaded_deliveries(folder, folder),
        raw,
        star,
        [Target("warehouse", LoadMode.BY_NAME, stg, edw)],
    )
    assert read_star_rows(edw)["dim_title"] == titles
    (fact_load,) = (load for load in report.loads if load.table_name == "fact_payroll")
    assert report.raw["payroll"] == fact_load.rows_promoted == 3


def test_ad_hoc_sql_joins_do_not_fan_out_fact_rows(spark, raw):
    sql = "SELECT agency_name, sum(total_ot_paid) FROM fact_payroll JOIN dim_agency USING (agency_id) "
    sql += "WHERE fiscal_year = :year GROUP BY ALL"
    assert sorted_rows(
        query_star_with_sql(spark, raw.root, sql=sql, parameters={"year": 2020})
    ) == [("PARKS", 180)]
    assert spark.table("dim_employee").count() == 1


def test_compaction_merges_small_files_and_skips_already_compact_partitions(
    spark, tmp_path, odd_tables
):
    zone = FolderStore(spark, str(tmp_path))
    fact_df = fact_payroll(spark, odd_tables)
    fragmented_df = fact_df.repartition(
        4, when(col("fiscal_year") == 2015, None).otherwise(col("employee_id"))
    )
    zone.replace("fact_payroll", fragmented_df, ["fiscal_year"])
    compact_partition_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(zone.path("fact_payroll")).items()
        if "=2015/" in name
    }

    report = compact_fact_files(spark, odd_tables, transformed_dir=zone.root).collect()
    assert {row.files_after for row in report} == {1} and max(
        row.files_before for row in report
    ) == 4
    assert all(row.rows_before == row.rows_after for row in report)
    assert (
        len(compact_partition_mtimes) == 1
        and compact_partition_mtimes.items()
        < get_data_file_mtimes(zone.path("fact_payroll")).items()
    )
    assert sorted_rows(zone.read("fact_payroll", fact_df.schema)) == sorted_rows(
        fact_df
    )


def test_empty_fact_table_needs_no_compaction(spark, empty_tables):
    assert compact_fact_files(spark, empty_tables).isEmpty()
