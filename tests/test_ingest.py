"""Tests for ingesting files from disk. All names and malformed lines are synthetic."""

import csv
from decimal import Decimal

import pytest

from starmart.operators.compare import ReconciliationError
from starmart.plans.etl import run_etl_end_to_end
from starmart.plans.ingest import (
    EMPLOYEE,
    MANIFEST_TABLE,
    QUARANTINE_TABLE,
    TITLE,
    DatasetSource,
    HiddenFilesError,
    consolidate_raw_files,
    ingest,
    land_raw_files,
    manual_deliveries,
    read_files_without_schema,
    uploaded_deliveries,
    was_delivered,
)
from starmart.reports.spend import pay_by_agency_title
from starmart.schemas import TITLE_COLUMNS
from starmart.sources.archive import UnpackedFolder
from starmart.sources.csv_lines import CsvFiles
from starmart.sources.csv_tables import NULL_TOKENS
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore
from starmart.sources.text_files import TextFolder
from starmart.streaming.files import stream_ingest_files
from tests.support import (
    archive_rows,
    sorted_rows,
    run_sql,
    write_files,
    build_archive_rows,
)

FILES = {
    "payroll_2020.csv": [
        "FiscalYear,AgencyID,TitleCode,EmployeeID,LastName,RegularGrossPaid",
        '2020,10.0,100,007," O""HARA, JR ",1.50',
        "",
        "1998,10,100,8,N/A",
        "2020,10,100,9,OAK,1.505",
        '2020,10,100,9,"OAK,2',
        "2020,10,100,9,OAK,2,",
    ],
    "payroll_2021.csv": [
        "RegularGrossPaid,PayPeriod,TitleCode,AgencyID",
        "4,1/2/2021,100,10",
    ],
    "payroll_2021.csv.bak": ["FiscalYear", "1"],
    "EmpMaster.csv": ["EmployeeID,LastName,FirstName"],
    "AgencyMaster.csv": ["AgencyID,AgencyName", "10,PARKS"],
}


@pytest.fixture
def zone(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "raw"))


def test_ingest_maps_columns_by_name_and_quarantines_malformed_lines(
    spark, tmp_path, zone
):
    folder = write_files(tmp_path / "in box", FILES)
    for _ in range(2):
        row_counts = ingest(manual_deliveries(folder, folder), zone)
    expected_counts = {
        "employee_master": 0,
        "payroll": 3,
        "agency_master": 1,
        "title_master": 0,
    }
    assert row_counts == expected_counts | {QUARANTINE_TABLE: 3, MANIFEST_TABLE: 4}

    columns = [
        "file_name",
        "line_no",
        "fiscal_year",
        "employee_id",
        "last_name",
        "regular_gross_paid",
        "extra_columns",
    ]
    assert [
        tuple(row)
        for row in zone.read("payroll").orderBy("record_id").select(columns).collect()
    ] == [
        ("payroll_2020.csv", 2, 2020, "007", ' O"HARA, JR ', Decimal("1.5"), None),
        ("payroll_2020.csv", 4, 1998, "8", None, None, None),
        ("payroll_2021.csv", 2, None, None, None, 4, {"PayPeriod": "1/2/2021"}),
    ]
    assert sorted_rows(
        zone.read(QUARANTINE_TABLE).select("line_no", "reason", "bad_column")
    ) == [
        (5, "bad_number", "RegularGrossPaid"),
        (6, "broken_quotes", None),
        (7, "too_many_cells", None),
    ]
    assert was_delivered(zone, EMPLOYEE) and not was_delivered(zone, TITLE)
    report_df = pay_by_agency_title(spark, zone.root).select(
        "agency_name", "records", "regular_gross_paid"
    )
    assert sorted_rows(report_df) == [("PARKS", 3, Decimal("5.5"))]


def test_missing_required_dataset_fails_before_any_write(tmp_path, zone):
    folder = write_files(
        tmp_path / "in",
        {name: FILES[name] for name in FILES if name != "AgencyMaster.csv"},
    )
    with pytest.raises(FileNotFoundError, match="agency"):
        ingest(manual_deliveries(folder, folder), zone)
    assert not (tmp_path / "raw").exists()


def test_prefix_without_files_is_logged_and_truncates_table(tmp_path, zone, caplog):
    populated_folder = write_files(
        tmp_path / "full", {"raw_TitleMaster.txt": ["TitleCode", "1"]}
    )
    assert (
        ingest(uploaded_deliveries(populated_folder, populated_folder), zone)[
            "title_master"
        ]
        == 1
    )
    empty_folder = write_files(tmp_path / "empty", {})
    ingest(uploaded_deliveries(empty_folder, empty_folder), zone)
    assert "No title file matches" in caplog.text
    assert zone.read("title_master").select(*TITLE_COLUMNS).isEmpty()


def test_line_numbers_are_preserved_across_splits_and_chunks(
    spark, tmp_path, zone, configure
):
    files = {
        name: [
            "LastName,EmployeeID",
            *("" if n % 17 == 0 else f"{'X' * (n % 40)},{n}" for n in range(2, 1200)),
        ]
        for name in ("EmpMaster b.csv", "EmpMaster.csv", "EmpMaster%20a.csv")
    }
    lines_df = read_raw(
        spark,
        build_archive_rows(tmp_path / "tables", csv_lines=archive_rows(files)[::-1]),
        "csv_lines",
    )
    folder = UnpackedFolder(str(tmp_path / "in"))
    line_count = folder.unpack(lines_df, lines_per_piece=100)
    (first_chunk,) = tmp_path.glob("in/*EmpMaster~2Ecsv/piece=0/part-*")
    assert first_chunk.read_text().splitlines() == files["EmpMaster.csv"][:100]
    assert len(list(tmp_path.glob("in/*/piece=11/part-*"))) == 3

    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.files.maxPartitionNum", 7)
    ingest(
        [DatasetSource(EMPLOYEE, folder, "EmpMaster*.csv", expected_lines=line_count)],
        zone,
    )
    ingested_rows = (
        zone.read("employee_master")
        .orderBy("row_id")
        .select("file_name", "line_no", "employee_id")
        .collect()
    )
    assert list(map(tuple, ingested_rows)) == [
        (name, n, str(n)) for name in sorted(files) for n in range(2, 1200) if n % 17
    ]


def test_totals_are_unaffected_by_archived_file_name_or_length(spark, tmp_path):
    suffixes = [
        "/_b.csv",
        "/.c/d.csv",
        "_a.csv.piece-1",
        "_2021-01-01T10:00.csv",
        "_b.gz",
        "._COPYING_",
    ]
    suffixes += [
        "/../../up.csv",
        "_ é~7E%41+*[x]{y}?\\😀\n.csv",
        "/piece=3/name_0=-x",
        "_" + "é" * 150 + ".csv",
    ]
    files = {
        "notes 10:00.txt": ["RegularGrossPaid", "1000"],
        "payroll_x.csv.piece-1": ["RegularGrossPaid", "1000"],
    }
    for prefix in ("raw_Payroll", "payroll"):
        files[f"{prefix}_a.csv"] = [
            "FiscalYear,AgencyID,TitleCode,RegularGrossPaid",
            "2020,1,2,4",
            "2020,1,2,6",
        ]
        for suffix in suffixes:
            files[prefix + suffix] = [
                "RegularGrossPaid,TitleCode,AgencyID,FiscalYear",
                "5,2,1,2021",
            ]
    # The gap in line numbers forces a file to be split into multiple chunks.
    lines = [
        line | {"line_no": {3: 2_000_000}.get(line["line_no"], line["line_no"])}
        for line in archive_rows(files)
    ]
    lookup_tables = {
        "csv_lookup_lines": archive_rows({"AgencyMaster.csv": ["AgencyID"]})
    }
    data_dir = build_archive_rows(
        tmp_path,
        csv_lines=lines + archive_rows({"EmpMaster.csv": ["EmployeeID"]}),
        **lookup_tables,
    )

    landed_df = (
        land_raw_files(spark, data_dir)
        .filter("dataset = 'payroll'")
        .select("file_name", "gross_paid")
    )
    assert dict(landed_df.collect()) == {"payroll_a.csv": 10} | {
        f"payroll{suffixes[n]}": 5 for n in (3, 7, 9)
    }
    streamed_df = stream_ingest_files(spark, data_dir).select("file_name", "gross_paid")
    assert dict(streamed_df.collect()) == {"raw_Payroll_a.csv": 10} | {
        f"raw_Payroll{suffix}": 5 for suffix in suffixes
    }
    consolidated_df = consolidate_raw_files(spark, data_dir).filter(
        "column_name = 'regular_gross_paid'"
    )
    assert sorted_rows(consolidated_df.select("file_count", "row_count", "total")) == [
        (11, 12, 60)
    ]
    assert sorted_rows(
        run_etl_end_to_end(spark, data_dir).select("regular_gross_paid")
    ) == [(60,)]


def test_standalone_file_is_not_treated_as_chunk_of_another_file(tmp_path, zone):
    files = {
        "Emp.csv": ["EmployeeID,LastName", "1,ASH"],
        "Emp.csv.piece-1": ["LastName,EmployeeID", "OAK,2"],
    }
    ingest(
        [DatasetSource(EMPLOYEE, write_files(tmp_path / "in [1] {a}", files), "Emp**")],
        zone,
    )
    assert sorted_rows(
        zone.read("employee_master").select("employee_id", "last_name")
    ) == [("1", "ASH"), ("2", "OAK")]


@pytest.mark.parametrize(
    ("pattern", "hidden"),
    [
        ("Emp**", ["Emp/_b.csv", "Emp/x/.y/c.csv"]),
        ("*.csv", ["_d.csv"]),
        ("_*", ["_d.csv"]),
        ("Emp/*", ["Emp/_b.csv"]),
    ],
)
def test_hidden_files_ignored_by_spark_are_reported(
    spark, tmp_path, zone, pattern, hidden
):
    file_names = ["Emp.csv", "Emp/_b.csv", "Emp/x/.y/c.csv", "_d.csv", "other/_e.csv"]
    folder = write_files(
        tmp_path / "in",
        dict.fromkeys(file_names, ["EmployeeID", "1"]) | {"Emp/_SUCCESS": []},
    )
    assert folder.hidden_files(spark, pattern) == hidden
    with pytest.raises(HiddenFilesError, match=hidden[0]):
        ingest([DatasetSource(EMPLOYEE, folder, pattern)], zone)
    assert not (tmp_path / "raw").exists()


def test_scan_lists_only_files_matching_prefix(spark, tmp_path):
    folder = write_files(
        tmp_path, {"Emp/a.csv": ["x"], "Emp.bak": ["x"], "zones/raw/part-0": ["x"]}
    )
    input_files = folder.scan(spark, "Emp**.csv", "employee").lines.inputFiles()
    assert sorted(path.rpartition("/")[2] for path in input_files) == [
        "Emp.bak",
        "a.csv",
    ]


def test_fewer_lines_than_expected_fail_before_any_write(tmp_path, zone):
    folder = write_files(tmp_path / "in", {"Emp.csv": ["EmployeeID", "", "1"]})
    with pytest.raises(ReconciliationError, match="2 lines instead of 3"):
        ingest([DatasetSource(EMPLOYEE, folder, "Emp*", expected_lines=3)], zone)
    assert not (tmp_path / "raw").exists()


def test_ingest_strips_crlf_and_byte_order_mark(tmp_path, zone):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "EmpMaster.csv").write_bytes(
        "EmployeeID,LastName\r\n1,ASH\r\n2,OAK".encode("utf-8-sig")
    )
    ingest(
        [DatasetSource(EMPLOYEE, TextFolder(str(tmp_path / "in")), "EmpMaster*.csv")],
        zone,
    )
    assert sorted_rows(
        zone.read("employee_master").select("employee_id", "last_name")
    ) == [("1", "ASH"), ("2", "OAK")]


def test_million_character_field_is_not_truncated(tmp_path, zone):
    long_name = '"A", ' * 200_000
    quoted_field = '"' + long_name.replace('"', '""') + '"'
    folder = write_files(
        tmp_path / "in",
        {
            "EmpMaster.csv": [
                "EmployeeID,LastName",
                f"1,{quoted_field}",
                f"2,{quoted_field[:-1]}",
            ]
        },
    )
    ingest([DatasetSource(EMPLOYEE, folder, "EmpMaster*.csv")], zone)
    assert sorted_rows(zone.read("employee_master").select("last_name")) == [
        (long_name,)
    ]
    assert sorted_rows(zone.read(QUARANTINE_TABLE).select("line_no", "reason")) == [
        (3, "broken_quotes")
    ]


def test_unpack_prevents_path_traversal(spark, tmp_path):
    data_dir = build_archive_rows(
        tmp_path / "tables", csv_lines=archive_rows({"../escaped.csv": ["x"]})
    )
    UnpackedFolder(str(tmp_path / "in")).unpack(read_raw(spark, data_dir, "csv_lines"))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "tables"]


def test_lines_join_to_headers_when_index_is_too_large_to_broadcast(
    tmp_path, zone, configure, monkeypatch
):
    folder = write_files(
        tmp_path / "in", {"EmpMaster.csv": ["EmployeeID", *map(str, range(2, 3000))]}
    )
    monkeypatch.setattr("starmart.sources.csv_lines.MAX_INDEX_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    ingest([DatasetSource(EMPLOYEE, folder, "EmpMaster*.csv")], zone)
    ingested_df = zone.read("employee_master").select("line_no", "employee_id")
    assert sorted_rows(ingested_df) == [(n, str(n)) for n in range(2, 3000)]


def test_file_modified_between_passes_fails_reconciliation(tmp_path, zone, monkeypatch):
    folder = write_files(tmp_path / "in", {"EmpMaster.csv": ["EmployeeID", "1", "2"]})
    original_from_scans = CsvFiles.from_scans

    def index_then_modify_file(scans):
        csv_files = original_from_scans(scans)
        write_files(tmp_path / "in", {"EmpMaster.csv": ["EmployeeID", "123"]})
        return csv_files

    monkeypatch.setattr(CsvFiles, "from_scans", index_then_modify_file)
    with pytest.raises(ReconciliationError, match="2 lines, but 1"):
        ingest([DatasetSource(EMPLOYEE, folder, "EmpMaster*.csv")], zone)


def test_schema_inference_unions_files_and_widens_types(spark, tmp_path):
    files = {
        "a.csv": ["id,rate,Note,blank", "1,2,007,", '2,NA,"x, ""y""",', '3,"4'],
        "b.csv": ["rate,note,id,,id", "2.5,z,-4,5,six"],
    }
    data_dir = build_archive_rows(tmp_path, csv_lines=archive_rows(files))
    result_df = read_files_without_schema(spark, data_dir, pattern="*.csv")
    expected_types = {
        "id": "bigint",
        "rate": "double",
        "Note": "string",
        "blank": "string",
        "note_": "string",
    }
    assert result_df.dtypes[4:] == [*expected_types.items(), ("unnamed", "bigint")]
    assert sorted_rows(result_df) == [
        ("a.csv", 2, None, None, 1, 2.0, "007", None, None, None),
        ("a.csv", 3, None, None, 2, None, 'x, "y"', None, None, None),
        ("a.csv", 4, "broken_quotes", '3,"4', *[None] * 6),
        ("b.csv", 2, None, None, -4, 2.5, None, None, "z", 5),
    ]


def test_schema_inference_preserves_precision_and_extra_columns(spark, tmp_path):
    files = {
        "raw_Payroll.txt": [
            "a,b,c,d,e",
            "1234567890123456781,123456789012345678,123456789012345678,x,y",
        ]
    }
    files["payroll_1.csv"] = ["e,a,b", "z,1234567890123456782,0.5"]
    result_df = read_files_without_schema(
        spark,
        build_archive_rows(tmp_path, csv_lines=archive_rows(files)),
        max_columns=4,
    )
    assert result_df.columns[4:] == ["e", "a", "b", "c", "further_columns"]
    assert [row[4:] for row in sorted(result_df.collect())] == [
        ("z", "1234567890123456782", "0.5", None, {}),
        (
            "y",
            "1234567890123456781",
            "123456789012345678",
            123456789012345678,
            {"d": "x"},
        ),
    ]


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_read_without_schema_matches_csv_module(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    archive = run_sql(
        data_dir,
        r"FROM csv_lines WHERE file_name SIMILAR TO 'payroll_[^/]*\.csv|raw_Payroll.*'",
    )
    lines = {(name, number): text for name, number, text in sorted_rows(archive)}
    headers = {
        name: text.split(",") for (name, number), text in lines.items() if number == 1
    }
    column_names = list(
        dict.fromkeys(name for header in headers.values() for name in header)
    )

    actual_rows = sorted_rows(read_files_without_schema(spark, data_dir))
    assert [row[:2] for row in actual_rows] == [
        line_key for line_key, text in lines.items() if text and line_key[1] > 1
    ]
    for file_name, line_no, parse_error, line_text, *values in actual_rows:
        assert line_text == (lines[file_name, line_no] if parse_error else None)
        fields = [] if parse_error else next(csv.reader([lines[file_name, line_no]]))
        fields_by_name = dict(reversed(list(zip(headers[file_name], fields))))
        for name, value in zip(column_names, values, strict=True):
            field = fields_by_name.get(name, "")
            assert value == (None if field in NULL_TOKENS else type(value)(field))
