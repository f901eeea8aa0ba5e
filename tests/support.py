"""Helpers for building small tables and for comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schemas import RAW_TABLE_SCHEMAS
from starmart.scratch import SHARED_FOLDER_SETTING
from starmart.session import build_session
from starmart.sources.text_files import TextFolder

SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in RAW_TABLE_SCHEMAS.items()
} | {
    "lineitem": pa.schema(
        {
            "l_suppkey": pa.int64(),
            "l_partkey": pa.int64(),
            "l_quantity": pa.float64(),
            "l_extendedprice": pa.float64(),
        }
    ),
    "supplier": pa.schema({"s_suppkey": pa.int64(), "s_name": pa.string()}),
    "part": pa.schema({"p_partkey": pa.int64(), "p_name": pa.string()}),
}


def start_session(folder: Path) -> SparkSession:
    """Start a local session that stores its files in ``folder``, with a non-UTC time zone to expose UTC assumptions."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    if spark.conf.get(SHARED_FOLDER_SETTING, None) is None:
        spark.sparkContext.setCheckpointDir(str(folder / "shared"))
    return spark


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def build_archive_rows(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``folder`` as Parquet and return its path. Omitted tables are written empty.

    Missing columns default to null, except for sequential row ids, the file name and the received/issued timestamps.
    """
    folder.mkdir(parents=True, exist_ok=True)
    default_timestamp = parse_utc_timestamp("2020-08-01")
    for name, schema in SCHEMAS.items():
        decimal_columns = [
            field.name for field in schema if pa.types.is_decimal(field.type)
        ]
        rows = []
        for row_id, overrides in enumerate(tables.get(name, ()), 1):
            row = dict.fromkeys(("record_id", "row_id", "resend_id"), row_id)
            row |= {
                "file_name": "payroll.csv",
                "received_at": default_timestamp,
                "issued_at": default_timestamp,
            } | dict(overrides)
            rows.append(
                row
                | {
                    column: Decimal(str(row[column]))
                    for column in decimal_columns
                    if row.get(column) is not None
                }
            )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def pay_records(columns: str, *rows: tuple) -> list[dict]:
    """Build pay records from values for the named columns, defaulting to the same employee, agency, title and year."""
    defaults = {
        "employee_id": "1",
        "agency_id": 1,
        "title_code": 1,
        "fiscal_year": 2020,
        "pay_basis": "YEARLY",
    }
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def archive_rows(files: Mapping[str, list[str]]) -> list[dict]:
    """Convert the given files to line archive rows, one per line."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_files(folder: Path, files: Mapping[str, list[str]]) -> TextFolder:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return TextFolder(str(folder))


def get_data_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Return the modification time of each data file under ``folder``, to check which files a job left unchanged."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*")
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with nulls first. Floating-point columns only break ties."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in column_order
        ],
    )


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, including duplicates, within floating-point tolerance."""
    assert actual.columns == expected.column_names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
