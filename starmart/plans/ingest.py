"""Ingest folders of source CSV files into four typed raw tables.

No cleaning is applied. Valid lines are loaded with their padding and duplicates, and invalid lines
are quarantined for the sender to review. Rows are numbered in file and line order, so the resulting
zone can be passed as ``data_dir`` to any job in this package.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from starmart.concurrency import map_concurrently, run_concurrently
from starmart.functions.aggregates import total
from starmart.functions.dates import parse_date
from starmart.functions.predicates import any_of
from starmart.jobs import job
from starmart.operators.compare import (
    ReconciliationError,
    compute_control_totals,
    union_by_name,
)
from starmart.schemas import (
    AGENCY_COLUMNS,
    EMPLOYEE_COLUMNS,
    HEADERS,
    PAY_RECORD_COLUMNS,
    TITLE_COLUMNS,
    schema_of,
)
from starmart.scratch import materialize, new_scratch_path, short_lived_scratch
from starmart.sources.archive import UnpackedFolder
from starmart.sources.csv_lines import (
    CsvFiles,
    parse_valid_records,
    text_under,
    parse_lines,
)
from starmart.sources.inference import MAX_COLUMNS, union_files_by_name
from starmart.sources.raw import read_raw
from starmart.sources.stores import TableStore, open_zone
from starmart.sources.text_files import Scan, TextFolder, name_matches, stable_splits

logger = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantined_lines"
QUARANTINE_SCHEMA = schema_of(
    dataset=StringType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
    reason=StringType(),
    bad_column=StringType(),
)
MANIFEST_TABLE = "ingested_files"
MANIFEST_SCHEMA = schema_of(
    dataset=StringType(),
    file_name=StringType(),
    data_lines=LongType(),
    header_names=ArrayType(StringType()),
)

# Each batch gets its own ID range, so record IDs increase in load order.
IDS_PER_BATCH = 2**40

# Tables holding the archived lines of the delivery folder and the code list folder.
ARCHIVE_TABLES = ("csv_lines", "csv_lookup_lines")


@dataclass(frozen=True)
class Dataset:
    """A type of source file and its target raw table."""

    name: str
    table: str
    columns: tuple[str, ...]
    # Name of the row number column, ordered by file name and then line number.
    row_number: str = "row_id"

    @property
    def schema(self) -> StructType:
        """The schema of the DataFrame returned by :meth:`records`."""
        lineage_types = {
            "file_name": StringType(),
            "line_no": LongType(),
            "received_at": TimestampType(),
        }
        data_schema = schema_of(
            *self.columns, extra_columns=MapType(StringType(), StringType())
        )
        return StructType(
            [*schema_of(**{self.row_number: LongType()}, **lineage_types), *data_schema]
        )

    def parse(self, csv_files: CsvFiles, id_offset: int = 0) -> DataFrame:
        """Parse this dataset's lines into raw table rows, populating ``fault`` for invalid lines."""
        validated_df = csv_files.of_source(self.name).checked()
        row_id = (col("sequence") + id_offset).alias(self.row_number)
        fault = when(
            isnotnull("reason"), struct("line_text", "reason", "bad_column")
        ).alias("fault")
        return parse_lines(
            validated_df,
            self.columns,
            fault,
            row_id,
            "file_name",
            "line_no",
            "received_at",
        )

    def records(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid parsed rows."""
        return parsed_df.filter(isnull("fault.reason")).drop("fault")

    def quarantined(self, parsed_df: DataFrame) -> DataFrame:
        """Return the invalid parsed rows in the quarantine table's schema."""
        invalid_df = parsed_df.filter(isnotnull("fault.reason"))
        return invalid_df.select(
            lit(self.name).alias("dataset"), "file_name", "line_no", "fault.*"
        )


EMPLOYEE = Dataset("employee", "employee_master", EMPLOYEE_COLUMNS)
PAYROLL = Dataset("payroll", "payroll", PAY_RECORD_COLUMNS, row_number="record_id")
AGENCY = Dataset("agency", "agency_master", AGENCY_COLUMNS)
TITLE = Dataset("title", "title_master", TITLE_COLUMNS)

# File name patterns for manually delivered files and for uploaded files.
MANUAL_PATTERNS = {
    EMPLOYEE: "EmpMaster*.csv",
    PAYROLL: "payroll_*.csv",
    AGENCY: "AgencyMaster.csv",
    TITLE: "TitleMaster.csv",
}
UPLOAD_PATTERNS = {
    EMPLOYEE: "raw_EmpMaster**",
    PAYROLL: "raw_Payroll**",
    AGENCY: "raw_AgencyMaster**",
    TITLE: "raw_TitleMaster**",
}
PAYROLL_PATTERNS = (MANUAL_PATTERNS[PAYROLL], UPLOAD_PATTERNS[PAYROLL])


@dataclass(frozen=True)
class DatasetSource:
    """The location of a dataset's files, and whether at least one file is required."""

    dataset: Dataset
    folder: TextFolder
    pattern: str
    required: bool = True
    # Expected non-empty line count across all files, including headers, if the sender provides one.
    expected_lines: int | None = None

    def require_visible(self, spark: SparkSession) -> None:
        if hidden_files := self.folder.hidden_files(spark, self.pattern):
            raise HiddenFilesError(
                f"Spark cannot see {', '.join(hidden_files)} in {self.folder.path}. Rename or move them."
            )


class HiddenFilesError(RuntimeError):
    """Raised when source files have names that Spark treats as hidden and would silently skip."""


def manual_deliveries(
    folder: TextFolder, code_list_folder: TextFolder
) -> list[DatasetSource]:
    """Return sources for manually delivered files. Only titles are optional, as pay records also name them."""
    return [
        DatasetSource(
            dataset,
            code_list_folder if dataset in (AGENCY, TITLE) else folder,
            pattern,
            dataset != TITLE,
        )
        for dataset, pattern in MANUAL_PATTERNS.items()
    ]


def uploaded_deliveries(
    folder: TextFolder, code_list_folder: TextFolder
) -> list[DatasetSource]:
    """Return sources for uploaded files, matched by prefix regardless of extension. All are optional."""
    return [
        DatasetSource(
            dataset,
            code_list_folder if dataset in (AGENCY, TITLE) else folder,
            pattern,
            required=False,
        )
        for dataset, pattern in UPLOAD_PATTERNS.items()
    ]


def ingest(sources: Sequence[DatasetSource], zone: TableStore) -> dict[str, int]:
    """Overwrite each dataset's table in ``zone`` from its source files and return row counts per table.

    Invalid lines go to ``quarantined_lines`` and the file manifest to ``ingested_files``. The run fails
    before writing to the zone if a required dataset has no files, a file is hidden, or a line count differs
    from the expected count. It also fails if the loaded and quarantined counts do not reconcile with the
    input, for example when a file changes while being read. Each line is parsed once.
    """
    spark = zone.spark
    with short_lived_scratch(spark), stable_splits(spark):
        csv_files = CsvFiles.from_scans(
            map_concurrently(spark, sources, lambda source: _scan_source(spark, source))
        )
        line_counts = (
            csv_files.files.groupBy("source")
            .sum("filled_lines", "data_lines")
            .collect()
        )
        _validate_line_counts(
            sources, {name: non_empty_lines for name, non_empty_lines, _ in line_counts}
        )

        def load_source(source: DatasetSource) -> tuple[int, DataFrame]:
            dataset = source.dataset
            parsed_df = materialize(source.dataset.parse(csv_files))
            return zone.replace(
                dataset.table, dataset.records(parsed_df)
            ), dataset.quarantined(parsed_df)

        load_tasks = (partial(load_source, source) for source in sources)
        *results, file_count = run_concurrently(
            spark,
            *load_tasks,
            lambda: zone.replace(MANIFEST_TABLE, _build_manifest(csv_files)),
        )
        row_counts = {
            source.dataset.table: row_count
            for source, (row_count, _) in zip(sources, results)
        }
        row_counts[QUARANTINE_TABLE] = zone.replace(
            QUARANTINE_TABLE, union_by_name(invalid_df for _, invalid_df in results)
        )

    input_count = sum(data_lines for _, _, data_lines in line_counts)
    output_count = sum(row_counts.values())
    if input_count != output_count:
        raise ReconciliationError(
            f"The files had {input_count} lines, but {output_count} were landed or quarantined."
        )
    return row_counts | {MANIFEST_TABLE: file_count}


def was_delivered(zone: TableStore, dataset: Dataset) -> bool:
    """Return whether the last ingest into ``zone`` found a file for the dataset, even a header-only one."""
    return (
        not zone.read(MANIFEST_TABLE).filter(col("dataset") == dataset.name).isEmpty()
    )


def find_undeclared_headers(zone: TableStore) -> dict[str, list[str]]:
    """Return the undeclared header names that the last ingest found for each master table."""
    headers_df = zone.read(MANIFEST_TABLE, MANIFEST_SCHEMA).select(
        "dataset", explode("header_names").alias("header")
    )
    header_rows = (
        headers_df.filter(col("dataset") != PAYROLL.name)
        .distinct()
        .orderBy("header")
        .collect()
    )
    return {
        master.table: [
            header
            for name, header in header_rows
            if name == master.name and header not in map(HEADERS.get, master.columns)
        ]
        for master in (EMPLOYEE, AGENCY, TITLE)
    }


@contextmanager
def restored(
    spark: SparkSession,
    data_dir: str,
    deliveries_in: Callable[[TextFolder, TextFolder], list[DatasetSource]],
) -> Iterator[list[DatasetSource]]:
    """Yield sources backed by temporary files restored from the archive tables in ``data_dir``.

    Each source's expected line count comes from the archive, so an ingest cannot silently drop a file.
    """

    def restore_source(source: DatasetSource) -> DatasetSource:
        folder = UnpackedFolder(new_scratch_path(spark, source.dataset.name))
        line_count = folder.unpack(
            read_archived_lines(
                spark, data_dir, [source.pattern], archive=source.folder.path
            )
        )
        return replace(source, folder=folder, expected_lines=line_count)

    with short_lived_scratch(spark):
        yield map_concurrently(
            spark, deliveries_in(*map(TextFolder, ARCHIVE_TABLES)), restore_source
        )


def read_archived_lines(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str],
    archive: str = "csv_lines",
) -> DataFrame:
    """Read the lines of archived files whose names match any of the patterns."""
    conditions = (name_matches(col("file_name"), pattern) for pattern in patterns)
    return read_raw(spark, data_dir, archive).filter(any_of(conditions))


@job
def land_raw_files(
    spark: SparkSession, data_dir: str, *, raw_dir: str | None = None
) -> DataFrame:
    """Load the archived manual deliveries into the raw zone and return load statistics per file.

    ``rows_landed`` and ``bad_lines`` sum to the file's non-empty line count, excluding the header.
    For files that are not archived, call :func:`ingest` with :func:`manual_deliveries`.
    """
    zone = open_zone(spark, raw_dir)
    with restored(spark, data_dir, manual_deliveries) as sources:
        ingest(sources, zone)

    def compute_row_metrics(dataset: Dataset) -> DataFrame:
        return zone.read(dataset.table).select(
            lit(dataset.name).alias("dataset"),
            "file_name",
            sum(isnull(name).cast("int") for name in dataset.columns).alias(
                "null_cells"
            ),
            *(["regular_gross_paid"] if dataset == PAYROLL else []),
        )

    quarantined_df = zone.read(QUARANTINE_TABLE).select(
        "dataset", "file_name", "reason"
    )
    combined_df = union_by_name(
        [
            zone.read(MANIFEST_TABLE),
            quarantined_df,
            *map_concurrently(spark, MANUAL_PATTERNS, compute_row_metrics),
        ]
    )
    return combined_df.groupBy("dataset", "file_name").agg(
        count("null_cells").alias("rows_landed"),
        count("reason").alias("bad_lines"),
        zeroifnull(F.sum("null_cells")).alias("null_cells"),
        total("regular_gross_paid").alias("gross_paid"),
    )


@job
def consolidate_raw_files(
    spark: SparkSession, data_dir: str, *, processed_dir: str | None = None
) -> DataFrame:
    """Compact the archived uploads into one table per dataset and return control totals per column.

    For files that are not archived, call :func:`ingest` with :func:`uploaded_deliveries`.
    """
    zone = open_zone(spark, processed_dir)
    with restored(spark, data_dir, uploaded_deliveries) as sources:
        ingest(sources, zone)
    file_counts = dict(zone.read(MANIFEST_TABLE).groupBy("dataset").count().collect())

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        return compute_control_totals(
            zone.read(dataset.table, schema_of(*dataset.columns))
        ).withColumns(
            {
                "dataset": lit(dataset.name),
                "file_count": lit(file_counts.get(dataset.name, 0)).cast("bigint"),
            }
        )

    report_df = union_by_name(
        map_concurrently(spark, UPLOAD_PATTERNS, summarize_dataset)
    )
    return report_df.select(
        "dataset", "column_name", "file_count", "row_count", "filled", "total"
    )


@job
def read_payroll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of all archived payroll files as typed rows with file name and line number."""
    lines_df = read_archived_lines(spark, data_dir, PAYROLL_PATTERNS)
    if lines_df.isEmpty():
        raise FileNotFoundError(f"The archive in {data_dir} holds no payroll file.")
    validated_df = CsvFiles.from_archive(lines_df).checked()
    return parse_valid_records(
        validated_df, PAY_RECORD_COLUMNS, "file_name", "line_no"
    ).drop("extra_columns")


@job
def read_files_without_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Union archived CSV files by header name, inferring column types from all values.

    Intended for exploring a dataset that has no declared schema yet. Reads all payroll files if no
    ``pattern`` is given. No lines are dropped, and no text or numeric precision is lost.
    """
    lines_df = read_archived_lines(
        spark, data_dir, [pattern] if pattern else PAYROLL_PATTERNS
    )
    return union_files_by_name(CsvFiles.from_archive(lines_df), max_columns)


@job
def year_from_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported fiscal year with the calendar year of ``PayPeriod``, which only some files have."""
    validated_df = CsvFiles.from_archive(
        read_archived_lines(spark, data_dir, PAYROLL_PATTERNS)
    ).checked()
    records_df = parse_valid_records(
        validated_df,
        ["fiscal_year", "regular_gross_paid"],
        text_under("PayPeriod").alias("period"),
    )
    return records_df.groupBy(
        "fiscal_year", year(parse_date("period")).alias("derived_year")
    ).agg(count("*").alias("records"), total("regular_gross_paid").alias("gross_paid"))


def _scan_source(spark: SparkSession, source: DatasetSource) -> Scan:
    source.require_visible(spark)
    return source.folder.scan(spark, source.pattern, source.dataset.name)


def _build_manifest(csv_files: CsvFiles) -> DataFrame:
    return csv_files.files.withColumnRenamed("source", "dataset").select(
        *MANIFEST_SCHEMA.names
    )


def _validate_line_counts(
    sources: Sequence[DatasetSource], line_counts: Mapping[str, int]
) -> None:
    for source in sources:
        name = source.dataset.name
        if source.expected_lines not in (
            None,
            actual_lines := line_counts.get(name, 0),
        ):
            raise ReconciliationError(
                f"The {name} files have {actual_lines} lines instead of {source.expected_lines}."
            )
        if name not in line_counts:
            message = (
                f"No {name} file matches {source.pattern} in {source.folder.path}."
            )
            if source.required:
                raise FileNotFoundError(message)
            logger.warning("%s Its table will be empty.", message)
