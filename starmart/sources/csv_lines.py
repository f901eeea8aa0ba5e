"""Parse source CSV files using each file's own header, and validate them line by line.

Spark's CSV reader applies one schema to all files by position, so it would silently swap the
columns of a reordered file, and it repairs malformed quoting instead of reporting it. This module
joins each line to its file's header and splits it with Spark's string functions. The query plan is
the same for any number of files and headers, and the lines are not shuffled.

Format: the first line is the header; for duplicate names, the first occurrence is used. Every later
non-empty line is one record. A cell either contains no commas or quotes, or is fully quoted with
inner quotes doubled. Missing trailing cells and null tokens are read as null.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_position,
    bit_count,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    min_by,
    regexp_extract_all,
    reverse,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from starmart.operators.compare import union_by_name
from starmart.operators.evaluation import select_once
from starmart.operators.joins import lookup
from starmart.schemas import SOURCE_COLUMNS, SourceColumn
from starmart.scratch import materialize
from starmart.sources.csv_tables import null_if_token
from starmart.sources.text_files import (
    SPLIT_KEYS,
    Scan,
    index_splits,
    with_line_counter,
)

FILE_KEYS = ("source", "file_name")
_FILE_COLUMNS = (*FILE_KEYS, "header_names", "filled_lines", "data_lines")
_LINE_COLUMNS = (
    *FILE_KEYS,
    "line_no",
    "line_text",
    "header_names",
    "indexes",
    "present",
)

# Broadcast the file or split index up to this on-disk size, which corresponds to about 100 TB of input text.
MAX_INDEX_BYTES = 32 * 2**20

# Atomic groups and possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_PLAIN_TEXT = r'(?>[^",]*)'
_QUOTED_TEXT = r'(?>[^"]*(?:""[^"]*)*+)'
_CELL = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_WELL_QUOTED_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
# Capture group 2 is the cell without its enclosing quotes.
_CELL_WITH_DELIMITER = rf'("?+)((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})\1,'

_NUMERIC_COLUMNS = tuple(
    column for column in SOURCE_COLUMNS if isinstance(column.type, NumericType)
)


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files. The ``source`` column distinguishes files from different directories or datasets."""

    # One row per file, including header-only files.
    files: DataFrame
    # One row per non-empty data line.
    lines: DataFrame

    @classmethod
    def from_archive(cls, lines_df: DataFrame) -> Self:
        """Read the files of a line archive in place. Unioned archives need a ``source`` column."""
        lines_df = _with_source(lines_df)
        files_df = materialize(summarize_archived_files(lines_df))
        data_df = _join_index(lines_df, files_df, FILE_KEYS).filter(
            col("line_no") > col("header_no")
        )
        return cls(files_df.select(*_FILE_COLUMNS), data_df.select(*_LINE_COLUMNS))

    @classmethod
    def from_scans(cls, scans: Sequence[Scan]) -> Self:
        """Read the files found by ``scans``. Their lines also include ``sequence`` and ``received_at``.

        The files are read eagerly, and again whenever the lines are evaluated. Do both within ``stable_splits``.
        """
        lines_df = union_by_name(with_line_counter(scan.lines) for scan in scans)
        splits_df = materialize(_with_column_positions(index_splits(lines_df, scans)))
        line_counter = col("tick")
        numbered_df = _join_index(lines_df, splits_df, SPLIT_KEYS).withColumns(
            {
                "line_no": line_counter + col("line_no_base"),
                "sequence": line_counter + col("sequence_base"),
            }
        )
        data_df = numbered_df.filter(col("line_no") > 1).select(
            *_LINE_COLUMNS, "sequence", "received_at"
        )
        return cls(splits_df.filter("opens_file").select(*_FILE_COLUMNS), data_df)

    def of_source(self, source: str) -> Self:
        """Filter to the files of one source. Other sources are not read."""
        matches_source = col("source") == source
        return replace(
            self,
            files=self.files.filter(matches_source),
            lines=self.lines.filter(matches_source),
        )

    def split(self) -> DataFrame:
        """Split each line into raw ``cells``, setting ``shape_fault`` for malformed quoting or too many cells."""
        line = col("line_text")
        quoted_cells = regexp_extract_all(
            concat(line, lit(",")), lit(_CELL_WITH_DELIMITER), 2
        )
        cells = when(~line.contains('"'), F.split(line, ",")).when(
            line.rlike(_WELL_QUOTED_LINE), quoted_cells
        )
        has_extra_cells = size("cells") > size("header_names")
        parse_error = when(isnull("cells"), "broken_quotes").when(
            has_extra_cells, "too_many_cells"
        )
        return select_once(self.lines, "*", cells.alias("cells")).withColumn(
            "shape_fault", parse_error
        )

    def checked(self) -> DataFrame:
        """Split and validate the lines, setting ``reason`` for invalid lines and ``bad_column`` for invalid numbers."""
        return (
            self.split()
            .transform(
                select_once,
                "*",
                *(
                    _extract_cell(column).alias(column.name)
                    for column in _NUMERIC_COLUMNS
                ),
            )
            .transform(
                select_once, "*", _first_invalid_numeric_header().alias("bad_column")
            )
            .withColumn(
                "reason",
                coalesce("shape_fault", when(isnotnull("bad_column"), "bad_number")),
            )
        )


def summarize_archived_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file in a line archive, with its ``header_names`` and ``data_lines`` count."""
    lines_by_file = _with_source(lines_df).groupBy(*FILE_KEYS)
    return _with_column_positions(
        lines_by_file.agg(
            F.min("line_no").alias("header_no"),
            min_by("line_text", "line_no").alias("first_line"),
            count_if(col("line_text") != "").alias("filled_lines"),
        )
    )


def parse_valid_records(
    validated_df: DataFrame, column_names: Sequence[str], *metadata: Column | str
) -> DataFrame:
    """Parse only the valid lines with :func:`parse_lines`."""
    return parse_lines(validated_df.filter(isnull("reason")), column_names, *metadata)


def parse_lines(
    validated_df: DataFrame, column_names: Sequence[str], *metadata: Column | str
) -> DataFrame:
    """Parse lines into rows with the ``metadata`` columns, the typed ``column_names`` and ``extra_columns``.

    ``extra_columns`` maps each remaining header name to its string value, and is null if there are none.
    Values parsed from an invalid line are undefined.
    """
    columns_by_name = {column.name: column for column in SOURCE_COLUMNS}
    columns = [columns_by_name[name] for name in column_names]
    raw_values = (
        c.name if c in _NUMERIC_COLUMNS else _extract_cell(c).alias(c.name)
        for c in columns
    )
    column_mask = sum(2 ** SOURCE_COLUMNS.index(column) for column in columns)
    has_extra_columns = size("header_names") > bit_count(
        col("present").bitwiseAND(column_mask)
    )
    header_and_cells = when(has_extra_columns, struct("header_names", "cells")).alias(
        "whole_line"
    )
    extra_headers = array_except(
        "header_names", lit([column.header for column in columns])
    )
    return (
        select_once(
            validated_df, struct(*metadata, header_and_cells).alias("line"), *raw_values
        )
        .transform(select_once, "line", *map(_cast_cell, columns))
        .select("line.*", *column_names, "line.whole_line.*")
        .withColumn(
            "extra_columns",
            map_from_arrays(extra_headers, transform(extra_headers, text_under)),
        )
        .drop("whole_line", "header_names", "cells")
    )


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines verbatim, with their source location and first rejection reason."""
    return validated_df.filter(isnotnull("reason")).select(
        *FILE_KEYS, "line_no", "line_text", "reason", "bad_column"
    )


def text_under(header: Column | str) -> Column:
    """Return a split line's string value for ``header``, or null if the column or value is missing."""
    return _unescape_quotes(null_if_token(get("cells", _index_of_header(header))))


def _with_source(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df
        if "source" in lines_df.columns
        else lines_df.withColumn("source", lit("archive"))
    )


def _with_column_positions(files_df: DataFrame) -> DataFrame:
    """Compute the source column positions (``indexes``) and presence bitmask (``present``) once per file."""
    known_headers = lit([column.header for column in SOURCE_COLUMNS])
    bitmask = aggregate(
        reverse("indexes"),
        lit(0),
        lambda acc, index: 2 * acc + (index >= 0).cast("int"),
    )
    return (
        files_df.withColumn("header_names", F.split("first_line", ","))
        .withColumn("indexes", transform(known_headers, _index_of_header))
        .withColumn("present", bitmask)
        .withColumn(
            "data_lines", col("filled_lines") - (col("first_line") != "").cast("int")
        )
        .drop("first_line")
    )


def _join_index(
    lines_df: DataFrame, index_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup(
        lines_df.filter(col("line_text") != ""),
        index_df,
        keys,
        "inner",
        broadcast_up_to=MAX_INDEX_BYTES,
    )


def _index_of_header(header: Column | str) -> Column:
    """Return the zero-based index of a header name, or -1 (which matches no cell) if it is absent."""
    return (array_position("header_names", header) - 1).cast("int")


def _index(column: SourceColumn) -> Column:
    return get("indexes", SOURCE_COLUMNS.index(column))


@cache
def _extract_cell(column: SourceColumn) -> Column:
    return null_if_token(get("cells", _index(column)))


def _unescape_quotes(cell: Column) -> Column:
    return F.replace(cell, lit('""'), lit('"'))


def _cast_cell(column: SourceColumn) -> Column:
    """Convert a cell already extracted as ``column.name`` to its declared type."""
    cell = (
        substring_index(column.name, ".", 1)
        if isinstance(column.type, IntegralType)
        else col(column.name)
    )
    return (
        cell.try_cast(column.type)
        if column in _NUMERIC_COLUMNS
        else _unescape_quotes(cell)
    ).alias(column.name)


def _is_exact_number(column: SourceColumn) -> Column:
    """Check that the value is a plain number that fits the column's type without rounding; null for null input."""
    text = col(column.name)
    if isinstance(column.type, DecimalType):
        integer_digits = column.type.precision - column.type.scale
        scale = column.type.scale
        return text.rlike(rf"\A-?0*\d{{1,{integer_digits}}}(?:\.\d{{1,{scale}}}0*)?\z")
    return text.rlike(r"\A-?\d+(?:\.0+)?\z") & (
        text.isNull() | _cast_cell(column).isNotNull()
    )


@cache
def _first_invalid_numeric_header() -> Column:
    index = least(
        *(
            when(~_is_exact_number(column), _index(column))
            for column in _NUMERIC_COLUMNS
        )
    )
    return when(isnull("shape_fault"), get("header_names", index))
