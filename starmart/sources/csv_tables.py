"""CSV tables passed between pipeline stages: directories of files that share one header.

External files, which may have differing headers or malformed lines, are read by
:mod:`starmart.sources.csv_lines` instead.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, to_json, when
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# Cell values that are read as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "nan",
    "NaN",
    "-nan",
    "-NaN",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

NESTED_TYPES = (ArrayType, MapType, StructType)

# By default, Spark escapes quotes with a backslash and trims values on write.
_COMMON_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8"}
WRITE_OPTIONS = _COMMON_OPTIONS | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With enforceSchema disabled, a file with a mismatched header fails instead of being read by position.
READ_OPTIONS = _COMMON_OPTIONS | {
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Cells may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 100_000


def is_null_token(cell: Column) -> Column:
    """Check whether a cell is empty or a null token."""
    return cell.isin(_null_tokens())


def null_if_token(cell: Column) -> Column:
    """Replace empty strings and null tokens with null."""
    return when(~is_null_token(cell), cell)


def serialize_nested_columns(rows: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings, since CSV does not support nested types."""
    nested_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    return rows.withColumns({name: to_json(name) for name in nested_cols})


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that caps files at ``ROWS_PER_FILE`` rows, unless the session sets its own limit."""
    limit = int(rows.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    return serialize_nested_columns(rows).write.options(
        **WRITE_OPTIONS, maxRecordsPerFile=limit if limit > 0 else ROWS_PER_FILE
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns named by the header, converting null tokens to null."""
    df = spark.read.options(**READ_OPTIONS).csv(path)
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: null_if_token(col(quote_identifier(name))) for name in string_cols}
    )


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


@cache
def _null_tokens() -> list[Column]:
    return [lit(token) for token in NULL_TOKENS]
