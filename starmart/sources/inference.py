"""Read CSV files that have no declared schema, inferring column types from all of their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_prepend,
    bool_or,
    col,
    collect_list,
    count,
    get,
    isnull,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from starmart.operators.evaluation import select_once
from starmart.operators.selection import lowest_per_key
from starmart.sources.csv_lines import FILE_KEYS, CsvFiles, text_under
from starmart.sources.csv_tables import is_null_token

# Candidate types, from narrowest to widest. Each can represent the values of the preceding types.
INFERRED_TYPES = ("unknown", "bigint", "double", "string")

# Default column limit, since plan size grows with column count. Any remaining columns go into a map.
MAX_COLUMNS = 1000
# Number of significant digits that a double is guaranteed to preserve.
DOUBLE_DIGITS = 15
# Number of columns parsed per code-generated projection.
COLUMNS_PER_STEP = 7


def infer_column_types(csv_files: CsvFiles) -> DataFrame:
    """Infer the narrowest type and count the non-null and null values per file and column position.

    Malformed lines are excluded. Types are inferred separately for each file without sampling,
    whereas Spark's schema inference produces one schema for all input files.
    """
    return _describe_columns(csv_files).drop("has_long_numbers")


def union_files_by_name(
    csv_files: CsvFiles, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Union the files by header name, adding ``file_name``, ``line_no``, ``shape_fault`` and ``line_text``.

    Columns are ordered by first appearance and cast to the widest type inferred across files, or to string if a
    double would lose precision. Columns beyond ``max_columns`` go into the ``further_columns`` map.
    Lines with a ``shape_fault`` cannot be parsed, so ``line_text`` is populated for those lines only.
    """
    fields = _infer_common_types(csv_files, max_columns + 1)
    types = dict(fields[:max_columns])
    is_valid = isnull("shape_fault")
    values = [
        when(is_valid, text_under(name)).cast(dtype) for name, dtype in types.items()
    ]
    headers = list(types)
    if len(fields) > max_columns:
        overflow_headers = array_except("header_names", lit(headers))
        values.append(
            when(
                is_valid,
                map_from_arrays(
                    overflow_headers, transform(overflow_headers, text_under)
                ),
            )
        )
        headers.append("further_columns")

    df = csv_files.split().withColumn("line_text", when(~is_valid, col("line_text")))
    struct_cols = []
    for start in range(0, len(values), COLUMNS_PER_STEP):
        struct_cols.append(f"part_{start}")
        df = select_once(
            df,
            "*",
            struct(*values[start : start + COLUMNS_PER_STEP]).alias(struct_cols[-1]),
        )
    metadata = ["file_name", "line_no", "shape_fault", "line_text"]
    return df.select(*metadata, *(f"{name}.*" for name in struct_cols)).toDF(
        *_disambiguate_names([*metadata, *headers])
    )


def _describe_columns(csv_files: CsvFiles) -> DataFrame:
    lines_df = csv_files.split().filter(isnull("shape_fault"))
    # Prepend a sentinel value at position 0 so the same aggregation also counts the lines.
    cells_df = lines_df.select(
        *FILE_KEYS, posexplode(array_prepend("cells", "0")).alias("position", "cell")
    )
    cell = col("cell")
    type_rank = (
        when(cell.rlike(r"\A-?\d{1,18}\z"), INFERRED_TYPES.index("bigint"))
        .when(cell.rlike(r"\A-?\d+(?:\.\d+)?\z"), INFERRED_TYPES.index("double"))
        .otherwise(INFERRED_TYPES.index("string"))
    )
    too_precise = (length(cell) > DOUBLE_DIGITS) & cell.rlike(
        rf"[1-9](?:\.?\d){{{DOUBLE_DIGITS}}}"
    )
    stats = struct(
        count("*").alias("filled"),
        F.max(type_rank).alias("width"),
        bool_or(too_precise).alias("long"),
    )
    stats_df = (
        cells_df.filter(~is_null_token(cell))
        .groupBy(*FILE_KEYS, "position")
        .agg(stats.alias("found"))
        .groupBy(*FILE_KEYS)
        .agg(map_from_entries(collect_list(struct("position", "found"))).alias("found"))
    )
    columns_df = csv_files.files.join(stats_df, list(FILE_KEYS), "left").select(
        *FILE_KEYS, "found", posexplode("header_names").alias("index", "column_name")
    )
    position = col("index") + 1
    line_count = zeroifnull(col("found")[0]["filled"])
    column_stats = col("found")[position]
    non_null_count = zeroifnull(column_stats["filled"])
    return columns_df.select(
        *FILE_KEYS,
        position.alias("position"),
        "column_name",
        non_null_count.alias("filled"),
        (line_count - non_null_count).alias("null_cells"),
        get(lit(list(INFERRED_TYPES)), zeroifnull(column_stats["width"])).alias(
            "inferred_type"
        ),
        column_stats["long"].alias("has_long_numbers"),
    )


def _infer_common_types(csv_files: CsvFiles, limit: int) -> list[tuple[str, str]]:
    """Return the first ``limit`` column names, each with its common type across files."""
    type_rank = array_position(lit(list(INFERRED_TYPES)), col("inferred_type"))
    widest = max_by("inferred_type", type_rank)
    use_string = (widest == "unknown") | (
        (widest == "double") & bool_or("has_long_numbers")
    )
    return (
        lowest_per_key(
            _describe_columns(csv_files), [*FILE_KEYS, "column_name"], "position"
        )
        .groupBy("column_name")
        .agg(
            when(use_string, "string").otherwise(widest),
            F.min(struct(*FILE_KEYS, "position")).alias("first_seen"),
        )
        .orderBy("first_seen")
        .drop("first_seen")
        .take(limit)
    )


def _disambiguate_names(headers: Sequence[str]) -> list[str]:
    """Append underscores to duplicate column names, comparing case-insensitively as Spark does."""
    names: dict[str, str] = {}
    for header in headers:
        name = header or "unnamed"
        while name.lower() in names:
            name += "_"
        names[name.lower()] = name
    return list(names.values())
