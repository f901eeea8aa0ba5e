"""Compute row counts and control totals from stored tables, independently of what jobs report writing."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starmart.concurrency import map_concurrently
from starmart.functions.aggregates import sum_columns
from starmart.operators.compare import union_by_name
from starmart.plans.star import Star
from starmart.schemas import TOTAL_TYPE
from starmart.sources.literals import create_literal_table
from starmart.sources.stores import TableStore


def build_inventory(
    star: Star,
    stores: Mapping[str, TableStore],
    measures: Sequence[str] = (),
    tables: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Return one row per ``store`` and ``table_name``, with its ``row_count`` and the sum of each measure.

    ``tables`` lists (store name, table name) pairs and defaults to every star table in every store. A
    sum is null if the table lacks that measure. The metrics are computed eagerly, so later changes
    to the tables do not affect the result.
    """
    spark = next(iter(stores.values())).spark
    if tables is None:
        tables = [(store, table) for store in stores for table in star.schemas]

    def read_measures(index: int) -> DataFrame:
        store, table = tables[index]
        df = stores[store].read(table, star.schemas[table])
        measure_columns = (
            col(name) if name in df.columns else lit(None).alias(name)
            for name in measures
        )
        return df.select(lit(index).alias("table_no"), *measure_columns)

    metrics = {}
    if tables:
        by_table = union_by_name(
            map_concurrently(spark, range(len(tables)), read_measures)
        ).groupBy("table_no")
        metrics = {
            row.table_no: row
            for row in by_table.agg(
                count("*").alias("rows"), *sum_columns(measures)
            ).collect()
        }

    def build_row(index: int) -> tuple:
        store, table = tables[index]
        table_metrics = metrics.get(
            index, {"rows": 0} | dict.fromkeys(measures, Decimal(0))
        )
        sums = (
            table_metrics[name] if name in star.schemas[table].names else None
            for name in measures
        )
        return (store, table, table_metrics["rows"], *sums)

    columns = ["store string", "table_name string", "row_count bigint"]
    columns += [f"{name} {TOTAL_TYPE.simpleString()}" for name in measures]
    return create_literal_table(
        spark, [build_row(index) for index in range(len(tables))], ", ".join(columns)
    )
