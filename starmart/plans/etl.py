"""The end-to-end ETL pipeline: source files, raw zone, star schema, staging, enterprise data warehouse (EDW).

Each stage reads the previous stage's persisted output. Failures propagate, so downstream stages do
not run. With a :class:`~starmart.progress.PersistentProgress`, repeating the call resumes an interrupted
run, skips completed steps and produces the same tables as an uninterrupted run.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from starmart.jobs import job
from starmart.operators.joins import lookup
from starmart.plans.ingest import (
    TITLE,
    DatasetSource,
    ingest,
    restored,
    find_undeclared_headers,
    uploaded_deliveries,
    was_delivered,
)
from starmart.plans.payroll_star import (
    DIM_EMPLOYEE,
    FACT_PAYROLL,
    PAYROLL_AGGREGATE,
    PAYROLL_STAR,
)
from starmart.plans.star import (
    Star,
    build_star,
    build_labelled_aggregate,
    publish_star,
    read_star,
)
from starmart.progress import NO_OP_PROGRESS, Progress
from starmart.sources.stores import TableStore, open_zone
from starmart.warehouse.loading import LoadMode, LoadOutcome, Target, load_warehouses

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Row counts written to each raw and star schema table, and the outcome of each warehouse load."""

    raw: dict[str, int]
    star: dict[str, int]
    loads: list[LoadOutcome]


def run_etl(
    sources: Sequence[DatasetSource],
    raw: TableStore,
    transformed: TableStore,
    targets: Sequence[Target],
    *,
    keep_going: bool = False,
    force: bool = False,
    extra_columns: bool = False,
    progress: Progress = NO_OP_PROGRESS,
) -> RunReport:
    """Ingest the payroll sources, build the star schema and load it into the target warehouses.

    ``keep_going`` and ``force`` are passed to ``load_warehouses``, so by default a run with no payroll records
    fails and leaves populated warehouses unchanged. ``extra_columns`` is passed to :func:`resolve_star`.
    """
    raw_counts = progress.once("raw", lambda: ingest(sources, raw))
    logger.info("Landed %s.", raw_counts)
    star = resolve_star(raw, extra_columns)
    report = transform_and_load(
        star,
        raw,
        transformed,
        targets,
        keep_going=keep_going,
        force=force,
        progress=progress,
    )
    return replace(report, raw=raw_counts)


def resolve_star(raw: TableStore, extra_columns: bool = False) -> Star:
    """Return the star schema to build from the raw zone. Without a title file, titles come from payroll records.

    With ``extra_columns``, each undeclared master file column becomes a string column in that file's dimension.
    """
    star = (
        PAYROLL_STAR
        if was_delivered(raw, TITLE)
        else PAYROLL_STAR.without_masters(TITLE.table)
    )
    return star.with_extras(find_undeclared_headers(raw)) if extra_columns else star


def transform(
    star: Star,
    raw: TableStore,
    transformed: TableStore,
    progress: Progress = NO_OP_PROGRESS,
) -> dict[str, int]:
    """Build a star schema from raw tables, publish it and return the row count of each table."""
    stage_progress = progress.within("star")
    star_counts = stage_progress.once(
        "all",
        lambda: publish_star(star, build_star(star, raw), transformed, stage_progress),
    )
    logger.info("Published %s.", star_counts)
    return star_counts


def transform_and_load(
    star: Star,
    raw: TableStore,
    transformed: TableStore,
    targets: Sequence[Target],
    *,
    keep_going: bool = False,
    force: bool = False,
    progress: Progress = NO_OP_PROGRESS,
) -> RunReport:
    """Publish a star schema from raw tables, load it into each target as one batch and promote that batch."""
    star_counts = transform(star, raw, transformed, progress)
    load_outcomes = load_warehouses(
        star,
        transformed,
        targets,
        keep_going=keep_going,
        force=force,
        progress=progress,
    )
    return RunReport({}, star_counts, load_outcomes)


@job
def run_etl_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    raw_dir: str | None = None,
    transformed_dir: str | None = None,
    staging_dir: str | None = None,
    edw_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on the archived uploads and return pay by agency and title from the EDW.

    ``listed_employees`` counts the distinct employee ids in the fact table that also exist in the employee dimension.
    """
    target = Target(
        "warehouse",
        LoadMode.BY_NAME,
        open_zone(spark, staging_dir),
        open_zone(spark, edw_dir),
    )
    raw = open_zone(spark, raw_dir)
    transformed = open_zone(spark, transformed_dir)
    with restored(spark, data_dir, uploaded_deliveries) as sources:
        run_etl(sources, raw, transformed, [target])

    edw_tables = read_star(PAYROLL_STAR, target.edw)
    keys = list(PAYROLL_AGGREGATE.keys)
    payroll_df = edw_tables[FACT_PAYROLL.name].select(*keys, "employee_id")
    employee_counts = (
        lookup(
            payroll_df,
            edw_tables[DIM_EMPLOYEE.name].select("employee_id"),
            ["employee_id"],
            "semi",
        )
        .groupBy(*keys)
        .agg(count_distinct("employee_id").alias("listed_employees"))
    )
    return (
        build_labelled_aggregate(PAYROLL_STAR, edw_tables)
        .join(employee_counts, keys, "left")
        .fillna({"listed_employees": 0})
    )
