"""Load the published star schema into any number of target warehouses."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from enum import StrEnum
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, when

from starmart.concurrency import map_concurrently
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.plans.payroll_star import PAYROLL_STAR
from starmart.plans.star import Fact, Star, build_star, publish_star, read_star
from starmart.progress import NO_OP_PROGRESS, Progress
from starmart.sources.literals import create_literal_table
from starmart.sources.stores import (
    BATCH_ID,
    FolderStore,
    TableStore,
    conform_to_schema,
    open_zone,
)
from starmart.warehouse.admission import LoadRejectedError, admit
from starmart.warehouse.inventory import build_inventory
from starmart.warehouse.promotion import promote

logger = logging.getLogger(__name__)


class LoadMode(StrEnum):
    """How a table is written to a target warehouse."""

    # Overwrite the table.
    REPLACE = "replace"
    # Append rows, matching columns by name; the table is created if missing.
    BY_NAME = "by_name"
    # Append rows, matching columns by position; the table must already exist.
    BY_POSITION = "by_position"


@dataclass(frozen=True)
class TargetLayout:
    """Maps star table and column names to those of a warehouse's existing tables, where they differ.

    These tables are never created or altered, and get neither a batch id nor a row id. Their loads therefore
    cannot be promoted, and retrying an interrupted write appends duplicate rows.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Target:
    """A target warehouse. Append-mode targets stage their loads in ``store`` and may promote them to an ``edw``."""

    name: str
    mode: LoadMode
    store: TableStore
    edw: TableStore | None = None
    layout: TargetLayout | None = None
    # Whether to block promotion of a batch that has fewer rows than the EDW for any fiscal year.
    hold_short_loads: bool = False

    def __post_init__(self) -> None:
        if self.edw is not None and not self.has_batches:
            raise ValueError(
                f"Target {self.name} replaces its tables or has a layout: there is no batch to promote."
            )

    @property
    def has_batches(self) -> bool:
        return self.mode != LoadMode.REPLACE and self.layout is None

    @property
    def reported_from(self) -> TableStore | None:
        """The store whose tables are overwritten on each run, if any."""
        return self.store if self.mode == LoadMode.REPLACE else self.edw

    def table_name(self, table: str) -> str:
        return self.layout.tables.get(table, table) if self.layout else table


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading one table into one target.

    Either ``rows_loaded`` or ``error`` is set. ``rows_promoted`` is set if the target was promoted.
    """

    target: str
    table_name: str
    rows_loaded: int | None = None
    error: str | None = None
    rows_promoted: int | None = None


def create_staging_tables(
    star: Star, store: TableStore, tables: Sequence[str] | None = None
) -> None:
    """Create the empty staging tables that positional loads require. Defaults to all star tables."""
    map_concurrently(
        store.spark,
        tables or star.schemas,
        lambda name: store.create_batched(name, star.schemas[name]),
    )


def prepare_targets(star: Star, targets: Sequence[Target]) -> None:
    """Create missing staging tables for targets that cannot create them on write."""
    for target in targets:
        if target.mode == LoadMode.BY_POSITION and target.has_batches:
            create_staging_tables(star, target.store)


def next_batch_id(star: Star, store: TableStore) -> int:
    """Return an id greater than every batch id in the star's staging tables, including incomplete batches."""
    return 1 + max(
        (batch_id for table in star.schemas for batch_id in store.batches(table)),
        default=0,
    )


def load_table(
    target: Target, table: str, rows: DataFrame, batch_id: int | None
) -> int:
    """Load one table in the target's mode, and return the number of rows loaded."""
    name = target.table_name(table)
    rows = _conform_to_target(target, table, rows)
    if target.mode == LoadMode.REPLACE:
        return target.store.replace(name, rows)
    return (
        target.store.write_batch(name, rows, batch_id)
        if target.has_batches
        else target.store.append(name, rows)
    )


def load_warehouses(
    star: Star,
    published: TableStore,
    targets: Sequence[Target],
    *,
    keep_going: bool = False,
    force: bool = False,
    progress: Progress = NO_OP_PROGRESS,
) -> list[LoadOutcome]:
    """Load every published table into every target, then promote the targets that have an EDW.

    A failed load raises, and nothing is promoted. With ``keep_going`` the failure is recorded instead,
    the remaining loads continue, and promotion is skipped only for the failed target.

    Without ``keep_going``, a schema mismatch in a target with a layout fails before any write. Without ``force``,
    nothing is written if an empty fact table would overwrite a populated one, and ``hold_short_loads`` is enforced.
    """
    spark = published.spark
    tables = read_star(star, published)
    if len({target.name for target in targets}) < len(targets):
        raise ValueError("Every target needs a name of its own.")
    if not force:
        _reject_empty_fact_load(star.fact, tables[star.fact.name], targets)

    def get_source_df(target: Target, table: str) -> DataFrame:
        return (
            tables[table].select(*star.without_versions().schemas[table].names)
            if target.layout
            else tables[table]
        )

    targets_to_validate = [
        target for target in targets if target.layout and not keep_going
    ]
    map_concurrently(
        spark,
        product(targets_to_validate, tables),
        lambda task: _conform_to_target(*task, get_source_df(*task)),
    )

    # Checkpoint the ids before staging anything, so that a restart rewrites the same batches.
    batch_ids = {
        target.name: progress.within(target.name).once(
            BATCH_ID, partial(next_batch_id, star, target.store)
        )
        for target in targets
        if target.has_batches
    }

    def try_load(target: Target, table: str) -> LoadOutcome:
        load = partial(
            load_table,
            target,
            table,
            get_source_df(target, table),
            batch_ids.get(target.name),
        )
        try:
            row_count = progress.within(f"{target.name}.stg").once(table, load)
        except Exception as error:
            if not keep_going:
                raise
            logger.error("Could not load %s into %s: %s", table, target.name, error)
            return LoadOutcome(
                target.name, table, error=f"{type(error).__name__}: {error}"
            )
        logger.info("Loaded %d rows of %s into %s.", row_count, table, target.name)
        return LoadOutcome(target.name, table, rows_loaded=row_count)

    def promote_target(target: Target) -> tuple[str, dict[str, int]]:
        if target.hold_short_loads:
            # Once promotion starts, the EDW is no longer a valid baseline, so a restart must not repeat the check.
            check = partial(
                admit,
                star,
                target.store,
                target.edw,
                batch_ids[target.name],
                force=force,
            )
            progress.within(target.name).once("admitted", check)
        row_counts = promote(
            star,
            target.store,
            target.edw,
            batch_ids[target.name],
            progress.within(f"{target.name}.edw"),
        )
        logger.info(
            "Promoted batch %d of %s: %s.",
            batch_ids[target.name],
            target.name,
            row_counts,
        )
        return target.name, row_counts

    outcomes = map_concurrently(
        spark, product(targets, tables), lambda task: try_load(*task)
    )
    failed_targets = {outcome.target for outcome in outcomes if outcome.error}
    targets_to_promote = [
        target
        for target in targets
        if target.edw is not None and target.name not in failed_targets
    ]
    promoted_counts = dict(map_concurrently(spark, targets_to_promote, promote_target))
    return [
        replace(
            outcome,
            rows_promoted=promoted_counts.get(outcome.target, {}).get(
                outcome.table_name
            ),
        )
        for outcome in outcomes
    ]


def create_folder_targets(
    spark: SparkSession, root: str | None = None, format: str = "parquet"
) -> list[Target]:
    """Create one folder-backed target per load mode under ``root``, each named after its mode."""
    root = open_zone(spark, root).root

    def create_store(mode: LoadMode, layer: str) -> FolderStore:
        return FolderStore(spark, f"{root}/{mode}/{layer}", format)

    return [
        Target(
            mode.value,
            mode,
            create_store(mode, "stg"),
            None if mode == LoadMode.REPLACE else create_store(mode, "edw"),
        )
        for mode in LoadMode
    ]


def build_outcome_table(
    spark: SparkSession, outcomes: Sequence[LoadOutcome]
) -> DataFrame:
    """Convert load outcomes to a DataFrame, adding ``status`` and ``promoted`` columns."""
    schema = "target string, table_name string, rows_loaded bigint, error string, rows_promoted bigint"
    return create_literal_table(
        spark, [astuple(outcome) for outcome in outcomes], schema
    ).withColumns(
        {
            "status": when(isnull("error"), "loaded").otherwise("failed"),
            "promoted": isnotnull("rows_promoted"),
        }
    )


def build_load_report(
    star: Star,
    targets: Sequence[Target],
    outcomes: Sequence[LoadOutcome],
    measures: Sequence[str] = (),
) -> DataFrame:
    """Join the result of :func:`build_outcome_table` with each loaded table's current row count and measure sums."""
    spark = targets[0].store.spark
    stores = {target.name: target.store for target in targets}
    loaded_tables = [
        (outcome.target, outcome.table_name)
        for outcome in outcomes
        if not outcome.error
    ]
    inventory_df = build_inventory(star, stores, measures, loaded_tables).toDF(
        "target", "table_name", "rows_held", *measures
    )
    return build_outcome_table(spark, outcomes).join(
        inventory_df, ["target", "table_name"], "left"
    )


@job
def load_three_warehouses(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Sequence[Target] | None = None,
    transformed_dir: str | None = None,
    runs: int = 2,
) -> DataFrame:
    """Publish the star schema, load it ``runs`` times into each target, and report every load.

    Overwrite targets end up with one copy of the data, and append targets with one copy per run.
    Overtime hours and overtime pay are in opposite order in the fact and aggregate tables, so their
    sums reveal any column misalignment in a target.
    """
    targets = targets or create_folder_targets(spark)
    published = open_zone(spark, transformed_dir)
    publish_star(
        PAYROLL_STAR, build_star(PAYROLL_STAR, FolderStore(spark, data_dir)), published
    )
    prepare_targets(PAYROLL_STAR, targets)

    measures = ("ot_hours", "total_ot_paid")
    reports = []
    for run_no in range(1, runs + 1):
        outcomes = load_warehouses(PAYROLL_STAR, published, targets)
        reports.append(
            build_load_report(PAYROLL_STAR, targets, outcomes, measures).withColumn(
                "run_no", lit(run_no)
            )
        )
    return union_by_name(reports).select(
        "run_no", "target", "table_name", "rows_loaded", "rows_held", *measures
    )


def _conform_to_target(target: Target, table: str, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the target table's schema, raising an error if they are incompatible."""
    name = target.table_name(table)
    rows = rows.withColumnsRenamed(target.layout.columns) if target.layout else rows
    auto_create = target.mode == LoadMode.BY_NAME and target.layout is None
    if target.mode == LoadMode.REPLACE or auto_create and not target.store.exists(name):
        return rows

    existing_df = (
        target.store.read(name).drop(BATCH_ID)
        if target.has_batches
        else target.store.read(name)
    )
    if not auto_create and len(existing_df.columns) != len(rows.columns):
        raise ValueError(
            f"{name} in target {target.name} does not have exactly {len(rows.columns)} columns."
        )
    if target.mode == LoadMode.BY_POSITION:
        rows = rows.toDF(*existing_df.columns)
    elif extra_columns := rows.drop(*existing_df.columns).columns:
        raise ValueError(
            f"{name} in target {target.name} has no columns {', '.join(extra_columns)}."
        )
    if target.layout:
        # Unlike a cast, DataFrame.to fails fast on incompatible types, such as string to numeric.
        return rows.to(existing_df.schema.toNullable())
    missing_columns = dict.fromkeys(existing_df.drop(*rows.columns).columns, lit(None))
    return conform_to_schema(rows.withColumns(missing_columns), existing_df.schema)


def _reject_empty_fact_load(
    fact: Fact, rows: DataFrame, targets: Sequence[Target]
) -> None:
    for target in targets:
        store = target.reported_from
        name = target.table_name(fact.name)
        if store is not None and store.exists(name) and rows.isEmpty():
            if not store.read(name, None if target.layout else fact.schema).isEmpty():
                raise LoadRejectedError(
                    f"The new {fact.name} is empty and would wipe out that of {target.name}."
                )
