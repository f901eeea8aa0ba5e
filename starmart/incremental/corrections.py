"""Apply payroll corrections (resends) to the stored fact and aggregate tables without a full reload.

A correction is keyed by employee, fiscal year and agency. For each key, the most recently issued correction
takes precedence, regardless of arrival order. It replaces all rows with that key, or is inserted if none exist.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from starmart.concurrency import run_concurrently
from starmart.functions.aggregates import sum_columns
from starmart.functions.dates import year_start_utc
from starmart.functions.payroll import (
    RECORD_KEY,
    employee_id,
    has_record_key,
    correction_priority,
)
from starmart.functions.predicates import all_not_null
from starmart.incremental.loads import split_into_loads
from starmart.jobs import job
from starmart.operators.compare import union_by_name
from starmart.operators.joins import lookup
from starmart.operators.selection import highest_per_key
from starmart.plans.payroll_star import PAYROLL_AGGREGATE
from starmart.schemas import FACT_COLUMNS, SUMMED_MEASURES, TOTAL_TYPE, schema_of
from starmart.scratch import materialize, short_lived_scratch
from starmart.sources.merge_table import MergeTable
from starmart.sources.raw import read_raw, with_record_keys
from starmart.sources.stores import (
    BATCH_ID,
    FolderStore,
    conform_to_schema,
    open_zone,
    with_batch_id,
)

REJECTED_CORRECTIONS_TABLE = "unusable_resends"
CORRECTION_LOG_TABLE = "correction_log"
GROUP_KEYS = PAYROLL_AGGREGATE.keys

# source_id is an original row's record_id or a correction's resend_id. Only corrections have an issued_at.
_LINEAGE_FIELDS = {"source_id": LongType(), "issued_at": TimestampType()}
# origin is payroll, updated or inserted.
FACT_SCHEMA = schema_of(*FACT_COLUMNS, origin=StringType(), **_LINEAGE_FIELDS)
# sign is 1 for an inserted row and -1 for a retracted row.
LOG_SCHEMA = schema_of(*FACT_COLUMNS, **_LINEAGE_FIELDS, sign=IntegerType())
# batch_id is the last log batch applied to the aggregate.
AGGREGATE_SCHEMA = with_batch_id(
    schema_of(
        *GROUP_KEYS, records=LongType(), **dict.fromkeys(SUMMED_MEASURES, TOTAL_TYPE)
    )
)


@dataclass(frozen=True)
class CorrectedFact:
    """The payroll fact table in ``zone``, partitioned by fiscal year so a merge rewrites only affected years."""

    zone: FolderStore

    @property
    def table(self) -> MergeTable:
        return MergeTable(
            self.zone,
            "corrected_fact",
            FACT_SCHEMA,
            partition="fiscal_year",
            regroup=False,
        )

    def start_from(self, payroll: DataFrame) -> None:
        """Initialize the fact table from the original payroll records."""
        self.table.replace(_to_fact_rows(payroll).withColumn("origin", lit("payroll")))

    def merge(self, corrections: DataFrame, load_no: int) -> None:
        """Upsert a load of corrections and reject those without a record key. Idempotent and order-independent.

        ``load_no`` must be unique per load, because its rejected rows overwrite any stored under the same number.
        """
        with short_lived_scratch(self.zone.spark):
            run_concurrently(
                self.zone.spark,
                lambda: self.table.upsert(self._new_versions(corrections), RECORD_KEY),
                lambda: self.zone.write_batch(
                    REJECTED_CORRECTIONS_TABLE,
                    corrections.filter(~has_record_key()),
                    load_no,
                ),
            )

    def _new_versions(self, corrections: DataFrame) -> DataFrame:
        """Return the latest correction per key as a fact row, if it is newer than the stored version."""
        self.table.recover()
        latest = materialize(_get_latest_corrections(corrections))
        priority = correction_priority("source_id")
        stored = (
            _filter_by_record_keys(self.table.touched_by(latest), latest)
            .groupBy(*RECORD_KEY)
            .agg(
                F.max(priority).alias("stored_rank"),
                bool_or(col("origin") != "inserted").alias("was_delivered"),
            )
        )
        joined = latest.join(stored, list(RECORD_KEY), "left")
        updates = joined.filter(isnull("stored_rank") | (priority > col("stored_rank")))
        origin = when(col("was_delivered"), "updated").otherwise("inserted")
        return materialize(
            updates.withColumn("origin", origin).select(*FACT_SCHEMA.names)
        )


@dataclass(frozen=True)
class CorrectedAggregate:
    """An aggregate of ``payroll`` by agency and title, maintained incrementally in ``zone``.

    Each load logs its inserted and retracted rows, which are applied as deltas to the stored sums. The
    payroll records are never rewritten. A log batch is committed only once the aggregate includes it, so
    an interrupted load has no effect.
    """

    zone: FolderStore
    payroll: DataFrame

    @property
    def table(self) -> MergeTable:
        return MergeTable(self.zone, "corrected_aggregate", AGGREGATE_SCHEMA)

    def start(self) -> None:
        """Initialize the aggregate from the original payroll records."""
        self.table.replace(
            _aggregate_deltas(self.payroll.withColumn("records", lit(1)), batch_id=0)
        )

    def merge(self, corrections: DataFrame) -> None:
        """Apply a load of corrections. Idempotent and order-independent."""
        self.table.recover()
        batch_id = 1 + (self.table.read().agg(F.max(BATCH_ID)).first()[0] or 0)
        with short_lived_scratch(self.zone.spark):
            changes = self._changes(
                corrections, self._log().filter(col(BATCH_ID) < batch_id)
            )
            if (
                self.zone.write_batch(
                    CORRECTION_LOG_TABLE,
                    conform_to_schema(changes, LOG_SCHEMA),
                    batch_id,
                )
                == 0
            ):
                return
        deltas = _to_signed_deltas(self._log().filter(col(BATCH_ID) == batch_id))
        self.table.rewrite(
            deltas,
            lambda totals: _aggregate_deltas(union_by_name([totals, deltas]), batch_id),
        )

    def read(self) -> DataFrame:
        """Return non-empty groups with non-null keys. Other groups stay in storage to preserve the batch id."""
        return (
            self.table.read()
            .filter(all_not_null(*GROUP_KEYS) & (col("records") > 0))
            .drop(BATCH_ID)
        )

    def _log(self) -> DataFrame:
        return self.zone.read_or_empty(CORRECTION_LOG_TABLE, with_batch_id(LOG_SCHEMA))

    def _changes(self, corrections: DataFrame, change_log: DataFrame) -> DataFrame:
        """Return the latest corrections that are newer than any already applied, plus the rows they retract."""
        latest = _get_latest_corrections(corrections)
        priority = correction_priority("source_id")
        applied = (
            change_log.filter(col("sign") == 1)
            .groupBy(*RECORD_KEY)
            .agg(
                F.max(priority).alias("applied_rank"),
                max_by(struct(*latest.columns), priority).alias("applied"),
            )
        )
        joined = latest.join(applied, list(RECORD_KEY), "left")
        updates = materialize(
            joined.filter(isnull("applied") | (priority > col("applied_rank")))
        )
        retractions = [
            updates.filter(isnotnull("applied")).select("applied.*"),
            _filter_by_record_keys(
                _to_fact_rows(self.payroll), updates.filter(isnull("applied"))
            ),
        ]
        return union_by_name(
            [
                updates.withColumn("sign", lit(1)),
                union_by_name(retractions).withColumn("sign", lit(-1)),
            ]
        )


@job
def merge_resends_into_fact(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the payroll fact table, merge all corrections into it, and return it with each row's origin."""
    fact = CorrectedFact(open_zone(spark, warehouse_dir))
    fact.start_from(read_raw(spark, data_dir, "payroll"))
    fact.merge(read_raw(spark, data_dir, "payroll_resends"), load_no=1)
    return fact.table.read().select("origin", "source_id", *FACT_COLUMNS)


@job
def refresh_aggregate_from_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: datetime = year_start_utc(2021),
    warehouse_dir: str | None = None
) -> DataFrame:
    """Write the aggregate, apply the corrections received before and after ``cut_off``, and return it."""
    aggregate = CorrectedAggregate(
        open_zone(spark, warehouse_dir), read_raw(spark, data_dir, "payroll")
    )
    aggregate.start()
    for corrections in split_into_loads(
        read_raw(spark, data_dir, "payroll_resends"), cut_off
    ):
        aggregate.merge(corrections)
    return aggregate.read()


def _to_fact_rows(payroll: DataFrame) -> DataFrame:
    lineage = {
        "source_id": col("record_id"),
        "issued_at": lit(None).cast(TimestampType()),
    }
    return payroll.withColumns({"employee_id": employee_id(), **lineage}).select(
        *FACT_COLUMNS, *lineage
    )


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    candidates = (
        with_record_keys(corrections)
        .withColumnRenamed("resend_id", "source_id")
        .select(*FACT_COLUMNS, *_LINEAGE_FIELDS)
    )
    return highest_per_key(candidates, RECORD_KEY, correction_priority("source_id"))


def _filter_by_record_keys(fact: DataFrame, records: DataFrame) -> DataFrame:
    return lookup(fact, records.select(*RECORD_KEY), RECORD_KEY, "semi")


def _to_signed_deltas(change_log: DataFrame) -> DataFrame:
    """Convert change log rows to signed deltas of the record count and measures."""
    signed_measures = (
        (col("sign") * col(name)).cast(TOTAL_TYPE).alias(name)
        for name in SUMMED_MEASURES
    )
    return change_log.select(
        *GROUP_KEYS, col("sign").alias("records"), *signed_measures
    )


def _aggregate_deltas(deltas: DataFrame, batch_id: int) -> DataFrame:
    totals = deltas.groupBy(*GROUP_KEYS).agg(
        F.sum("records").alias("records"), *sum_columns(SUMMED_MEASURES)
    )
    return totals.withColumn(BATCH_ID, lit(batch_id))
