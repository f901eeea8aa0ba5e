"""Streaming ingestion of payroll files from a landing directory."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64, zeroifnull

from starmart.concurrency import run_concurrently
from starmart.functions.aggregates import total
from starmart.jobs import job
from starmart.operators.compare import ReconciliationError
from starmart.plans.ingest import (
    IDS_PER_BATCH,
    PAYROLL,
    QUARANTINE_TABLE,
    UPLOAD_PATTERNS,
    read_archived_lines,
)
from starmart.schemas import RAW_TABLE_SCHEMAS
from starmart.scratch import materialize, new_scratch_path
from starmart.sources.archive import UnpackedFolder
from starmart.sources.csv_lines import CsvFiles, summarize_archived_files
from starmart.sources.filesystem import Location
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore, open_zone
from starmart.sources.text_files import TextFolder
from starmart.streaming.job import StreamJob

logger = logging.getLogger(__name__)


def file_ingest_job(
    folder: TextFolder, zone: FolderStore, pattern: str = UPLOAD_PATTERNS[PAYROLL]
) -> StreamJob:
    """Build a job that appends valid lines from new files to the raw ``payroll`` table and quarantines invalid ones.

    Files must appear atomically. Spark checkpoints which files belong to each batch, and each batch is a
    partition that is overwritten on retry, so every line is ingested exactly once across restarts.
    """
    spark = zone.spark
    scan = folder.scan(zone.spark, pattern, PAYROLL.name, streaming=True)

    def ingest_batch(lines_df: DataFrame, batch_id: int) -> None:
        # A hidden file may be an in-progress upload, so log a warning instead of failing the stream.
        if hidden_files := folder.hidden_files(spark, pattern):
            logger.warning(
                "%s in %s will not be read until renamed.",
                ", ".join(hidden_files),
                folder.path,
            )
        csv_files = CsvFiles.from_scans([replace(scan, lines=lines_df)])
        parsed_df = materialize(PAYROLL.parse(csv_files, batch_id * IDS_PER_BATCH))
        run_concurrently(
            spark,
            lambda: zone.write_batch(
                PAYROLL.table, PAYROLL.records(parsed_df), batch_id
            ),
            lambda: zone.write_batch(
                QUARANTINE_TABLE, PAYROLL.quarantined(parsed_df), batch_id
            ),
        )

    return StreamJob("file_ingest", zone, scan.lines, "append", ingest_batch)


@job
def stream_ingest_files(
    spark: SparkSession, data_dir: str, *, batches: int = 2, raw_dir: str | None = None
) -> DataFrame:
    """Backfill the raw table from archived files via a landing directory, and return totals by file and fiscal year."""
    zone = open_zone(spark, raw_dir)
    landing_dir = UnpackedFolder(new_scratch_path(spark, "watched"))
    lines_df = read_raw(spark, data_dir, "csv_lines")
    Location(spark.sparkContext, landing_dir.path).make_folder()
    ingest_job = file_ingest_job(landing_dir, zone)
    ingest_job.require_new()
    for batch_index in range(batches):
        landing_dir.unpack(
            lines_df.filter(pmod(xxhash64("file_name"), lit(batches)) == batch_index)
        )
        ingest_job.catch_up()

    file_summary_df = summarize_archived_files(
        read_archived_lines(spark, data_dir, [UPLOAD_PATTERNS[PAYROLL]])
    )
    archived_count = file_summary_df.agg(zeroifnull(F.sum("data_lines"))).first()[0]
    written_count = sum(
        zone.read(table).count()
        for table in (PAYROLL.table, QUARANTINE_TABLE)
        if zone.exists(table)
    )
    if archived_count != written_count:
        raise ReconciliationError(
            f"The archive has {archived_count} lines, but {written_count} were landed or quarantined."
        )
    return (
        zone.read_or_empty(PAYROLL.table, RAW_TABLE_SCHEMAS[PAYROLL.table])
        .groupBy("file_name", "fiscal_year")
        .agg(
            count("*").alias("records"),
            total("regular_gross_paid").alias("gross_paid"),
            total("total_ot_paid").alias("ot_paid"),
        )
    )
