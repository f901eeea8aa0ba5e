"""Streams must end in the same tables however they are batched, and although batches are given twice."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from starmart.schemas import RAW_TABLE_SCHEMAS
from starmart.sources.raw import read_raw
from starmart.sources.stores import FolderStore
from starmart.sql_checks import get_validation_sql
from starmart.streaming.feeds import Feed
from starmart.streaming.files import file_ingest_job, stream_ingest_files
from starmart.streaming.job import LateRowsError, StreamJob
from starmart.streaming.matching import (
    MATCH_SCHEMA,
    MATCHES_TABLE,
    HotKeys,
    resend_match_job,
    stream_match_resends,
)
from starmart.streaming.payroll import (
    AGENCY_SPEND_TABLE,
    overtime_alert_job,
    read_alerts,
    stream_agency_spend,
    stream_dim_employee,
    stream_overtime_alerts,
)
from starmart.streaming.resends import (
    daily_resend_job,
    daily_resend_table,
    stream_daily_resends,
    stream_latest_resends,
)
from tests.support import (
    assert_same_table,
    parse_utc_timestamp,
    sorted_rows,
    run_sql,
    write_files,
    build_archive_rows,
)

BACKFILLS = [
    stream_ingest_files,
    stream_agency_spend,
    stream_dim_employee,
    stream_overtime_alerts,
    stream_latest_resends,
    stream_daily_resends,
    stream_match_resends,
]
KEY = {"employee_id": "1", "fiscal_year": 2020, "agency_id": 1}


def received_on_day(number: int) -> dict:
    return {"received_at": parse_utc_timestamp("2020-01-01") + timedelta(days=number)}


@pytest.fixture
def zone(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "zone"))


@pytest.fixture
def feeds(spark, tmp_path):
    return {
        name: Feed(spark, str(tmp_path / name), RAW_TABLE_SCHEMAS[name])
        for name in ("payroll", "payroll_resends")
    }


@pytest.fixture
def deliver(spark, tmp_path_factory, feeds):
    def to_feeds(**tables):
        folder = build_archive_rows(tmp_path_factory.mktemp("delivery"), **tables)
        for name in tables:
            feeds[name].deliver(read_raw(spark, folder, name))

    return to_feeds


@pytest.mark.parametrize("backfill", BACKFILLS, ids=lambda job: job.__name__)
def test_a_stop_between_storing_a_batch_and_recording_it_changes_nothing(
    spark, odd_tables, monkeypatch, backfill
):
    catch_up, stops = StreamJob.catch_up, []

    def stop_and_resume(job: StreamJob) -> None:
        def store_and_stop(batch, batch_id):
            job.write(batch, batch_id)
            stops.append(batch_id)
            raise InterruptedError

        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            catch_up(replace(job, write=store_and_stop))
        catch_up(job)

    monkeypatch.setattr(StreamJob, "catch_up", stop_and_resume)
    assert_same_table(
        backfill(spark, odd_tables, batches=3),
        run_sql(odd_tables, get_validation_sql(backfill)),
    )
    assert len(stops) == 3


def test_an_alert_is_raised_at_once_and_never_again(zone, feeds, deliver):
    job = overtime_alert_job(feeds["payroll"].stream(), zone)
    alerts = []
    for number, hours in enumerate([[600, 400], [1, -900], [2000]]):
        numbered = enumerate(hours, 10 * number)
        deliver(
            payroll=[
                KEY | received_on_day(number) | {"record_id": n, "ot_hours": worked}
                for n, worked in numbered
            ]
        )
        job.catch_up()
        alerts.append(
            sorted_rows(read_alerts(zone).select("record_id", "running_hours"))
        )
    assert alerts == [[], [(10, 1001)], [(10, 1001)]]


def test_matching_waits_for_late_records_and_forgets_what_cannot_match(
    zone, feeds, deliver
):
    hot = HotKeys(delivered=["2020 1 1", "2020 1 2"], salts=2)
    job = resend_match_job(
        feeds["payroll_resends"].stream(), feeds["payroll"].stream(), zone, hot
    )

    def step() -> tuple[list[tuple], int]:
        query = job.start(availableNow=True)
        query.awaitTermination()
        (join,) = (
            state
            for state in query.lastProgress.stateOperators
            if "Join" in state.operatorName
        )
        return (
            sorted_rows(
                zone.read_or_empty(MATCHES_TABLE, MATCH_SCHEMA).drop("pay_change")
            ),
            join.numRowsTotal,
        )

    stranger = KEY | {"employee_id": "2"}
    bystander = KEY | {"employee_id": "3"}
    deliver(
        payroll_resends=[KEY | received_on_day(0), stranger | received_on_day(0)],
        payroll=[bystander | received_on_day(0)],
    )
    assert step() == ([], 5)
    deliver(payroll=[KEY | received_on_day(30) | {"record_id": 7}])
    assert step() == ([(1, 7)], 6)
    deliver(
        payroll_resends=[stranger | received_on_day(900) | {"resend_id": 3}],
        payroll=[bystander | received_on_day(900) | {"record_id": 8}],
    )
    assert step() == ([(1, 7), (2, None)], 3)


def test_matching_is_whole_when_keys_are_hot_in_either_stream(spark, tmp_path):
    def rows(*employee_ids: str) -> list[dict]:
        return [
            KEY | {"employee_id": employee_id} | received_on_day(211 * n % 1500)
            for n, employee_id in enumerate(employee_ids)
        ]

    resends = rows("2", "2", "3", "4", *["1"] * 2000)
    payroll = rows("1", "1", "3", *["2"] * 2000)
    data_dir = build_archive_rows(
        tmp_path,
        payroll_resends=[*resends, resends[0] | received_on_day(3000)],
        payroll=payroll,
    )
    hot = HotKeys.sampled_from(
        read_raw(spark, data_dir, "payroll_resends"),
        read_raw(spark, data_dir, "payroll"),
    )
    assert (hot.resent, hot.delivered) == (["2020 1 1"], ["2020 1 2"])
    assert_same_table(
        stream_match_resends(spark, data_dir),
        run_sql(data_dir, get_validation_sql(stream_match_resends)),
    )


def test_rows_behind_the_watermark_are_reported(zone, feeds, deliver):
    job = daily_resend_job(feeds["payroll_resends"].stream(), zone)
    deliver(payroll_resends=[received_on_day(10)])
    job.catch_up()
    deliver(payroll_resends=[received_on_day(0) | {"resend_id": 2}])
    with pytest.raises(LateRowsError):
        job.catch_up()


@pytest.mark.parametrize(
    ("allowed", "counted", "late"), [("1 hour", 2, [(2,), (3,)]), ("3 hours", 4, [])]
)
def test_a_row_out_of_order_is_either_counted_or_stored(
    zone, feeds, deliver, allowed, counted, late
):
    job = daily_resend_job(
        feeds["payroll_resends"].stream(), zone, allowed_disorder=allowed
    )
    newest = received_on_day(10)["received_at"]
    for delays in ({1: 0}, {2: 120, 3: 60, 4: 59}):
        rows = [
            {"resend_id": n, "received_at": newest - timedelta(minutes=delay)}
            for n, delay in delays.items()
        ]
        deliver(payroll_resends=rows)
        job.start(availableNow=True).awaitTermination()
    assert sorted_rows(daily_resend_table(zone).read().select("on_time_resends")) == [
        (counted,)
    ]
    stored = zone.read_or_empty(
        job.late_table("resends"), RAW_TABLE_SCHEMAS["payroll_resends"]
    )
    assert sorted_rows(stored.select("resend_id")) == late


def test_late_rows_are_accounted_for_when_batches_follow_without_a_pause(
    spark, zone, feeds, deliver
):
    for number, received in enumerate([10, 5, 4, 20, 15, 14], 1):
        deliver(payroll_resends=[received_on_day(received) | {"resend_id": number}])
    feed = feeds["payroll_resends"]
    file_by_file = (
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(feed.folder)
    )
    job = daily_resend_job(file_by_file, zone)
    job.start(availableNow=True).awaitTermination()
    assert daily_resend_table(zone).read().first().on_time_resends == 4
    assert sorted_rows(zone.read(job.late_table("resends")).select("resend_id")) == [
        (3,),
        (6,),
    ]


def test_matching_stores_the_late_rows_of_both_streams(zone, feeds, deliver):
    job = resend_match_job(
        feeds["payroll_resends"].stream(), feeds["payroll"].stream(), zone
    )
    for number, received in ((1, 10), (2, 9)):
        row = (
            KEY | received_on_day(received) | {"resend_id": number, "record_id": number}
        )
        deliver(payroll_resends=[row], payroll=[row])
        job.start(availableNow=True).awaitTermination()
    assert sorted_rows(zone.read(MATCHES_TABLE).select("resend_id", "record_id")) == [
        (1, 1)
    ]
    assert sorted_rows(zone.read(job.late_table("resends")).select("resend_id")) == [
        (2,)
    ]
    assert sorted_rows(zone.read(job.late_table("payroll")).select("record_id")) == [
        (2,)
    ]


def test_a_real_folder_is_watched_past_strays_and_hidden_uploads(
    tmp_path, zone, caplog
):
    job = file_ingest_job(
        write_files(tmp_path / "in", {"notes 10:00.txt": ["x"]}), zone
    )
    write_files(
        tmp_path / "in",
        {"raw_Payroll/a": ["AgencyID", "1"], "raw_Payroll/_b": ["AgencyID", "2"]},
    )
    job.catch_up()
    assert sorted_rows(zone.read("payroll").select("file_name", "agency_id")) == [
        ("raw_Payroll/a", 1)
    ]
    assert "raw_Payroll/_b" in caplog.text


def test_a_second_backfill_into_the_same_zone_is_refused(spark, odd_tables, zone):
    summary = sorted_rows(
        stream_agency_spend(spark, odd_tables, warehouse_dir=zone.root)
    )
    with pytest.raises(FileExistsError):
        stream_agency_spend(spark, odd_tables, warehouse_dir=zone.root)
    assert sorted_rows(zone.read(AGENCY_SPEND_TABLE)) == summary


def test_streamed_files_make_a_raw_table_with_unique_record_ids(
    spark, odd_tables, zone
):
    stream_ingest_files(spark, odd_tables, raw_dir=zone.root)
    ids = sorted_rows(read_raw(spark, zone.root, "payroll").select("record_id"))
    assert len(set(ids)) == len(ids) > 0
