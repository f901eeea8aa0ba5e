"""Tests for incrementally syncing a zone with a source folder. All names and malformed lines are synthetic."""

import os

import pytest

from starmart.incremental.sync import SYNC_STATE_TABLE, SyncedZone
from starmart.plans.ingest import (
    QUARANTINE_TABLE,
    HiddenFilesError,
    uploaded_deliveries,
)
from starmart.sources.stores import FolderStore
from starmart.sources.text_files import TextFolder
from tests.support import get_data_file_mtimes, sorted_rows, write_files

HEADER = "EmployeeID,RegularGrossPaid"
FILES = {
    "raw_Payroll_kept.csv": [HEADER, "1,10", "1,10", "1,ten"],
    "raw_Payroll/[sent] 100% + anew.csv": [HEADER, "2,20", "2,twenty"],
    "raw_Payroll_withdrawn.csv": [HEADER, "3,30", "3,thirty"],
    "raw_EmpMaster.csv": ["EmployeeID,LastName", "1,ASH"],
    "notes 10:00.txt": ["not a delivery"],
}
KEPT, RESENT, WITHDRAWN, STAFF, _ = FILES


def create_synced_zone(spark, folder: TextFolder) -> SyncedZone:
    return SyncedZone(
        uploaded_deliveries(folder, folder),
        FolderStore(spark, f"{folder.path}/processed"),
    )


def pay(synced_zone: SyncedZone) -> list[tuple]:
    return sorted_rows(
        synced_zone.read("payroll").select("employee_id", "regular_gross_paid")
    )


def test_sync_reads_only_changed_files_and_removes_rows_of_deleted_files(
    spark, tmp_path
):
    synced_zone = create_synced_zone(spark, write_files(tmp_path, FILES))
    assert [row.change_kind for row in synced_zone.sync().collect()] == ["added"] * 4
    first_run_mtimes = get_data_file_mtimes(synced_zone.zone.root)

    # Preserve the file's size and mtime, so its new contents appear in the table only if an unchanged file is reread.
    mtime_ns = (tmp_path / KEPT).stat().st_mtime_ns
    write_files(tmp_path, {KEPT: [HEADER, "9,99", "9,99", "9,999"]})
    os.utime(tmp_path / KEPT, ns=(mtime_ns, mtime_ns))
    write_files(
        tmp_path,
        {
            RESENT: ["RegularGrossPaid,EmployeeID", "25,2"],
            "raw_Payroll_new.txt": [HEADER],
        },
    )
    (tmp_path / WITHDRAWN).unlink()
    assert sorted_rows(synced_zone.sync()) == [
        ("employee", STAFF, "unchanged"),
        ("payroll", RESENT, "replaced"),
        ("payroll", KEPT, "unchanged"),
        ("payroll", "raw_Payroll_new.txt", "added"),
        ("payroll", WITHDRAWN, "removed"),
    ]
    assert pay(synced_zone) == [("1", 10), ("1", 10), ("2", 25)]
    assert sorted_rows(
        synced_zone.read(QUARANTINE_TABLE).select("file_name", "line_no", "line_text")
    ) == [(KEPT, 4, "1,ten")]
    assert synced_zone.read("title_master").isEmpty()

    second_run_mtimes = get_data_file_mtimes(synced_zone.zone.root)
    assert first_run_mtimes.items() < second_run_mtimes.items()
    assert {row.change_kind for row in synced_zone.sync().collect()} == {"unchanged"}
    assert get_data_file_mtimes(synced_zone.zone.root) == second_run_mtimes


def test_interrupted_sync_commits_nothing_and_retry_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    synced_zone = create_synced_zone(
        spark, write_files(tmp_path, {KEPT: [HEADER, "1,10"]})
    )
    original_write_batch = FolderStore.write_batch

    def fail_on_sync_state_write(store, table, *args):
        if table == SYNC_STATE_TABLE:
            raise InterruptedError
        return original_write_batch(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FolderStore, "write_batch", fail_on_sync_state_write)
        synced_zone.sync()
    assert pay(synced_zone) == []
    synced_zone.sync()
    assert pay(synced_zone) == [("1", 10)]

    (tmp_path / KEPT).unlink()
    assert (
        sorted_rows(synced_zone.sync()) == [("payroll", KEPT, "removed")]
        and pay(synced_zone) == []
    )


def test_missing_folder_or_hidden_file_is_not_treated_as_a_deletion(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        create_synced_zone(spark, TextFolder(str(tmp_path / "absent"))).sync()
    with pytest.raises(HiddenFilesError):
        create_synced_zone(
            spark, write_files(tmp_path, {"raw_Payroll/_b.csv": [HEADER, "1,10"]})
        ).sync()
