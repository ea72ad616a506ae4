"""Tests for job side outputs and for how stored tables handle reruns, out-of-order input and crashes."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caderneta.catalog import get_job_sql
from caderneta.errors import FeedError, IncompleteErasureError
from caderneta.plans.attendance.marks import (
    STATUS_COUNTS,
    attendance_status_pivot_job,
    branch_attendance_extract_job,
    status_counts_table_name,
)
from caderneta.plans.extracts.copies import enrollments_as_csv_job
from caderneta.plans.history.debts import (
    CURRENT_DEBTS,
    apply_debt_run,
    branch_snapshot_replace_job,
)
from caderneta.plans.history.enrollments import (
    enrollment_status_history_job,
    open_enrollment_history,
)
from caderneta.plans.history.ledger import (
    StoredLedger,
    ledger_upsert_job,
    split_nightly_batches,
)
from caderneta.plans.history.runs import get_latest_applied_runs, get_run_dates
from caderneta.plans.payments.listings import (
    LEDGER_BY_BRANCH,
    ledger_range_sorted_export_job,
)
from caderneta.plans.quality.responses import AUDIT_QUARANTINE, landing_page_audit_job
from caderneta.plans.reports.enrollments import enrollment_flow_job
from caderneta.plans.reports.run import ENROLLMENT_FLOW
from caderneta.plans.students.erasure import ERASED_STUDENTS, former_student_erasure_job
from caderneta.sources.feeds import read_table, read_tables
from caderneta.sources.stored import StoredTable, read_dataset
from tests.support import (
    SimulatedCrash,
    assert_same_result,
    changed_settings,
    raw_table,
    sorted_rows,
    run_sql,
    stopping_before_commit,
    write_tables,
)

MULTI_FILE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def export_folder(spark, root: str, name: str) -> Path:
    table = StoredTable(spark, root, name)
    return Path(table.path(table.current.export))


def records_by_file_name(export_dir: Path) -> list[dict]:
    records = []
    for file in sorted(export_dir.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_enrollment_flow_export_is_sorted_by_date_branch_and_course(
    spark, dirty_dir, root
):
    with changed_settings(spark, MULTI_FILE_CONF):
        flow_df = enrollment_flow_job(spark, dirty_dir, root)
    records = records_by_file_name(export_folder(spark, root, ENROLLMENT_FLOW))
    sort_keys = [
        (date.fromisoformat(record["Data"]), record["Unidade"], record["Curso"])
        for record in records
    ]
    assert sort_keys == sorted_rows(flow_df, "Data", "Unidade", "Curso")


def test_ledger_export_is_partitioned_by_branch_and_sorted_by_line_number(
    spark, dirty_dir, root
):
    with changed_settings(spark, MULTI_FILE_CONF):
        ledger_df = ledger_range_sorted_export_job(spark, dirty_dir, root)
    export_dir = export_folder(spark, root, LEDGER_BY_BRANCH)
    assert len(list(export_dir.glob("for_branch_code=1/*.csv"))) > 1
    for branch_code, row_count in sorted_rows(ledger_df.groupBy("branch_code").count()):
        records = records_by_file_name(export_dir / f"for_branch_code={branch_code}")
        assert [int(record["line_no"]) for record in records] == list(
            range(1, row_count + 1)
        )


def test_extract_reads_only_selected_branches_and_rejects_unknown_fields_in_strict_mode(
    spark, dirty_dir
):
    extract_df = branch_attendance_extract_job(
        spark, dirty_dir, labels=["Campo Ituvel", "Nowhere"]
    )
    assert {Path(file).parent.name for file in extract_df.inputFiles()} == {"part=-3"}
    with pytest.raises(FeedError, match="email"):
        branch_attendance_extract_job(spark, dirty_dir, strict=True)


def test_status_counts_are_stored_with_one_column_per_status(spark, dirty_dir, root):
    totals = dict(
        sorted_rows(
            attendance_status_pivot_job(spark, dirty_dir, root)
            .groupBy("status")
            .sum("marks")
        )
    )
    pivot_table = StoredTable(spark, root, STATUS_COUNTS)
    columns = pivot_table.current.notes["status_columns"]
    assert {"", "presente", "Presente"} < set(columns)
    assert (
        dict(
            zip(
                columns,
                pivot_table.read().agg(*map(F.sum, columns.values())).first(),
                strict=True,
            )
        )
        == totals
    )


def test_statuses_exceeding_pivot_limit_are_split_across_tables(spark, dirty_dir, root):
    with changed_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        counts_df = attendance_status_pivot_job(spark, dirty_dir, root)
    assert_same_result(
        counts_df, run_sql(dirty_dir, get_job_sql(attendance_status_pivot_job))
    )
    assert StoredTable(spark, root, STATUS_COUNTS).current.notes["column_groups"] == 3
    unpivoted_rows = [
        (*row[:3], status, mark_count)
        for pivot_table in (
            StoredTable(spark, root, status_counts_table_name(group))
            for group in range(3)
        )
        for row in sorted_rows(pivot_table.read())
        for status, mark_count in zip(
            pivot_table.current.notes["status_columns"], row[3:], strict=True
        )
    ]
    assert sorted(unpivoted_rows) == sorted_rows(counts_df)


def test_enrollments_can_be_exported_twice_to_same_directory(spark, dirty_dir, root):
    assert_same_result(
        enrollments_as_csv_job(spark, dirty_dir, root),
        enrollments_as_csv_job(spark, dirty_dir, root),
    )


def test_erasure_purges_own_old_versions_and_reports_those_it_cannot_remove(
    spark, tmp_path, root
):
    enrollment = {"codigo_aluno": "1", "nome": "Ana", "data_matricula": "1/1/2024"}
    data_dir = write_tables(tmp_path / "in", {"enrollments": [enrollment]})
    external_copy_dir = Path(root, "enrollments", "v00000001")
    former_student_erasure_job(spark, data_dir, root, before=date(2024, 1, 1))
    shutil.copytree(next(Path(root, "enrollments").glob("v*")), external_copy_dir)
    with pytest.raises(IncompleteErasureError, match=f"{external_copy_dir}'"):
        former_student_erasure_job(spark, data_dir, root)
    files = Path(root, "enrollments").rglob("*.parquet")
    assert {
        file.parent
        for file in files
        if "Ana" in pq.read_table(file)["nome"].to_pylist()
    } == {external_copy_dir}
    assert sorted_rows(read_dataset(spark, root, ERASED_STUDENTS)) == [
        (1, "1", date(2024, 1, 1))
    ]


def test_audit_quarantines_invalid_pages_with_response_bodies(spark, dirty_dir, root):
    invalid_df = landing_page_audit_job(spark, dirty_dir, root).filter(
        "verdict NOT IN ('ok', 'empty')"
    )
    expected_df = invalid_df.join(
        read_table(spark, dirty_dir, "report_pages").distinct(), "page_id"
    )
    columns = ["page_id", "verdict", "body"]
    assert_same_result(
        read_dataset(spark, root, AUDIT_QUARANTINE).select(*columns),
        expected_df.select(*columns),
    )


def test_debt_run_atomically_overwrites_only_its_own_branches(spark, root):
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    rows = [
        (1, january, None),
        (2, january, None),
        (3, january, None),
        (2, february, None),
        (3, february, "Juro"),
    ]
    snapshots_df = raw_table(
        spark, "debt_snapshots", "branch_code run_date conceito", *rows
    )
    table = StoredTable(spark, root, CURRENT_DEBTS)
    apply_debt_run(table, snapshots_df, january)
    unchanged_files = table.read([1]).inputFiles()

    with stopping_before_commit(CURRENT_DEBTS), pytest.raises(SimulatedCrash):
        apply_debt_run(table, snapshots_df, february)
    assert (
        sorted_rows(read_dataset(spark, root, CURRENT_DEBTS), "run_date")
        == [(january,)] * 3
    )

    assert [
        apply_debt_run(table, snapshots_df, run_date)
        for run_date in (february, february, january)
    ] == [True, False, False]
    assert sorted_rows(get_latest_applied_runs(table)) == [
        (1, january),
        (2, february),
        (3, february),
    ]
    assert sorted_rows(table.read(), "branch_code", "run_date") == [
        (1, january),
        (2, february),
    ]
    assert table.read([1]).inputFiles() == unchanged_files


def test_debt_runs_can_be_applied_in_reverse_order(spark, dirty_dir, root):
    snapshots_df = read_table(spark, dirty_dir, "debt_snapshots")
    table = StoredTable(spark, root, CURRENT_DEBTS)
    for run_date in reversed(get_run_dates(snapshots_df)):
        apply_debt_run(table, snapshots_df, run_date)
    assert_same_result(
        table.read(), run_sql(dirty_dir, get_job_sql(branch_snapshot_replace_job))
    )


def test_refetches_can_be_merged_in_reverse_order_and_replayed(spark, dirty_dir, root):
    ledger_df, refetches_df = read_tables(
        spark, dirty_dir, "payment_ledger", "ledger_refetches"
    )
    stored_ledger = StoredLedger(spark, root)
    stored_ledger.start(ledger_df)
    for batch in reversed(list(split_nightly_batches(refetches_df, 3))):
        stored_ledger.merge(batch)
    assert_same_result(
        ledger_upsert_job(spark, dirty_dir, root),
        run_sql(dirty_dir, get_job_sql(ledger_upsert_job)),
    )
    null_code_count = sum(
        df.filter("codigo_cobranca IS NULL").distinct().count()
        for df in (ledger_df, refetches_df)
    )
    assert StoredLedger(spark, root).quarantine.read().count() == null_code_count > 0


def test_applying_enrollment_runs_is_idempotent(spark, dirty_dir, root):
    history_df = enrollment_status_history_job(spark, dirty_dir, root)
    version = open_enrollment_history(spark, root).current.version
    assert_same_result(
        enrollment_status_history_job(spark, dirty_dir, root), history_df
    )
    assert open_enrollment_history(spark, root).current.version == version
