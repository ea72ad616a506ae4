"""Streams give the result of their SQL statement however rows are batched, and wherever they are stopped."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from caderneta.catalog import get_job_sql
from caderneta.session import ROCKSDB_STATE_SETTINGS
from caderneta.sources.feeds import read_table
from caderneta.sources.landing import land_pages, read_landing_stream
from caderneta.streaming import attendance, enrollments, pages, payments, runner
from tests.dirty_tables import generate_dirty_tables
from tests.support import (
    arrow_table,
    assert_same_result,
    recording_reads,
    records,
    sorted_rows,
    run_sql,
    stopping_before_commit,
)

ATTENDANCE_COLUMNS = "codigo_aluno nome_turma sala_aula data_aula presente"

# Each stream with the tables that a batch commits to, one after another.
STREAMS = {
    pages.stream_page_ingest_job: [pages.raw_table_name("debts"), pages.INGESTED_PAGES],
    pages.stream_landing_health_job: [pages.WATCHED_PAGES, pages.LANDING_HEALTH],
    attendance.stream_attendance_summary_job: [
        attendance.LIVE_COUNTS,
        attendance.RECENT_COUNTS,
        attendance.LIVE_SUMMARY,
    ],
    attendance.stream_absence_alerts_job: [attendance.ABSENCE_ALERTS],
    enrollments.stream_enrollment_flow_job: [enrollments.LIVE_FLOW],
    payments.stream_payment_matching_job: [payments.PAYMENT_MATCHES],
    payments.stream_daily_takings_job: [
        payments.PAYMENT_VERSIONS,
        payments.DAILY_TAKINGS,
    ],
}


def write_input_files(folder: Path, **tables: list[dict]) -> str:
    """Add one file of rows to each of these tables, and return the data folder."""
    for name, rows in tables.items():
        files = folder / f"{name}.parquet"
        files.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), files / f"{len(list(files.iterdir()))}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_that_is_stopped_within_a_batch_loses_and_doubles_nothing(
    spark, tmp_path, root, monkeypatch, job
):
    monkeypatch.setattr(runner, "BATCHES_PER_MERGE", 2)
    tables = generate_dirty_tables(seed=1)
    deliveries = len(STREAMS[job]) + 2
    data_dir = write_input_files(tmp_path, branches=tables.pop("branches"))
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    pending = [
        {name: rows[place::deliveries] for name, rows in tables.items()}
        for place in range(deliveries)
    ]

    def assert_caught_up() -> None:
        assert_same_result(
            job(spark, data_dir, root, files_per_batch=1),
            run_sql(data_dir, get_job_sql(job)),
        )

    write_input_files(tmp_path, **pending.pop())
    write_input_files(tmp_path, **pending.pop())
    assert_caught_up()
    for table in STREAMS[job]:
        write_input_files(tmp_path, **pending.pop())
        with stopping_before_commit(table), pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            job(spark, data_dir, root)
        assert_caught_up()

    # Without Spark's own record of the last batch, that batch is offered again although all tables have it.
    for record in Path(root).glob(f"progress/*/commits/*{deliveries - 1}*"):
        record.unlink()
    assert_caught_up()


@pytest.mark.parametrize(
    ("job", "opened_tables"),
    [
        (payments.stream_payment_matching_job, set()),
        (payments.stream_daily_takings_job, {payments.PAYMENT_VERSIONS}),
        (attendance.stream_attendance_summary_job, {attendance.RECENT_COUNTS}),
    ],
    ids=["matching", "takings", "attendance"],
)
def test_a_small_batch_does_not_read_untouched_history(
    spark, tmp_path, root, job, opened_tables
):
    payment = {
        "codigo_cobranca": "new",
        "estado": "confirmado",
        "valor": "5",
        "fetched_at": datetime(2025, 8, 1),
    }
    history = generate_dirty_tables()
    history["ledger_refetches"].append(
        {**payment, "row_id": -10_000, "data_pagamento": "1/4/2025"}
    )
    job(spark, write_input_files(tmp_path, **history), root)
    data_dir = write_input_files(
        tmp_path,
        payment_detail=[
            {"row_id": -9_999, "codigo_cobranca": "7", "data": "30/6/2025"}
        ],
        ledger_refetches=[{**payment, "row_id": -9_999, "data_pagamento": "30/6/2025"}],
        attendance=records(
            ATTENDANCE_COLUMNS, ("1", "T1", "Cozinha", "29/6/2025", "Ausente")
        ),
    )
    with recording_reads() as opened:
        result = job(spark, data_dir, root)
    assert_same_result(result, run_sql(data_dir, get_job_sql(job)))
    assert {table for table, _ in opened} - {STREAMS[job][-1]} == opened_tables
    assert {part for table, part in opened if table == payments.PAYMENT_VERSIONS} <= {
        "2025-04-01",
        "2025-06-01",
    }


def payment_rows(first_id: int, *codes: str) -> list[dict]:
    dates = {"data_pagamento": "1/3/2025", "data": "8/3/2025"}
    return [
        {"row_id": row_id, "codigo_cobranca": code, **dates}
        for row_id, code in enumerate(codes, first_id)
    ]


def test_matching_keeps_its_state_on_disk_and_copies_only_crowded_codes(
    spark, tmp_path, root
):
    job, plain, (provider,) = (
        payments.stream_payment_matching_job,
        spark.newSession(),
        ROCKSDB_STATE_SETTINGS,
    )
    plain.conf.unset(provider)
    ledger = payment_rows(0, "rare", *["crowded"] * 2_000)
    lines = payment_rows(0, "rare", "crowded", "crowded later")
    job(
        plain,
        write_input_files(tmp_path, payment_ledger=ledger, payment_detail=lines),
        root,
    )
    progress = Path(root, "progress", payments.PAYMENT_MATCHES)
    assert ROCKSDB_STATE_SETTINGS[provider] in (progress / "offsets" / "0").read_text()
    assert plain.conf.get(provider, None) is None
    held = (
        spark.read.format("statestore").option("joinSide", "right").load(str(progress))
    )
    assert sorted_rows(held.select("value.codigo_cobranca")) == [
        *[("crowded",)] * 3,
        ("crowded later",),
        ("rare",),
    ]

    ledger = payment_rows(5_000, *["crowded later"] * 2_000)
    lines = payment_rows(5_000, "rare", "crowded")
    data_dir = write_input_files(tmp_path, payment_ledger=ledger, payment_detail=lines)
    assert_same_result(job(plain, data_dir, root), run_sql(data_dir, get_job_sql(job)))


def test_matching_resumes_progress_in_which_all_codes_are_salted(spark, tmp_path, root):
    job = payments.stream_payment_matching_job
    rows = payment_rows(0, *"abcdefghijkl")
    data_dir = write_input_files(tmp_path, payment_ledger=rows, payment_detail=[])
    feeds = (
        runner.read_stream(spark, data_dir, feed)
        for feed in ("payment_ledger", "payment_detail")
    )
    payments.start_payment_matching(*feeds, root).awaitTermination()
    write_input_files(tmp_path, payment_detail=rows)
    assert_same_result(job(spark, data_dir, root), run_sql(data_dir, get_job_sql(job)))


def test_a_moving_anchor_changes_groups_that_got_no_new_mark(spark, tmp_path, root):
    write_input_files(tmp_path, branches=[{"unidade": "A"}])

    def recent_after(*marks: tuple) -> list[tuple]:
        data_dir = write_input_files(
            tmp_path, attendance=records(ATTENDANCE_COLUMNS, *marks)
        )
        return sorted_rows(
            attendance.stream_attendance_summary_job(spark, data_dir, root),
            "Presente",
            "Presente_30",
        )

    assert recent_after(("1", "T", "Cozinha", "", "Presente")) == [(1, None)]
    assert recent_after(("1", "T", "Cozinha", "1/3/2025", "Presente")) == [(2, 1)]
    assert recent_after(("2", "T", "Sala", "31/3/2025", None)) == [(2, 1)]
    assert recent_after(("2", "T", "Sala", "1/4/2025", None)) == [(2, None)]


def test_a_presence_posted_late_withdraws_an_alert_while_the_stream_runs(
    spark, tmp_path, root
):
    absences = [
        ("1", "T", "Cozinha", f"{day}/3/2025", "Ausente") for day in (1, 2, 2, 3)
    ]
    marks = runner.read_stream(
        spark,
        write_input_files(tmp_path, attendance=records(ATTENDANCE_COLUMNS, *absences)),
        "attendance",
    )
    stream = attendance.start_absence_alerts(marks, root, every="100 milliseconds")
    try:
        stream.processAllAvailable()
        assert sorted_rows(
            attendance.absence_alerts_table(spark, root).read(), "missed_days"
        ) == [(3,)]
        presence = arrow_table(
            "attendance",
            records(
                ATTENDANCE_COLUMNS,
                ("1", "T", "Cozinha", "1/3/2025", "Presente com atraso"),
            ),
        )
        spark.createDataFrame(presence).coalesce(1).write.parquet(
            str(tmp_path / "attendance.parquet"), mode="append"
        )
        stream.processAllAvailable()
        assert attendance.absence_alerts_table(spark, root).read().isEmpty()
    finally:
        stream.stop()


def test_pages_can_be_ingested_straight_from_a_landing_folder(spark, dirty_dir, root):
    landing = land_pages(read_table(spark, dirty_dir, "report_pages"))
    pages.start_page_ingest(
        read_landing_stream(spark, landing), root
    ).awaitTermination()
    expected = run_sql(dirty_dir, get_job_sql(pages.stream_page_ingest_job))
    assert_same_result(pages.ingest_totals(spark, root), expected)
