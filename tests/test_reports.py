"""Tests comparing the published tables for the small school dataset with hand-computed results."""

from datetime import date

import pytest

from caderneta import rules
from caderneta.errors import FeedError, MissingTableError
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.joins import join_outer_chain
from caderneta.plans.reports import run as tables
from caderneta.plans.reports.attendance import (
    attendance_recent,
    attendance_report_job,
    build_attendance_summary,
    attendance_totals,
    last_presence,
)
from caderneta.plans.reports.enrollments import build_enrollment_flow
from caderneta.plans.reports.installments import debts_report_job
from caderneta.plans.reports.normalize import (
    normalize_attendance,
    normalize_payment_detail,
    normalize_payment_ledger,
    with_branch_label,
)
from caderneta.plans.reports.payments import build_payments_report, payments_report_job
from caderneta.plans.reports.refresh import PUBLISHED_TABLES, refresh_reports
from caderneta.plans.reports.summaries import overdue_summary_job, upcoming_summary_job
from caderneta.schemas import REPORT_STUDENT_CLASS_KEYS
from caderneta.sources.exports import read_export
from caderneta.sources.feeds import build_branch_table, read_tables
from caderneta.sources.stored import read_dataset
from tests.small_school import BRANCHES, write_all_landing_pages
from tests.support import assert_same_result, raw_table, sorted_rows


def day(month: int, day_of_month: int) -> date:
    return date(2019, month, day_of_month)


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory) -> str:
    """Run a strict refresh on the small school dataset and return the output directory."""
    root = str(tmp_path_factory.mktemp("published"))
    landing = write_all_landing_pages(tmp_path_factory.mktemp("landing"))
    refresh_reports(
        spark, str(landing), root, BRANCHES, strict=True, layout="responses"
    )
    return root


def test_payments_use_student_and_date_from_first_detail_row(spark, school):
    columns = "Unidade CodigoCobranca Conta CodigoAluno DataRegistro DataPagamento _merge Ano Mês Dia".split()
    assert sorted_rows(read_dataset(spark, school, tables.PAYMENTS), *columns) == [
        ("A", "1", "Caixa", "10", day(1, 10), day(1, 9), "both", "2019", "1", "9"),
        (
            "A",
            "2",
            rules.DEFAULT_ACCOUNT,
            "10",
            day(2, 5),
            day(2, 4),
            "both",
            "2019",
            "2",
            "4",
        ),
        ("A", "3", "Caixa", "11", day(3, 1), day(3, 1), "both", "2019", "3", "1"),
        ("A", "4", "", None, day(3, 2), None, "left_only", None, None, None),
        ("B", "1", "Caixa", "10", day(1, 15), day(1, 14), "both", "2019", "1", "14"),
    ]


def test_row_level_reports_exclude_only_interest_rows(spark, school):
    expected = {
        tables.DEBTS: 3,
        tables.RECEIVABLES: 6,
        tables.ENROLLMENTS: 6,
        tables.ATTENDANCE: 7,
    }
    assert {
        name: read_dataset(spark, school, name).count() for name in expected
    } == expected


def test_enrollment_flow_includes_days_without_enrollments_only_with_full_join(
    spark, school
):
    expected = [
        (day(1, 7), "A", "CONFEITARIA-PRO", 1, 0, 1),
        (day(1, 7), "A", "Gastronomia", 2, 0, 2),
        (day(1, 7), "B", "Sushi", 1, 0, 1),
        (day(2, 4), "A", "Gastronomia", 1, 1, 0),
    ]
    assert sorted_rows(read_dataset(spark, school, tables.ENROLLMENT_FLOW)) == expected
    full_flow_df = build_enrollment_flow(
        read_dataset(spark, school, tables.ENROLLMENTS), how="full"
    )
    assert sorted_rows(full_flow_df) == [
        *expected,
        (day(2, 20), "A", "Gastronomia", 0, 1, -1),
    ]


def test_attendance_summary_uses_latest_lesson_in_any_room_as_reference_date(
    spark, school
):
    assert sorted_rows(read_dataset(spark, school, tables.ATTENDANCE_SUMMARY)) == [
        ("A", "10", "T1", day(3, 1), day(3, 31), 1, 0, 2, 1, 0, 1),
        ("A", "10", "T2", day(1, 10), day(3, 31), 0, 0, 1, None, None, None),
        ("A", "11", "T1", None, None, 0, 1, 0, 0, 1, 0),
    ]


def test_attendance_summary_accepts_custom_window_room_and_class_column(spark, school):
    attendance_df = read_dataset(spark, school, tables.ATTENDANCE)
    summary_df = build_attendance_summary(
        attendance_df, days=0, room="Sala", class_column="Turno"
    )
    assert sorted_rows(summary_df, "NomeTurma", "Ausente_30") == [("Manha", 1)]


def test_overview_has_one_row_per_name_variant_and_class(spark, school):
    overview_df, summary_df = (
        read_dataset(spark, school, name)
        for name in (tables.OVERVIEW, tables.ATTENDANCE_SUMMARY)
    )
    null_totals = (None,) * 3
    null_upcoming = (None,) * 5
    ana_metrics = (250.5, 2, day(2, 4), *null_totals, 1100, 250, 4, 11, day(4, 10))
    davi_metrics = (40, 1, day(1, 14), *null_totals, *null_upcoming)
    assert sorted_rows(overview_df.drop(*summary_df.columns[3:])) == [
        ("A", "10", "Ana", 2, "T1", *ana_metrics),
        ("A", "10", "Ana", 2, "T2", *ana_metrics),
        (
            "A",
            "11",
            "Bia",
            None,
            "T1",
            *null_totals,
            250,
            1,
            day(2, 10),
            *null_upcoming,
        ),
        ("A", "12", "Caio", None, None, *null_totals, *null_totals, *null_upcoming),
        ("B", "10", "Davi", None, None, *davi_metrics),
        ("B", "10", "Davi S", None, None, *davi_metrics),
        ("B", "99", None, None, None, *null_totals, 0, 1, day(3, 20), *null_upcoming),
    ]
    assert_same_result(
        overview_df.select(*summary_df.columns).dropna(subset="NomeTurma"), summary_df
    )


@pytest.mark.parametrize("name", PUBLISHED_TABLES)
def test_exports_match_tables_except_for_payments_course_column(spark, school, name):
    stored_df = cast_decimals_to_double(read_dataset(spark, school, name))
    assert_same_result(
        read_export(spark, school, name),
        stored_df.drop("Curso") if name == tables.PAYMENTS else stored_df,
    )


def test_payments_with_null_code_match_only_within_branch(spark):
    ledger_df = raw_table(spark, "payment_ledger", "branch_code", (1,), (2,))
    detail_df = raw_table(spark, "payment_detail", "codigo_aluno", ("10",))
    report_df = build_payments_report(
        normalize_payment_ledger(ledger_df, build_branch_table(spark, BRANCHES)),
        normalize_payment_detail(detail_df, "A"),
    )
    assert sorted_rows(report_df, "Unidade", "CodigoAluno", "_merge") == [
        ("A", "10", "both"),
        ("B", None, "left_only"),
    ]


def test_rerun_produces_same_table_and_export(spark, dirty_dir, root):
    first_result = debts_report_job(spark, dirty_dir, root).toArrow()
    assert_same_result(debts_report_job(spark, dirty_dir, root), first_result)
    assert_same_result(read_export(spark, root, tables.DEBTS), first_result)


@pytest.mark.parametrize(
    ("job", "table", "listing"),
    [
        (attendance_report_job, tables.ATTENDANCE, tables.UNPARSEABLE_HOURS),
        (payments_report_job, tables.PAYMENTS, tables.BAD_LEDGER_ROWS),
    ],
)
def test_strict_report_records_invalid_rows_and_publishes_nothing(
    spark, dirty_dir, root, job, table, listing
):
    with pytest.raises(Exception, match="Expected a .*, found"):
        job(spark, dirty_dir, root, strict=True)
    assert read_dataset(spark, root, listing).count() > 0
    with pytest.raises(MissingTableError):
        read_dataset(spark, root, table)


@pytest.mark.parametrize("job", [overdue_summary_job, upcoming_summary_job])
def test_strict_summary_rejects_unparseable_numbers(spark, dirty_dir, job):
    with pytest.raises(FeedError, match="dot-decimal"):
        job(spark, dirty_dir, strict=True)


def test_strict_normalization_ignores_unlisted_branches(spark):
    branches_df = build_branch_table(spark, BRANCHES)
    ledger_df = raw_table(
        spark, "payment_ledger", "branch_code valor", (1, "5"), (3, "isento")
    )
    attendance_df = raw_table(
        spark, "attendance", "branch_code horario_aula", (1, "08:00"), (3, "8h")
    )
    assert sorted_rows(
        normalize_payment_ledger(ledger_df, branches_df, strict=True), "Valor"
    ) == [(5,)]
    assert sorted_rows(
        normalize_attendance(attendance_df, branches_df, strict=True), "Turno"
    ) == [("Manha",)]


def test_every_ledger_row_is_either_published_or_quarantined(spark, dirty_dir, root):
    published_count = payments_report_job(spark, dirty_dir, root).count()
    input_count = with_branch_label(
        *read_tables(spark, dirty_dir, "payment_ledger", "branches")
    ).count()
    assert (
        published_count + read_dataset(spark, root, tables.BAD_LEDGER_ROWS).count()
        == input_count
    )


def test_attendance_summary_matches_joined_aggregates_regardless_of_partitioning(
    spark, dirty_dir
):
    attendance_df = normalize_attendance(
        *read_tables(spark, dirty_dir, "attendance", "branches")
    )
    aggregate_dfs = [
        aggregate(attendance_df)
        for aggregate in (last_presence, attendance_totals, attendance_recent)
    ]
    assert_same_result(
        build_attendance_summary(attendance_df.repartition(5)),
        join_outer_chain([], REPORT_STUDENT_CLASS_KEYS, aggregate_dfs),
    )
