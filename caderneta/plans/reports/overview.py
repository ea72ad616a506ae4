"""The student overview report, which joins five of the other published tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caderneta.errors import MissingTableError
from caderneta.operators.aggregates import distinct_rows
from caderneta.operators.columns import try_cast_columns
from caderneta.operators.joins import join_outer_chain
from caderneta.plans.reports.attendance import publish_attendance_summary
from caderneta.plans.reports.enrollments import publish_enrollments
from caderneta.plans.reports.installments import publish_debts, publish_receivables
from caderneta.plans.reports.payments import publish_payments
from caderneta.plans.reports.run import (
    ATTENDANCE_SUMMARY,
    DEBTS,
    ENROLLMENTS,
    OVERVIEW,
    PAYMENTS,
    RECEIVABLES,
    ReportRun,
)
from caderneta.plans.reports.summaries import (
    count_active_contracts,
    summarize_overdue,
    summarize_paid,
    summarize_upcoming,
)
from caderneta.schemas import FEED_COLUMNS, REPORT_STUDENT_KEYS
from caderneta.session import run_concurrently

OVERVIEW_INPUTS = (ENROLLMENTS, ATTENDANCE_SUMMARY, PAYMENTS, DEBTS, RECEIVABLES)

# Count columns that downstream consumers expect as doubles.
_DOUBLE_COUNTS = ("Qt_Pagamentos", "Qt_Parcelas_Vencidas", "Qt_Parcelas_A_Vencer")


def build_student_overview(
    enrollments: DataFrame,
    attendance_summary: DataFrame,
    payments: DataFrame,
    debts: DataFrame,
    receivables: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Join names, contracts, attendance and financial totals for every student in any of the five tables.

    The grain is one row per student, name spelling and class. A student's totals repeat on each of their rows,
    so they must not be summed across rows; use `student_balance_sheet` for that. Missing values stay null.
    """
    student_names = distinct_rows(enrollments, [*REPORT_STUDENT_KEYS, "Nome"])
    summaries = [
        count_active_contracts(enrollments),
        summarize_paid(payments),
        summarize_overdue(debts, strict),
        summarize_upcoming(receivables, debts, strict),
    ]
    joined = join_outer_chain(
        [student_names, attendance_summary], REPORT_STUDENT_KEYS, summaries
    )
    leading_columns = [*student_names.columns, "Contratos_ativos"]
    reordered = joined.select(
        *leading_columns,
        *(name for name in joined.columns if name not in leading_columns),
    )
    return try_cast_columns(reordered, dict.fromkeys(_DOUBLE_COUNTS, "double"))


def publish_overview(run: ReportRun) -> DataFrame:
    """Publish the overview from the stored tables, recording the version of each input."""
    tables = [run.table(name) for name in OVERVIEW_INPUTS]
    missing = [table.name for table in tables if not table.exists]
    if missing:
        raise MissingTableError(
            f"The overview needs the stored tables {missing} under {run.root}; publish them first"
        )
    overview = build_student_overview(
        *(table.read() for table in tables), strict=run.strict
    )
    return run.publish(
        overview,
        OVERVIEW,
        inputs={table.name: table.current.version for table in tables},
    )


def student_overview_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish each student's names, active contracts, kitchen attendance and paid, overdue and upcoming amounts.

    The five input tables are written first. They are also exported if `out_dir` is given.
    """
    run = ReportRun.over_tables(spark, data_dir, FEED_COLUMNS, out_dir, strict)
    input_publishers = (
        publish_attendance_summary,
        publish_payments,
        publish_enrollments,
        publish_debts,
        publish_receivables,
    )
    run_concurrently(
        spark,
        (
            partial(publish, replace(run, export=out_dir is not None))
            for publish in input_publishers
        ),
    )
    return publish_overview(run)
