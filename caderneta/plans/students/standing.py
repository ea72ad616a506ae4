"""At-risk student list and branch scorecard, built from the overview report's summaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum, safe_divide
from caderneta.operators.aggregates import aggregate_by, union_by_name
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.joins import join_fill_zero
from caderneta.plans.reports.attendance import (
    RECENT_COLUMNS,
    build_attendance_summary_from_feed,
)
from caderneta.plans.reports.installments import (
    build_debts_report,
    build_receivables_report,
)
from caderneta.plans.reports.normalize import (
    normalize_debts,
    normalize_enrollments,
    normalize_payment_detail,
    normalize_payment_ledger,
    normalize_receivables,
)
from caderneta.plans.reports.payments import build_payments_report
from caderneta.plans.reports.summaries import (
    count_active_contracts,
    summarize_overdue,
    summarize_paid,
    summarize_upcoming,
)
from caderneta.schemas import FEED_COLUMNS, REPORT_STUDENT_KEYS
from caderneta.sources.feeds import read_tables


def students_at_risk(
    contracts: DataFrame,
    attendance: DataFrame,
    overdue: DataFrame,
    max_days_absent: int = rules.RECENT_DAYS,
    min_installments: int = 2,
) -> DataFrame:
    """Return students with an active contract who are `absent` from kitchen lessons, `behind` on payments, or `both`.

    Takes the outputs of `count_active_contracts`, `build_attendance_summary` and `summarize_overdue`. A student with
    no kitchen attendance records is not considered absent, as their practical lessons may not have started.
    """
    student_attendance = aggregate_by(
        attendance,
        REPORT_STUDENT_KEYS,
        {
            "last_presence": F.max("UltimaPresenca"),
            "days_away": F.datediff(
                F.max("UltimaFreqLancada"), F.max("UltimaPresenca")
            ),
        },
    ).withColumn(
        "absent",
        F.col("last_presence").isNull() | (F.col("days_away") > max_days_absent),
    )
    arrears = overdue.select(
        *REPORT_STUDENT_KEYS, "Valor_Vencido", "Qt_Parcelas_Vencidas"
    )
    students = join_fill_zero(
        contracts.join(student_attendance, REPORT_STUDENT_KEYS, "left"),
        arrears,
        REPORT_STUDENT_KEYS,
    )

    is_absent = F.col("absent")
    is_delinquent = F.col("Qt_Parcelas_Vencidas") >= min_installments
    reason = (
        F.when(is_absent & is_delinquent, "both")
        .when(is_absent, "absent")
        .otherwise("behind")
    )
    return (
        students.filter(is_absent | is_delinquent)
        .withColumn("reason", reason)
        .drop("absent")
    )


def branch_scorecard(
    branches: DataFrame,
    contracts: DataFrame,
    attendance: DataFrame,
    paid: DataFrame,
    overdue: DataFrame,
    upcoming: DataFrame,
) -> DataFrame:
    """Return one row per listed branch, aggregated from the overview's five summaries so each student counts once."""
    recent_record_count = sum(F.col(name) for name in RECENT_COLUMNS.values())
    measures = {
        "active_students": F.count("Contratos_ativos"),
        "debtors": F.count_if(F.col("Valor_Vencido") > 0),
        "paid": decimal_sum("Valor_Pago"),
        "overdue": decimal_sum("Valor_Vencido"),
        "upcoming": decimal_sum("Valor_a_Pagar"),
        "recent_presence": safe_divide(
            F.sum(RECENT_COLUMNS[rules.PRESENT]), F.sum(recent_record_count)
        ),
    }
    labels = branches.select(F.col("unidade").alias("Unidade"))
    totals = aggregate_by(
        union_by_name(labels, contracts, attendance, paid, overdue, upcoming),
        ["Unidade"],
        measures,
    )
    # An unpartitioned window is safe here: there is only one row per listed branch.
    return cast_decimals_to_double(
        totals.withColumn("paid_rank", F.rank().over(Window.orderBy(F.desc("paid"))))
    )


def students_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call list of students with an active contract who stopped attending or are behind on payments."""
    tables = read_tables(
        spark, data_dir, "branches", "enrollments", "attendance", "debts"
    )
    branches, enrollments, attendance, debts = tables
    return students_at_risk(
        count_active_contracts(normalize_enrollments(enrollments, branches)),
        build_attendance_summary_from_feed(attendance, branches),
        summarize_overdue(build_debts_report(normalize_debts(debts, branches))),
    )


def branch_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all branches by active students, financial totals and recent kitchen attendance."""
    tables = read_tables(spark, data_dir, "branches", *FEED_COLUMNS)
    branches, ledger, detail, debts, receivables, enrollments, attendance = tables
    payments = build_payments_report(
        normalize_payment_ledger(ledger, branches),
        normalize_payment_detail(detail, branches),
    )
    overdue = build_debts_report(normalize_debts(debts, branches))
    return branch_scorecard(
        branches,
        count_active_contracts(normalize_enrollments(enrollments, branches)),
        build_attendance_summary_from_feed(attendance, branches),
        summarize_paid(payments),
        summarize_overdue(overdue),
        summarize_upcoming(
            build_receivables_report(normalize_receivables(receivables, branches)),
            overdue,
        ),
    )
