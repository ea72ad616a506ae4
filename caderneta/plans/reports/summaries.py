"""Per-student aggregations used by the overview. Each takes a published report as input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum
from caderneta.functions.cells import is_bad_number, parse_number
from caderneta.operators.aggregates import (
    group_count,
    aggregate_by,
    drop_null_keys,
    most_frequent,
)
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.filters import (
    require_empty,
    filter_after_max,
    filter_equals,
    filter_regex,
)
from caderneta.plans.reports.installments import (
    build_debts_report,
    build_receivables_report,
)
from caderneta.plans.reports.normalize import read_normalized
from caderneta.plans.reports.payments import build_payments_report
from caderneta.schemas import REPORT_STUDENT_KEYS


def summarize_paid(payments: DataFrame, status: str = rules.CONFIRMED) -> DataFrame:
    """Return the total, count and latest date of confirmed payments per student.

    Payments without a detail line have no student key and are excluded.
    """
    aggregations = {
        "Valor_Pago": decimal_sum("Valor"),
        "Qt_Pagamentos": F.count("CodigoCobranca"),
        "Data_Ultimo_Pago": F.max("DataPagamento"),
    }
    return cast_decimals_to_double(
        aggregate_by(
            filter_equals(payments, "Estado", status), REPORT_STUDENT_KEYS, aggregations
        )
    )


def summarize_overdue(debts: DataFrame, strict: bool = False) -> DataFrame:
    """Return the overdue amount, overdue installment count and earliest due date per student.

    An unparseable amount is excluded from the sum, or raises an error if `strict`.
    """
    if strict:
        _validate_numeric_columns(debts, "ValorDivida")
    aggregations = {
        "Valor_Vencido": decimal_sum(parse_number("ValorDivida")),
        "Qt_Parcelas_Vencidas": F.count("Parcela"),
        "Data_Primeiro_Vencimento": F.min("DataVencimento"),
    }
    return cast_decimals_to_double(
        aggregate_by(debts, REPORT_STUDENT_KEYS, aggregations)
    )


def summarize_upcoming(
    receivables: DataFrame, debts: DataFrame, strict: bool = False
) -> DataFrame:
    """Summarize each student's receivables due after the latest due date across all students' debts.

    The receivables feed also contains recently overdue installments; the cutoff prevents double counting.
    `Parcela_Contrato` is the most frequent installment amount and `Qt_Total_Parcelas` the highest installment number.
    """
    if strict:
        _validate_numeric_columns(receivables, "Saldo", "Parcela")
    upcoming = filter_after_max(
        drop_null_keys(receivables, REPORT_STUDENT_KEYS),
        "DataVencimento",
        debts,
        "DataVencimento",
    )
    stats_by_amount = (
        upcoming.withColumns(
            {
                "amount": parse_number("Saldo"),
                "number": parse_number("Parcela").cast("double"),
            }
        )
        .groupBy(*REPORT_STUDENT_KEYS, "amount")
        .agg(
            F.count("*").alias("rows"),
            F.count("number").alias("numbered"),
            F.max("number").alias("last_number"),
            F.min("DataVencimento").alias("first_due"),
        )
    )
    aggregations = {
        "Valor_a_Pagar": decimal_sum(F.col("amount") * F.col("rows")),
        "Parcela_Contrato": most_frequent("amount", "rows"),
        "Qt_Parcelas_A_Vencer": F.sum("numbered"),
        "Qt_Total_Parcelas": F.max("last_number"),
        "Data_Proximo_Vencimento": F.min("first_due"),
    }
    return cast_decimals_to_double(
        aggregate_by(stats_by_amount, REPORT_STUDENT_KEYS, aggregations)
    )


def count_active_contracts(
    enrollments: DataFrame,
    status_pattern: str = rules.ENABLED_STATUS_PATTERN,
    course_pattern: str = rules.LONG_COURSE_PATTERN,
) -> DataFrame:
    """Count each student's enabled enrollments in long courses."""
    active_enrollments = filter_regex(
        filter_regex(enrollments, "Estado", status_pattern), "Curso", course_pattern
    )
    return group_count(
        active_enrollments, REPORT_STUDENT_KEYS, "Matricula", "Contratos_ativos"
    )


def _validate_numeric_columns(report: DataFrame, *columns: str) -> None:
    for column in columns:
        invalid_rows = report.filter(is_bad_number(column)).select(
            *REPORT_STUDENT_KEYS, column
        )
        require_empty(invalid_rows, f"{column} is not always a dot-decimal number")


def paid_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize confirmed payments per student."""
    return summarize_paid(
        build_payments_report(
            *read_normalized(spark, data_dir, "payment_ledger", "payment_detail")
        )
    )


def overdue_summary_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Summarize overdue installments per student."""
    return summarize_overdue(
        build_debts_report(*read_normalized(spark, data_dir, "debts")), strict
    )


def upcoming_summary_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Summarize upcoming installments per student, excluding overdue ones."""
    receivables, debts = read_normalized(spark, data_dir, "receivables", "debts")
    return summarize_upcoming(
        build_receivables_report(receivables), build_debts_report(debts), strict
    )


def active_contracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each student's active enrollments in long courses."""
    return count_active_contracts(*read_normalized(spark, data_dir, "enrollments"))
