"""Extracts that pair raw values with parsed or derived ones, for tracing a figure back to its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import net_change
from caderneta.functions.cells import (
    is_bad_date,
    is_bad_number,
    parse_date_lenient,
    parse_date_strict,
    to_number,
)
from caderneta.functions.dates import add_date_parts, subtract_days
from caderneta.functions.lessons import parse_start_hour, shift_of_day
from caderneta.functions.text import composite_key, default_if_null
from caderneta.operators.aggregates import aggregate_by
from caderneta.operators.columns import try_cast_columns
from caderneta.plans.reports.normalize import with_branch_label
from caderneta.schemas import STUDENT_KEYS
from caderneta.sources.feeds import read_table, read_tables


def registration_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger registration dates that pass strict validation; see `strict_rule_violations` for rejected rows."""
    valid_rows = read_table(spark, data_dir, "payment_ledger").filter(
        ~is_bad_date("data_pagamento")
    )
    return valid_rows.select(
        "row_id",
        "data_pagamento",
        parse_date_strict("data_pagamento").alias("registered_on"),
    )


def ledger_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger amounts that pass strict validation; see `strict_rule_violations` for rejected rows."""
    valid_rows = read_table(spark, data_dir, "payment_ledger").filter(
        ~is_bad_number("valor")
    )
    return valid_rows.select(
        "row_id", "valor", to_number("valor").cast("double").alias("amount")
    )


def lesson_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed lesson date of each attendance record."""
    attendance = read_table(spark, data_dir, "attendance")
    return attendance.select(
        "row_id", "data_aula", parse_date_lenient("data_aula").alias("lesson_date")
    )


def lesson_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendance records per branch and raw lesson time, and add the parsed start hour."""
    by_lesson_time = read_table(spark, data_dir, "attendance").groupBy(
        "branch_code", "horario_aula"
    )
    return by_lesson_time.agg(F.count("*").alias("marks")).withColumn(
        "hour", parse_start_hour("horario_aula")
    )


def attendance_per_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attendance records per branch and shift (morning, afternoon, evening, or null if the hour is unparseable)."""
    by_shift = lesson_hours_job(spark, data_dir).groupBy(
        "branch_code", shift_of_day("hour").alias("turno")
    )
    return by_shift.agg(F.sum("marks").alias("marks"))


def payment_line_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month and day of each payment line in the format used by the dashboard filters."""
    detail = read_table(spark, data_dir, "payment_detail")
    return add_date_parts(
        detail.select("row_id", parse_date_lenient("data").alias("paid_on")), "paid_on"
    )


def reminder_dates_job(
    spark: SparkSession, data_dir: str, days: int = rules.REMINDER_DAYS
) -> DataFrame:
    """Compute each receivable's reminder date, `days` days before it is due."""
    receivables = read_table(spark, data_dir, "receivables")
    due_dates = receivables.select(
        "row_id", *STUDENT_KEYS, parse_date_lenient("data_vencimento").alias("due_on")
    )
    return due_dates.withColumn("remind_on", subtract_days("due_on", days))


def ledger_accounts_job(
    spark: SparkSession, data_dir: str, default_account: str = rules.DEFAULT_ACCOUNT
) -> DataFrame:
    """Return the account each ledger row is booked to, falling back to `default_account` when null."""
    ledger = read_table(spark, data_dir, "payment_ledger")
    return ledger.select(
        "row_id", "conta", default_if_null("conta", default_account).alias("booked_to")
    )


def payment_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the composite key that identifies a payment across branches, for each ledger row of a listed branch."""
    ledger = with_branch_label(
        *read_tables(spark, data_dir, "payment_ledger", "branches")
    )
    return ledger.select(
        "row_id", composite_key("Unidade", "codigo_cobranca").alias("chave_unica")
    )


def typed_debts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and numeric columns of the debts feed; unparseable values become null."""
    numeric_types = dict.fromkeys(
        ("parcela", "valor_divida", "juro", "total_divida"), "double"
    )
    return try_cast_columns(
        read_table(spark, data_dir, "debts"),
        {"data_vencimento": "date", **numeric_types},
    )


def net_enrollments_per_term_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments, withdrawals and net enrollments per branch and term."""
    measures = {
        "enrolled": F.count("*"),
        "withdrawn": F.count(parse_date_lenient("data_baixa")),
    }
    term_counts = aggregate_by(
        read_table(spark, data_dir, "enrollments"), ["branch_code", "ciclo"], measures
    )
    return term_counts.withColumn("net_intake", net_change("enrolled", "withdrawn"))
