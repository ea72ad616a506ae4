"""Normalize raw feeds into typed tables with report column names and a branch label, without shuffling.

`branches` is either the table of branches to report on, or the label to use for a single-branch feed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.cells import (
    is_bad_date,
    is_bad_number,
    is_non_empty,
    parse_date_lenient,
    parse_date_strict,
    parse_number,
    to_number,
)
from caderneta.functions.lessons import parse_start_hour, shift_of_day
from caderneta.functions.text import composite_key, default_if_null
from caderneta.operators.columns import (
    cast_decimals_to_double,
    with_columns_no_pushdown,
)
from caderneta.schemas import FEED_COLUMNS, is_date_column, report_name
from caderneta.sources.feeds import read_tables

Branches = DataFrame | str

# Ledger columns in published order, excluding the display-formatted amounts.
_LEDGER_COLUMNS = (
    "codigo_cobranca nome documento valor imputado saldo forma_pagamento conta data_pagamento periodo "
    "data_vencimento estado"
).split()


def with_branch_label(
    df: DataFrame, branches: Branches, label_column: str = "Unidade"
) -> DataFrame:
    """Replace `branch_code` with the branch label as the last column, dropping rows from unlisted branches."""
    if isinstance(branches, str):
        return df.drop("branch_code").withColumn(label_column, F.lit(branches))
    return df.join(
        branches.withColumnRenamed("unidade", label_column), "branch_code"
    ).drop("branch_code")


def is_bad_ledger_row() -> Column:
    """Return a predicate matching raw ledger rows whose amount or registration date is present but unparseable."""
    return is_bad_number("valor") | is_bad_date("data_pagamento")


def normalize_payment_ledger(
    raw: DataFrame,
    branches: Branches,
    strict: bool = False,
    default_account: str = rules.DEFAULT_ACCOUNT,
) -> DataFrame:
    """Parse the ledger's dates and decimal amount, fill in missing accounts, and add a branch-qualified payment key.

    Publishing a malformed row with a null amount would silently understate revenue, so such rows are dropped
    for the caller to quarantine, or fail the job if `strict`.
    """
    date_parser, number_parser = (
        (parse_date_strict, to_number) if strict else (parse_date_lenient, parse_number)
    )
    parsed = with_columns_no_pushdown(
        with_branch_label(raw, branches),
        day=date_parser("data_pagamento"),
        amount=number_parser("valor"),
    )
    payment_date = F.col("day")
    amount = F.col("amount")
    parse_failed = (is_non_empty("data_pagamento") & payment_date.isNull()) | (
        F.col("valor").isNotNull() & amount.isNull()
    )
    account = default_if_null("conta", default_account)
    columns = _report_columns(
        _LEDGER_COLUMNS, data_pagamento=payment_date, valor=amount, conta=account
    )
    return _with_payment_key(
        parsed.filter(~parse_failed).select("row_id", *columns, "Unidade")
    )


def normalize_payment_detail(raw: DataFrame, branches: Branches) -> DataFrame:
    """Normalize payment lines, parsing the date and adding the ledger's key and the payload order as `_pos`."""
    columns = _report_columns(FEED_COLUMNS["payment_detail"])
    return _with_payment_key(
        with_branch_label(raw, branches).select(
            F.col("row_id").alias("_pos"), *columns, "Unidade"
        )
    )


def normalize_debts(raw: DataFrame, branches: Branches) -> DataFrame:
    """Normalize debts, parsing the due date and leaving amounts as strings."""
    return with_branch_label(raw, branches).select(
        *_report_columns(FEED_COLUMNS["debts"]), "Unidade"
    )


def normalize_receivables(raw: DataFrame, branches: Branches) -> DataFrame:
    """Normalize receivables, parsing the due date and leaving amounts as strings."""
    return with_branch_label(raw, branches).select(
        *_report_columns(FEED_COLUMNS["receivables"]), "Unidade"
    )


def normalize_enrollments(raw: DataFrame, branches: Branches) -> DataFrame:
    """Normalize enrollments, parsing the enrollment and withdrawal dates."""
    return with_branch_label(raw, branches).select(
        *_report_columns(FEED_COLUMNS["enrollments"]), "Unidade"
    )


def normalize_attendance(
    raw: DataFrame, branches: Branches, strict: bool = False
) -> DataFrame:
    """Parse the lesson date and derive the shift. An unparseable hour yields no shift, or fails if `strict`."""
    with_hour = with_branch_label(raw, branches).withColumn(
        "hour", parse_start_hour("horario_aula", strict)
    )
    return with_hour.select(
        *_report_columns(FEED_COLUMNS["attendance"]),
        shift_of_day("hour").alias("Turno"),
        "Unidade"
    )


def read_normalized(spark: SparkSession, data_dir: str, *feeds: str) -> list[DataFrame]:
    """Read the given raw feeds from `data_dir` and normalize them for the branches listed there."""
    normalizers = {
        "payment_ledger": normalize_payment_ledger,
        "payment_detail": normalize_payment_detail,
        "debts": normalize_debts,
        "receivables": normalize_receivables,
        "enrollments": normalize_enrollments,
        "attendance": normalize_attendance,
    }
    branches, *raw_dfs = read_tables(spark, data_dir, "branches", *feeds)
    return [
        normalizers[feed](df, branches) for feed, df in zip(feeds, raw_dfs, strict=True)
    ]


def _report_columns(column_names: list[str], **overrides: Column) -> list[Column]:
    defaults = {
        name: parse_date_lenient(name) if is_date_column(name) else F.col(name)
        for name in column_names
    }
    return [
        column.alias(report_name(name))
        for name, column in {**defaults, **overrides}.items()
    ]


def _with_payment_key(df: DataFrame) -> DataFrame:
    return df.withColumn("chave_unica", composite_key("Unidade", "CodigoCobranca"))


def normalized_ledger_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the normalized payment ledger for the listed branches."""
    ledger, branches = read_tables(spark, data_dir, "payment_ledger", "branches")
    return cast_decimals_to_double(
        normalize_payment_ledger(ledger, branches, strict)
    ).drop("row_id")


def normalized_payment_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized payment lines for the listed branches."""
    return normalize_payment_detail(
        *read_tables(spark, data_dir, "payment_detail", "branches")
    )


def normalized_debts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized debts for the listed branches, including interest lines."""
    return normalize_debts(*read_tables(spark, data_dir, "debts", "branches"))


def normalized_receivables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized receivables for the listed branches, including interest lines."""
    return normalize_receivables(
        *read_tables(spark, data_dir, "receivables", "branches")
    )


def normalized_enrollments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized enrollments for the listed branches."""
    return normalize_enrollments(
        *read_tables(spark, data_dir, "enrollments", "branches")
    )


def normalized_attendance_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the normalized attendance records for the listed branches."""
    return normalize_attendance(
        *read_tables(spark, data_dir, "attendance", "branches"), strict
    )
