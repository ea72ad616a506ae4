"""Row-level extracts that project, filter or sort a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.cells import parse_number
from caderneta.operators.aggregates import distinct_rows, union_by_name
from caderneta.operators.columns import (
    drop_columns,
    rename_columns,
    select_columns,
    select_existing,
)
from caderneta.operators.filters import (
    exclude_value,
    filter_after_max,
    filter_all,
    filter_contains,
    filter_equals,
    filter_regex,
    filter_trailing_days,
)
from caderneta.operators.ordering import dedup_keep_first, sort_report
from caderneta.plans.reports.installments import (
    build_debts_report,
    build_receivables_report,
)
from caderneta.plans.reports.normalize import read_normalized, with_branch_label
from caderneta.plans.selections import attended, filter_dated_attendance
from caderneta.schemas import (
    FEED_COLUMNS,
    PAYMENT_KEYS,
    REPORT_STUDENT_KEYS,
    STUDENT_KEYS,
    STUDENT_CLASS_KEYS,
)
from caderneta.sources.feeds import read_table, read_tables

_CONTACT_COLUMNS = ["nome", "email", "telefone", "telefones"]
_PII_COLUMNS = ["nome", "email", "documento", "endereco", "bairro", "cep"]
_ATTENDANCE_COLUMNS = [
    "row_id",
    *STUDENT_CLASS_KEYS,
    "data_aula",
    "sala_aula",
    "presente",
]


def collection_sheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the debt columns needed for collection calls, with name and phone numbers first."""
    columns = [
        "nome",
        "telefones",
        "email",
        "total_divida",
        "data_vencimento",
        *STUDENT_KEYS,
    ]
    return select_columns(read_table(spark, data_dir, "debts"), columns)


def known_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct contact details across the six feeds, each of which has only a subset of the contact columns."""
    feeds = read_tables(spark, data_dir, *FEED_COLUMNS)
    return union_by_name(
        *(select_existing(feed, [*STUDENT_KEYS, *_CONTACT_COLUMNS]) for feed in feeds)
    ).distinct()


def lines_without_pii_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the PII columns from the payment lines, for sharing with an external accountant."""
    return drop_columns(read_table(spark, data_dir, "payment_detail"), _PII_COLUMNS)


def ledger_for_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ledger amounts for display: formatted `<name>_rs` becomes `<name>`, and plain `<name>` becomes `<name>_numero`."""
    amount_columns = ("valor", "imputado", "saldo")
    renames = {
        **{f"{name}_rs": name for name in amount_columns},
        **{name: f"{name}_numero" for name in amount_columns},
    }
    return rename_columns(read_table(spark, data_dir, "payment_ledger"), renames)


def labelled_refetches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly ledger refetches of the listed branches, with the branch label added."""
    return with_branch_label(
        *read_tables(spark, data_dir, "ledger_refetches", "branches")
    )


def payments_with_status_job(
    spark: SparkSession, data_dir: str, status: str = rules.CONFIRMED
) -> DataFrame:
    """Return the ledger rows whose status exactly matches `status` (confirmed by default)."""
    return filter_equals(
        read_table(spark, data_dir, "payment_ledger"), "estado", status
    )


def lines_without_interest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-interest payment lines, including those with a null charge type."""
    return exclude_value(
        read_table(spark, data_dir, "payment_detail"), "conceito", rules.INTEREST
    )


def kitchen_attendance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attendance records of all practical (kitchen) lessons."""
    return filter_contains(
        read_table(spark, data_dir, "attendance"), "sala_aula", rules.KITCHEN
    ).select(*_ATTENDANCE_COLUMNS)


def long_course_enrollments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollments in long courses, matching the course name case-insensitively."""
    return filter_regex(
        read_table(spark, data_dir, "enrollments"), "curso", rules.LONG_COURSE_PATTERN
    )


def kitchen_presences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kitchen attendance records that are marked present and have a student code."""
    conditions = (
        F.col("sala_aula").contains(rules.KITCHEN),
        attended(),
        F.col("codigo_aluno").isNotNull(),
    )
    return filter_all(read_table(spark, data_dir, "attendance"), *conditions).select(
        *_ATTENDANCE_COLUMNS
    )


def recent_attendance_job(
    spark: SparkSession, data_dir: str, days: int = rules.RECENT_DAYS
) -> DataFrame:
    """Return the attendance records within `days` days (30 by default) of the latest lesson."""
    attendance = filter_dated_attendance(read_table(spark, data_dir, "attendance"))
    return filter_trailing_days(attendance, "data_aula", days).select(
        *_ATTENDANCE_COLUMNS
    )


def upcoming_installments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receivables due after the latest debt due date, which the overview counts as upcoming."""
    receivables, debts = read_normalized(spark, data_dir, "receivables", "debts")
    return filter_after_max(
        build_receivables_report(receivables),
        "DataVencimento",
        build_debts_report(debts),
        "DataVencimento",
    )


def name_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct spellings of each student's name across enrollments."""
    return distinct_rows(
        *read_normalized(spark, data_dir, "enrollments"), [*REPORT_STUDENT_KEYS, "Nome"]
    )


def first_payment_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of each payment's first detail line, which is the line used by the payments report."""
    return dedup_keep_first(
        read_table(spark, data_dir, "payment_detail"), PAYMENT_KEYS, ["row_id"]
    )


def debts_by_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debts of all branches, sorted by amount in descending order."""
    debts = read_table(spark, data_dir, "debts").withColumn(
        "amount", parse_number("valor_divida").cast("double")
    )
    return sort_report(debts, ["amount", "row_id"], descending=True)
