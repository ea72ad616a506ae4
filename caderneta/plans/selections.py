"""Filters and predicates on the raw feeds, shared across plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.operators.aggregates import drop_null_keys
from caderneta.operators.filters import (
    exclude_value,
    filter_contains,
    filter_equals,
    filter_parseable,
)
from caderneta.operators.ordering import dedup_keep_first
from caderneta.schemas import ENROLLMENT_KEYS, PAYMENT_KEYS


def confirmed(payments: DataFrame) -> DataFrame:
    """Return the ledger rows or payment lines with a confirmed status."""
    return filter_equals(payments, "estado", rules.CONFIRMED)


def takings(ledger: DataFrame) -> DataFrame:
    """Return confirmed ledger rows with `data_pagamento` and `valor` parsed, keeping only rows where both parse."""
    return filter_parseable(
        confirmed(ledger),
        data_pagamento=parse_date_lenient("data_pagamento"),
        valor=parse_number("valor"),
    )


def exclude_interest(charges: DataFrame) -> DataFrame:
    """Drop interest charges from debts, receivables or payment lines, keeping rows without a charge type."""
    return exclude_value(charges, "conceito", rules.INTEREST)


def filter_dated_attendance(attendance: DataFrame) -> DataFrame:
    """Parse `data_aula` and keep only attendance records with a valid date."""
    return filter_parseable(attendance, data_aula=parse_date_lenient("data_aula"))


def filter_kitchen_lessons(attendance: DataFrame) -> DataFrame:
    """Return attendance records for practical (kitchen) lessons."""
    return filter_contains(attendance, "sala_aula", rules.KITCHEN)


def filter_standard_statuses(attendance: DataFrame) -> DataFrame:
    """Return attendance records whose status is exactly present, absent or excused."""
    return attendance.filter(F.col("presente").isin(*rules.STANDARD_STATUSES))


def has_attendance_status(status: str) -> Column:
    """Return a predicate matching attendance records with exactly the given status."""
    return F.col("presente") == status


def attended() -> Column:
    """Return a predicate matching records where the student was present, including late arrivals."""
    return F.col("presente").contains(rules.PRESENT)


def first_row_per_payment(payments: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from the first row of each payment code, dropping rows without a code."""
    return dedup_keep_first(
        drop_null_keys(payments, PAYMENT_KEYS).select(
            *PAYMENT_KEYS, "row_id", *columns
        ),
        PAYMENT_KEYS,
    )


def first_row_per_enrollment(enrollments: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from the first row of each enrollment code, dropping rows without a code."""
    return dedup_keep_first(
        drop_null_keys(enrollments, ENROLLMENT_KEYS).select(
            *ENROLLMENT_KEYS, "row_id", *columns
        ),
        ENROLLMENT_KEYS,
    )
