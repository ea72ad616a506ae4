"""Extracts that aggregate a feed by group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.operators.aggregates import (
    global_max,
    group_count,
    group_max,
    group_min,
    group_mode,
    group_sum,
    aggregate_by,
    pivot_counts,
    value_counts,
)
from caderneta.operators.columns import try_cast_columns
from caderneta.operators.filters import filter_equals
from caderneta.plans.selections import confirmed, exclude_interest
from caderneta.sources.feeds import read_table

_COURSE = ["branch_code", "curso"]


def class_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments per class."""
    return group_count(
        read_table(spark, data_dir, "enrollments"),
        ["branch_code", "turma"],
        "matricula",
        "enrollments",
    )


def revenue_by_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum confirmed revenue per branch and payment method."""
    payments = confirmed(read_table(spark, data_dir, "payment_ledger")).withColumn(
        "amount", parse_number("valor")
    )
    return group_sum(payments, ["branch_code", "forma_pagamento"], "amount")


def last_lesson_per_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's latest lesson date with attendance records."""
    attendance = try_cast_columns(
        read_table(spark, data_dir, "attendance"), {"data_aula": "date"}
    )
    return group_max(
        attendance, ["branch_code", "nome_turma"], "data_aula", "last_lesson"
    )


def oldest_debt_per_course_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest unpaid due date per branch and course."""
    debts = try_cast_columns(
        read_table(spark, data_dir, "debts"), {"data_vencimento": "date"}
    )
    return group_min(debts, _COURSE, "data_vencimento", "oldest_due")


def most_common_tuition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of tuition payment amounts per branch and course, which is the de facto list price."""
    tuition = filter_equals(
        read_table(spark, data_dir, "payment_detail"), "conceito", rules.TUITION
    )
    return group_mode(
        try_cast_columns(tuition, {"valor": "double"}), _COURSE, "valor", "usual_amount"
    )


def receivables_per_course_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open installments per branch and course: count, total amount, and earliest and latest due date."""
    receivables = exclude_interest(read_table(spark, data_dir, "receivables"))
    measures = {
        "installments": F.count("*"),
        "amount": decimal_sum(parse_number("saldo")).cast("double"),
        "first_due": F.min("due"),
        "last_due": F.max("due"),
    }
    return aggregate_by(
        receivables.withColumn("due", parse_date_lenient("data_vencimento")),
        _COURSE,
        measures,
    )


def latest_lesson_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lesson date across all branches, as a freshness indicator for the attendance feed."""
    return global_max(
        try_cast_columns(
            read_table(spark, data_dir, "attendance"), {"data_aula": "date"}
        ),
        "data_aula",
    )


def enrollment_statuses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments per branch, course and raw status; spelling variants are counted separately."""
    return value_counts(
        read_table(spark, data_dir, "enrollments"), _COURSE, "estado", "enrollments"
    )


def payment_statuses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot payment counts per branch and period into confirmed, pending and voided columns."""
    status_columns = {
        rules.CONFIRMED: "confirmed",
        rules.PENDING: "pending",
        rules.VOIDED: "voided",
    }
    return pivot_counts(
        read_table(spark, data_dir, "payment_ledger"),
        ["branch_code", "periodo"],
        "estado",
        status_columns,
    )
