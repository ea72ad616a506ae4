"""Expected installments: projected cash flow and receivables missing from the student overview."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.functions.dates import to_epoch_month, from_epoch_month
from caderneta.operators.aggregates import (
    distinct_rows,
    global_max,
    aggregate_by,
    drop_null_keys,
)
from caderneta.operators.columns import (
    cast_decimals_to_double,
    with_columns_no_pushdown,
)
from caderneta.operators.joins import salted_lookup_join
from caderneta.operators.timeline import fill_gaps, cumulative_window
from caderneta.plans.selections import exclude_interest
from caderneta.schemas import INSTALLMENT_KEYS, STUDENT_KEYS
from caderneta.sources.feeds import read_table, read_tables


def cash_flow_outlook(
    receivables: DataFrame, closing_date: date = rules.CLOSING_DATE
) -> DataFrame:
    """Aggregate receivables due after the closing date by branch and month, zero-filling missing months."""
    upcoming = _parse_installments(receivables).filter(
        F.col("data_vencimento") > closing_date
    )
    measures = {
        "installments": F.count("*"),
        "students": F.count_distinct("codigo_aluno"),
        "expected": decimal_sum(parse_number("saldo")),
    }
    with_month = upcoming.withColumn("month", to_epoch_month("data_vencimento"))
    monthly = aggregate_by(with_month, ["branch_code", "month"], measures)
    dense = fill_gaps(
        monthly,
        ["branch_code"],
        "month",
        first=to_epoch_month(F.lit(closing_date + timedelta(days=1))),
    )
    running_totals = dense.withColumn(
        "cumulative",
        F.sum("expected").over(cumulative_window(["branch_code"], "month")),
    )
    return cast_decimals_to_double(
        running_totals.withColumn("month", from_epoch_month("month"))
    )


def uncounted_receivables(receivables: DataFrame, debts: DataFrame) -> DataFrame:
    """Return open installments that are neither in `debts` nor due after the latest debt, with a reason code."""
    overdue = _parse_installments(debts)
    due_date = F.col("data_vencimento")
    is_missing_student = F.col("codigo_aluno").isNull()
    is_upcoming = ~is_missing_student & (
        due_date > global_max(overdue, "data_vencimento").scalar()
    ).eqNullSafe(True)
    known_debts = distinct_rows(drop_null_keys(overdue, STUDENT_KEYS), INSTALLMENT_KEYS)
    not_upcoming = _parse_installments(receivables).filter(~is_upcoming)
    unmatched = salted_lookup_join(
        not_upcoming, known_debts, INSTALLMENT_KEYS, "anti", nulls_match=True
    )
    reason = (
        F.when(is_missing_student, "no_student")
        .when(due_date.isNull(), "no_date")
        .otherwise("not_in_debts")
    )
    return unmatched.select(
        "row_id",
        *INSTALLMENT_KEYS,
        parse_number("saldo").cast("double").alias("saldo"),
        reason.alias("reason")
    )


def _parse_installments(df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        exclude_interest(df), data_vencimento=parse_date_lenient("data_vencimento")
    )


def cash_flow_outlook_job(
    spark: SparkSession, data_dir: str, closing_date: date = rules.CLOSING_DATE
) -> DataFrame:
    """Report each branch's expected income for upcoming months, with a running total."""
    return cash_flow_outlook(read_table(spark, data_dir, "receivables"), closing_date)


def uncounted_receivables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open installments that the student overview counts as neither overdue nor upcoming."""
    return uncounted_receivables(*read_tables(spark, data_dir, "receivables", "debts"))
