"""Per-student account balances and chronological statements.

Payments are read at line level from the detail feed, so a payment shared between students credits each of them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.amounts import decimal_sum, safe_divide
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.operators.aggregates import (
    group_max,
    aggregate_by,
    drop_null_keys,
    union_by_name,
)
from caderneta.operators.bounded import broadcast_if_small
from caderneta.operators.columns import (
    cast_decimals_to_double,
    with_columns_no_pushdown,
)
from caderneta.operators.joins import lookup_join
from caderneta.operators.running import with_running_aggregates
from caderneta.plans.selections import confirmed, exclude_interest
from caderneta.schemas import STUDENT_KEYS
from caderneta.sources.feeds import read_tables

# Entry kinds, in the sort order used for same-day entries on a statement.
PAID, OVERDUE, UPCOMING = KINDS = ("paid", "overdue", "upcoming")


def student_balance_sheet(
    detail: DataFrame, debts: DataFrame, receivables: DataFrame
) -> DataFrame:
    """Return paid, overdue and upcoming totals, with one row per student.

    Upcoming means due after the latest debt due date in the student's branch, so branches do not affect each other.
    """
    paid, overdue, receivable_entries = _build_account_entries(
        detail, debts, receivables
    )
    cutoffs = broadcast_if_small(
        group_max(overdue, ["branch_code"], "entry_date", "cutoff")
    )
    upcoming = lookup_join(
        receivable_entries, cutoffs, ["branch_code"], "inner"
    ).filter(F.col("entry_date") > F.col("cutoff"))
    aggregations = {
        kind: decimal_sum("amount", F.col("kind") == kind) for kind in KINDS
    }
    balances = aggregate_by(
        union_by_name(paid, overdue, upcoming), STUDENT_KEYS, aggregations
    )
    total = F.col(PAID) + F.col(OVERDUE) + F.col(UPCOMING)
    return cast_decimals_to_double(
        balances.withColumns(
            {"total": total, "overdue_share": safe_divide(OVERDUE, total)}
        )
    )


def student_statement(
    detail: DataFrame,
    debts: DataFrame,
    receivables: DataFrame,
    closing: date = rules.CLOSING_DATE,
) -> DataFrame:
    """Return each student's entries, numbered chronologically, with running paid and outstanding totals."""
    paid, overdue, receivable_entries = _build_account_entries(
        detail, debts, receivables
    )
    amount = F.col("amount")
    entry_date = F.col("entry_date")
    kind = F.col("kind")
    parsed = with_columns_no_pushdown(
        drop_null_keys(union_by_name(paid, overdue, receivable_entries), STUDENT_KEYS),
        entry_date=entry_date,
        amount=amount,
    )
    entries = drop_null_keys(parsed, ["entry_date", "amount"]).filter(
        (kind != UPCOMING) | (entry_date > closing)
    )
    running_totals = {
        "paid_so_far": F.when(kind == PAID, amount),
        "open_so_far": F.when(kind != PAID, amount),
    }
    statement_lines = with_running_aggregates(
        entries.withColumn("kind_order", F.array_position(F.lit(list(KINDS)), kind)),
        STUDENT_KEYS,
        ["entry_date", "kind_order", "row_id"],
        sums={"line_no": F.lit(1), **running_totals},
    )
    return cast_decimals_to_double(
        statement_lines.select(
            *STUDENT_KEYS,
            "line_no",
            "kind",
            "row_id",
            "entry_date",
            "conceito",
            "amount",
            *running_totals,
        )
    )


def _build_account_entries(
    detail: DataFrame, debts: DataFrame, receivables: DataFrame
) -> list[DataFrame]:
    sources = {
        PAID: (confirmed(detail), "data", "valor"),
        OVERDUE: (debts, "data_vencimento", "valor_divida"),
        UPCOMING: (receivables, "data_vencimento", "saldo"),
    }
    return [
        exclude_interest(df).select(
            *STUDENT_KEYS,
            F.lit(kind).alias("kind"),
            "row_id",
            "conceito",
            parse_date_lenient(date_column).alias("entry_date"),
            parse_number(amount_column).alias("amount"),
        )
        for kind, (df, date_column, amount_column) in sources.items()
    ]


def student_balance_sheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row of balances per student. Unlike the overview, it is safe to sum across rows."""
    return student_balance_sheet(
        *read_tables(spark, data_dir, "payment_detail", "debts", "receivables")
    )


def student_statement_job(
    spark: SparkSession, data_dir: str, closing: date = rules.CLOSING_DATE
) -> DataFrame:
    """Build each student's statement of payments and overdue and upcoming installments, with running totals."""
    return student_statement(
        *read_tables(spark, data_dir, "payment_detail", "debts", "receivables"), closing
    )
