"""FIFO allocation of each student's unapplied payment credit to their overdue installments.

Credits and debts are each sorted oldest first and converted to intervals of their running total. The overlap of
a credit interval and a debt interval is the amount allocated, which avoids looping over the two queues.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.operators.aggregates import drop_null_keys, union_by_name
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.filters import filter_parseable
from caderneta.operators.running import with_running_aggregates
from caderneta.plans.selections import (
    confirmed,
    first_row_per_payment,
    exclude_interest,
)
from caderneta.schemas import PAYMENT_KEYS, STUDENT_KEYS
from caderneta.session import materialize
from caderneta.sources.feeds import read_tables


def credit_allocation(
    ledger: DataFrame, detail: DataFrame, debts: DataFrame
) -> DataFrame:
    """Return one row per allocation of a credit to a debt, with the debt's remaining balance."""
    payments = confirmed(
        first_row_per_payment(ledger, "estado", "saldo", "data_pagamento")
    )
    payers = first_row_per_payment(detail, "codigo_aluno").drop("row_id")
    queues = union_by_name(
        _build_allocation_queue(
            payments.join(payers, PAYMENT_KEYS),
            "saldo",
            "data_pagamento",
            is_credit=True,
        ),
        _build_allocation_queue(
            exclude_interest(debts), "valor_divida", "data_vencimento", is_credit=False
        ),
    )
    fifo_order = ["undated", "day", "row_id"]
    running_totals = with_running_aggregates(
        materialize(queues),
        [*STUDENT_KEYS, "is_credit"],
        fifo_order,
        sums={"end": F.col("size")},
    )
    intervals = running_totals.select(
        *STUDENT_KEYS,
        "is_credit",
        "row_id",
        (F.col("end") - F.col("size")).alias("start"),
        "end",
    )

    # Every overlap begins at an interval start, so pair the latest credit and debt intervals as of each start.
    interval = F.struct("end", "row_id")
    is_credit = F.col("is_credit")
    latest_intervals = {
        "credit": F.when(is_credit, interval),
        "debt": F.when(~is_credit, interval),
    }
    paired = with_running_aggregates(
        materialize(intervals),
        STUDENT_KEYS,
        ["start", "is_credit"],
        maxima=latest_intervals,
    )
    start = F.col("start")
    end = F.least("credit.end", "debt.end")
    allocations = paired.filter(
        (F.col("credit.end") > start) & (F.col("debt.end") > start)
    ).select(
        F.col("credit.row_id").alias("ledger_row_id"),
        F.col("debt.row_id").alias("debt_row_id"),
        *STUDENT_KEYS,
        (end - start).alias("amount"),
        (F.col("debt.end") - end).alias("debt_left"),
    )
    return cast_decimals_to_double(allocations)


def _build_allocation_queue(
    df: DataFrame, amount_col: str, date_col: str, is_credit: bool
) -> DataFrame:
    positive_amounts = filter_parseable(
        drop_null_keys(df, STUDENT_KEYS), size=parse_number(amount_col)
    ).filter(F.col("size") > 0)
    parsed = positive_amounts.select(
        *STUDENT_KEYS, "row_id", "size", parse_date_lenient(date_col).alias("day")
    )
    return parsed.withColumns(
        {"undated": F.col("day").isNull(), "is_credit": F.lit(is_credit)}
    )


def credit_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an allocation of each student's unapplied credit to their overdue installments, oldest first."""
    return credit_allocation(
        *read_tables(spark, data_dir, "payment_ledger", "payment_detail", "debts")
    )
