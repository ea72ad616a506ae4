"""Reconciliation of each branch's debt between runs, separating recovered debt from unexplained removals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import decimal_sum
from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.aggregates import (
    distinct_rows,
    aggregate_by,
    drop_null_keys,
    union_by_name,
)
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.filters import filter_parseable
from caderneta.operators.joins import lookup_join
from caderneta.plans.history.debts import compare_installments_across_runs
from caderneta.plans.history.runs import BRANCH_RUN_KEYS, get_branch_runs
from caderneta.plans.selections import confirmed, exclude_interest
from caderneta.schemas import INSTALLMENT_KEYS
from caderneta.session import materialize, resolve_output_dir
from caderneta.sources.feeds import read_tables
from caderneta.sources.stored import write_dataset

MISSING_INSTALLMENTS = "vanished_installments"

_PERIOD_KEYS = [*BRANCH_RUN_KEYS, "previous_run"]
_PERIOD_PAYMENT_KEYS = [*BRANCH_RUN_KEYS, "codigo_aluno", "curso", "parcela"]


def debt_recovery_close(
    snapshots: DataFrame, detail: DataFrame, root: str
) -> DataFrame:
    """Reconcile opening to closing debt per branch and run, and write installments removed without payment under `root`.

    A removed installment counts as recovered if a confirmed payment line with the same student, course and
    installment number is dated between the previous and current runs, inclusive.
    """
    periods = drop_null_keys(
        get_branch_runs(snapshots).withColumnRenamed("before", "previous_run"),
        _PERIOD_KEYS,
    ).select(*_PERIOD_KEYS)
    payment_lines = filter_parseable(
        exclude_interest(confirmed(detail)), paid_on=parse_date_lenient("data")
    )
    in_period = F.col("paid_on").between(F.col("previous_run"), F.col("run_date"))
    payments = distinct_rows(
        lookup_join(payment_lines, periods, ["branch_code"], "inner").filter(in_period),
        _PERIOD_PAYMENT_KEYS,
    )
    with_paid_flag = lookup_join(
        compare_installments_across_runs(snapshots),
        payments.withColumn("paid", F.lit(True)),
        _PERIOD_PAYMENT_KEYS,
    )

    installments = materialize(with_paid_flag)
    old_amount = F.col("old")
    new_amount = F.col("new")
    is_unexplained = (
        old_amount.isNotNull() & new_amount.isNull() & F.col("paid").isNull()
    )
    missing_installments = installments.filter(is_unexplained).select(
        *INSTALLMENT_KEYS, "previous_run", "run_date", old_amount.alias("amount")
    )
    write_dataset(missing_installments, root, MISSING_INSTALLMENTS)
    measures = {
        "opening": decimal_sum(old_amount),
        "new_debt": decimal_sum(new_amount, where=old_amount.isNull()),
        "adjusted": decimal_sum(new_amount - old_amount),
        "recovered": decimal_sum(old_amount, where=new_amount.isNull() & F.col("paid")),
        "unexplained": decimal_sum(old_amount, where=is_unexplained),
        "closing": decimal_sum(new_amount),
        "unexplained_installments": F.count_if(is_unexplained),
    }
    return cast_decimals_to_double(
        aggregate_by(union_by_name(installments, periods), _PERIOD_KEYS, measures)
    )


def debt_recovery_close_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each branch's debt changes between runs: new, adjusted, recovered or removed without payment."""
    snapshots, detail = read_tables(spark, data_dir, "debt_snapshots", "payment_detail")
    return debt_recovery_close(snapshots, detail, resolve_output_dir(spark, out_dir))
