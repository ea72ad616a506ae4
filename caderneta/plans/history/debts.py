"""Debts across runs: the current snapshot of each branch, and the changes from one run to the next."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import zero_if_null
from caderneta.functions.cells import parse_date_lenient, parse_number
from caderneta.operators.aggregates import distinct_rows, drop_null_keys
from caderneta.operators.columns import cast_decimals_to_double
from caderneta.operators.filters import filter_parseable
from caderneta.plans.history.runs import (
    BRANCH_RUN_KEYS,
    find_stale_branches,
    compare_runs,
    get_run_dates,
)
from caderneta.plans.selections import exclude_interest
from caderneta.schemas import INSTALLMENT_KEYS, STUDENT_KEYS
from caderneta.session import resolve_output_dir
from caderneta.sources.feeds import read_table
from caderneta.sources.stored import StoredTable

CURRENT_DEBTS = "current_debts"

_INSTALLMENT_KEYS_IN_BRANCH = [key for key in INSTALLMENT_KEYS if key != "branch_code"]


def apply_debt_run(table: StoredTable, snapshots: DataFrame, run_date: date) -> bool:
    """Overwrite the debt partitions of the branches fetched in this run, and return whether any were replaced.

    Other partitions are not touched. Branches already at this run or a later one are skipped,
    so the operation is idempotent and runs may arrive out of order.
    """
    snapshot = snapshots.filter(F.col("run_date") == run_date)
    pending = find_stale_branches(table, snapshot)
    if pending is None:
        return False
    stale_branches, progress = pending
    rows = _prepare_snapshot(
        snapshot.join(stale_branches, "branch_code", "semi").select(*snapshot.columns)
    )
    # Partitions with new rows are overwritten automatically. Only branches left empty must be listed explicitly.
    empty_branches = stale_branches.join(
        distinct_rows(rows, ["branch_code"]), "branch_code", "anti"
    )
    table.replace_parts(
        rows,
        "branch_code",
        (code for (code,) in empty_branches.toLocalIterator()),
        progress=progress,
    )
    return True


def compare_installments_across_runs(snapshots: DataFrame) -> DataFrame:
    """Return each installment's `old` and `new` amount per pair of consecutive runs, null where absent from a run."""
    debts = drop_null_keys(exclude_interest(snapshots), STUDENT_KEYS).withColumn(
        "amount", zero_if_null(parse_number("valor_divida"))
    )
    parsed = filter_parseable(
        debts, data_vencimento=parse_date_lenient("data_vencimento")
    )
    return compare_runs(parsed, snapshots, _INSTALLMENT_KEYS_IN_BRANCH, "amount", F.sum)


def debt_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return the installments that were added, cleared or changed in amount since their branch's previous run."""
    old, new = F.col("old"), F.col("new")
    changed = compare_installments_across_runs(snapshots).filter(~old.eqNullSafe(new))
    change_type = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "cleared")
        .otherwise("altered")
        .alias("change")
    )
    amounts = old.alias("old_amount"), new.alias("new_amount")
    return cast_decimals_to_double(
        changed.select(
            *BRANCH_RUN_KEYS,
            *_INSTALLMENT_KEYS_IN_BRANCH,
            "previous_run",
            change_type,
            *amounts,
        )
    )


def _prepare_snapshot(snapshot: DataFrame) -> DataFrame:
    return exclude_interest(snapshot).withColumn(
        "data_vencimento", parse_date_lenient("data_vencimento")
    )


def branch_snapshot_replace_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each run to the stored debts in order, so that every branch ends up with its latest snapshot.

    The oldest run is then replayed to verify that a late redelivery cannot roll a branch back.
    """
    snapshots = read_table(spark, data_dir, "debt_snapshots")
    table = StoredTable(spark, resolve_output_dir(spark, out_dir), CURRENT_DEBTS)
    table.create_if_missing(_prepare_snapshot(snapshots).schema)
    run_dates = get_run_dates(snapshots)
    for run_date in run_dates:
        apply_debt_run(table, snapshots, run_date)
    if run_dates and apply_debt_run(table, snapshots, run_dates[0]):
        raise RuntimeError(f"The run of {run_dates[0]} was applied twice")
    return table.read()


def debt_snapshot_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debt changes between consecutive runs."""
    return debt_snapshot_changes(read_table(spark, data_dir, "debt_snapshots"))
