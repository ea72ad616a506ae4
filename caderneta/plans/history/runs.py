"""Helpers for tracking and comparing consecutive runs of a snapshot feed.

A branch missing from a run does not imply that its data changed, so a branch's runs are only those in which it has rows.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caderneta.operators.aggregates import distinct_rows, group_max, union_by_name
from caderneta.operators.bounded import broadcast_if_small, collect_distinct_values
from caderneta.operators.columns import alias_columns
from caderneta.operators.joins import lookup_join
from caderneta.sources.stored import StoredTable

BRANCH_RUN_KEYS = ["branch_code", "run_date"]


def get_branch_runs(snapshots: DataFrame) -> DataFrame:
    """Return each branch's runs with the previous (`before`) and next (`after`) run dates."""
    window = Window.partitionBy("branch_code").orderBy("run_date")
    adjacent_runs = {
        "before": F.lag("run_date").over(window),
        "after": F.lead("run_date").over(window),
    }
    return broadcast_if_small(
        distinct_rows(snapshots, BRANCH_RUN_KEYS).withColumns(adjacent_runs)
    )


def compare_runs(
    df: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    value_col: str,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate `value_col` into `old` and `new` per branch, key and pair of consecutive runs.

    A side with no rows is null. `df` is a subset of `snapshots`, which defines the runs. Each row is exploded
    into the two comparisons it belongs to, so a single aggregation replaces a self-join.
    """

    def build_run_pair(earlier_col: str, later_col: str, is_new: bool) -> Column:
        return F.struct(
            *alias_columns(
                {
                    "previous_run": F.col(earlier_col),
                    "run_date": F.col(later_col),
                    "is_new": F.lit(is_new),
                }
            )
        )

    run_pairs = F.inline(
        F.array(
            build_run_pair("before", "run_date", True),
            build_run_pair("run_date", "after", False),
        )
    )
    is_new = F.col("is_new")
    return (
        lookup_join(df, get_branch_runs(snapshots), BRANCH_RUN_KEYS, "inner")
        .select("branch_code", *keys, value_col, run_pairs)
        .filter(F.col("previous_run") < F.col("run_date"))
        .groupBy(*BRANCH_RUN_KEYS, *keys, "previous_run")
        .agg(
            agg_func(F.when(~is_new, F.col(value_col))).alias("old"),
            agg_func(F.when(is_new, F.col(value_col))).alias("new"),
        )
    )


def get_run_dates(snapshots: DataFrame) -> list[date]:
    """Return all run dates, oldest first."""
    return [row.run_date for row in collect_distinct_values(snapshots, "run_date")]


def find_stale_branches(
    table: StoredTable, snapshot: DataFrame
) -> tuple[DataFrame, str] | None:
    """Return the branches for which a single run's snapshot is newer than `table`, or None if there are none.

    Also returns the `progress` note to commit with the data: a staged directory holding each branch's latest run.
    """
    incoming_runs = distinct_rows(snapshot, BRANCH_RUN_KEYS)
    applied_runs = get_latest_applied_runs(table)
    joined = incoming_runs.join(
        applied_runs.withColumnRenamed("run_date", "applied"), "branch_code", "left"
    )
    stale = broadcast_if_small(
        joined.filter(
            F.col("applied").isNull() | (F.col("applied") < F.col("run_date"))
        )
    )
    if stale.isEmpty():
        return None
    return stale.select("branch_code"), table.stage(
        group_max(union_by_name(applied_runs, stale), ["branch_code"], "run_date")
    )


def get_latest_applied_runs(table: StoredTable) -> DataFrame:
    """Return the latest `run_date` applied to the table for each branch."""
    schema = "branch_code bigint, run_date date"
    notes = table.current.notes
    if "progress" in notes:
        return table.spark.read.schema(schema).parquet(table.path(notes["progress"]))
    # Backward compatibility: tables written by earlier releases store their runs inline in the note.
    legacy_runs = [
        (int(code), date.fromisoformat(run))
        for code, run in notes.get("applied", {}).items()
    ]
    return table.spark.createDataFrame(legacy_runs, schema).limit(len(legacy_runs))
