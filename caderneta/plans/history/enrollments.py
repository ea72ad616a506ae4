"""SCD Type 2 history of each enrollment's status and class, which overwriting snapshots would lose.

The stored table has one row per version. The `latest` partition holds each enrollment's latest version and is the
only one that a run reads or rewrites; versions superseded by a run move to a new, immutable partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caderneta.functions.amounts import zero_if_null
from caderneta.operators.aggregates import union_by_name
from caderneta.operators.columns import alias_columns
from caderneta.operators.joins import join_full_outer, lookup_join
from caderneta.plans.history.runs import find_stale_branches, get_run_dates
from caderneta.plans.selections import first_row_per_enrollment
from caderneta.schemas import ENROLLMENT_KEYS
from caderneta.session import resolve_output_dir
from caderneta.sources.feeds import read_table
from caderneta.sources.stored import StoredTable

_LATEST = "latest"
_TRACKED_COLUMNS = ("estado", "turma")
_SCHEMA = (
    "branch_code bigint, matricula string, version int, estado string, turma string, "
    "valid_from date, valid_to date, ended_by string, is_latest boolean"
)


def open_enrollment_history(spark: SparkSession, root: str) -> StoredTable:
    """Open the history table under `root`, creating an empty one if it does not exist."""
    table = StoredTable(spark, root, "enrollment_history")
    table.create_if_missing(StructType.fromDDL(_SCHEMA))
    return table


def apply_enrollment_run(
    history: StoredTable, snapshots: DataFrame, run_date: date
) -> bool:
    """Apply one run to the history, and return whether the run was new for any branch.

    Runs must be applied in chronological order: branches already at this run or a later one are skipped.
    """
    snapshot = snapshots.filter(F.col("run_date") == run_date)
    pending = find_stale_branches(history, snapshot)
    if pending is None:
        return False
    (stale_branches, progress), latest = pending, history.read([_LATEST])
    merge_inputs = (
        lookup_join(df, stale_branches, ["branch_code"], "semi")
        for df in (latest, snapshot)
    )
    versions = union_by_name(
        lookup_join(latest, stale_branches, ["branch_code"], "anti"),
        _apply_scd2_changes(*merge_inputs, run_date),
    )
    partition = F.when(F.col("is_latest"), _LATEST).otherwise(
        f"superseded-{history.current.version + 1}"
    )
    history.replace_parts(versions, partition, [_LATEST], progress=progress)
    return True


def _apply_scd2_changes(
    latest: DataFrame, snapshot: DataFrame, run_date: date
) -> DataFrame:
    """Return each enrollment's latest stored version, closed if changed or removed, plus new versions from the snapshot."""
    incoming = first_row_per_enrollment(snapshot, *_TRACKED_COLUMNS).select(
        *ENROLLMENT_KEYS, F.struct(*_TRACKED_COLUMNS).alias("now")
    )
    in_history = F.col("version").isNotNull()
    in_snapshot = F.col("now").isNotNull()
    was_open = in_history & F.col("valid_to").isNull()
    is_unchanged = was_open & F.struct(*_TRACKED_COLUMNS).eqNullSafe(F.col("now"))
    should_close = was_open & ~is_unchanged
    should_open = in_snapshot & ~is_unchanged

    def build_version_struct(exists: Column, **fields: Column) -> Column:
        return F.struct(exists.alias("exists"), *alias_columns(fields))

    existing_version = build_version_struct(
        in_history,
        version=F.col("version"),
        **{name: F.col(name) for name in _TRACKED_COLUMNS},
        valid_from=F.col("valid_from"),
        valid_to=F.when(should_close, F.lit(run_date)).otherwise(F.col("valid_to")),
        ended_by=F.when(should_close & in_snapshot, "changed")
        .when(should_close, "removed")
        .otherwise(F.col("ended_by")),
        is_latest=~should_open,
    )
    new_version = build_version_struct(
        should_open,
        version=zero_if_null("version") + 1,
        **{name: F.col("now")[name] for name in _TRACKED_COLUMNS},
        valid_from=F.lit(run_date),
        valid_to=F.lit(None),
        ended_by=F.lit(None),
        is_latest=F.lit(True),
    )
    versions = join_full_outer(latest, incoming, ENROLLMENT_KEYS).select(
        *ENROLLMENT_KEYS, F.inline(F.array(existing_version, new_version))
    )
    return versions.filter(F.col("exists")).drop("exists")


def enrollment_status_history_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all unprocessed runs to the stored enrollment status and class history, and return it."""
    snapshots = read_table(spark, data_dir, "enrollment_snapshots")
    history = open_enrollment_history(spark, resolve_output_dir(spark, out_dir))
    for run_date in get_run_dates(snapshots):
        apply_enrollment_run(history, snapshots, run_date)
    return history.read().drop("is_latest")
