"""Change log of the rows each run adds to and removes from the eight published tables, which a refresh overwrites."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caderneta.functions.amounts import zero_if_null
from caderneta.operators.aggregates import union_by_name
from caderneta.operators.joins import join_fill_zero
from caderneta.plans.history.runs import get_run_dates
from caderneta.plans.reports.intake import IngestResult, ingest_new_files
from caderneta.plans.reports.overview import publish_overview
from caderneta.plans.reports.refresh import PUBLISHED_TABLES, REFRESH_JOBS
from caderneta.plans.reports.run import ReportRun
from caderneta.schemas import FEED_COLUMNS
from caderneta.session import resolve_output_dir, run_concurrently
from caderneta.sources.feeds import read_tables
from caderneta.sources.landing import Layout, land_pages
from caderneta.sources.stored import StoredTable, read_dataset

CHANGE_LOG = "publication_log"

_LOG_COLUMNS = "run_date date, table_name string, unidade string, previous_run date, row_count long, added long, removed long"
_TABLE_BRANCH_KEYS = ["table_name", "unidade"]


def changes_table_name(published_table: str) -> str:
    """Return the name of the table of changed rows, each with its `run_date` and signed count delta in `copies`."""
    return f"publication_changes/{published_table}"


def extend_change_log(
    spark: SparkSession,
    landing: str,
    root: str,
    branches: DataFrame,
    layout: Layout = "bundles",
) -> StoredTable:
    """Log total, added and removed row counts per table and branch for each landed run after the last logged one."""
    change_log = StoredTable(spark, root, CHANGE_LOG)
    change_log.create_if_missing(StructType.fromDDL(_LOG_COLUMNS))
    ingest_result = ingest_new_files(spark, landing, layout, root, FEED_COLUMNS)
    for run_date in get_run_dates(ingest_result.table.read()):
        if run_date.isoformat() > max(change_log.current.parts, default=""):
            _log_run(change_log, ingest_result, root, branches, run_date)
    return change_log


def _log_run(
    change_log: StoredTable,
    ingest_result: IngestResult,
    root: str,
    branches: DataFrame,
    run_date: date,
) -> None:
    """Publish as of `run_date` and diff against the previous run. The log is written last, so retries are safe."""
    spark = change_log.spark
    previous_run = max(change_log.current.parts, default=None)
    # Alternate between two output directories so the previous publication is still available to diff against.
    current_dir, previous_dir = (
        f"{root}/publications/{(len(change_log.current.parts) - offset) % 2}"
        for offset in (0, 1)
    )
    feeds = ingest_result.current_feeds(FEED_COLUMNS, branches, until=run_date)
    run = ReportRun(spark, feeds, branches, current_dir, export=False)
    run_concurrently(
        spark, (partial(job.publish, run) for job in REFRESH_JOBS.values() if job.feeds)
    )
    publish_overview(run)

    def write_table_diff(name: str) -> DataFrame:
        current_df = read_dataset(spark, current_dir, name)
        copies = F.col("copies")
        previous_df = (
            read_dataset(spark, previous_dir, name)
            if previous_run
            else current_df.limit(0)
        )
        signed = union_by_name(
            current_df.withColumn("copies", F.lit(1)),
            previous_df.withColumn("copies", F.lit(-1)),
        )
        diff_df = (
            signed.groupBy(*current_df.columns)
            .agg(F.sum(copies).alias("copies"))
            .filter(copies != 0)
        )
        changes_table = StoredTable(spark, root, changes_table_name(name))
        changes_table.put(
            run_date.isoformat(), diff_df.withColumn("run_date", F.lit(run_date))
        )
        return (
            changes_table.read([run_date])
            .select(F.lit(name), "Unidade", copies)
            .toDF(*_TABLE_BRANCH_KEYS, "copies")
        )

    diffs = run_concurrently(
        spark, (partial(write_table_diff, name) for name in PUBLISHED_TABLES)
    )
    # Derive each row count from the previously logged count plus the deltas to avoid rescanning the table.
    previous_counts = change_log.read([previous_run] if previous_run else []).select(
        *_TABLE_BRANCH_KEYS, "row_count"
    )
    counts = (
        union_by_name(previous_counts, *diffs)
        .groupBy(*_TABLE_BRANCH_KEYS)
        .agg(
            (zero_if_null(F.max("row_count")) + zero_if_null(F.sum("copies"))).alias(
                "row_count"
            ),
            F.sum(F.greatest("copies", F.lit(0))).alias("added"),
            F.sum(F.greatest(-F.col("copies"), F.lit(0))).alias("removed"),
        )
    )
    expected_keys = branches.select(
        F.explode(F.lit(PUBLISHED_TABLES)).alias("table_name"), "unidade"
    )
    run_columns = {
        "run_date": F.lit(run_date),
        "previous_run": F.lit(previous_run).cast("date"),
    }
    entries = join_fill_zero(expected_keys, counts, _TABLE_BRANCH_KEYS).withColumns(
        run_columns
    )
    change_log.put(run_date.isoformat(), entries.select(*change_log.schema.names))


def publication_change_log_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the rows each archived run added to and removed from each published table, per branch."""
    pages, branches = read_tables(spark, data_dir, "report_pages", "branches")
    return extend_change_log(
        spark, land_pages(pages), resolve_output_dir(spark, out_dir), branches
    ).read()
