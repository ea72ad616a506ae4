"""Refresh all eight published tables and their exports from a landing directory."""

import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.operators.aggregates import union_by_name
from caderneta.operators.filters import require_empty
from caderneta.operators.joins import join_fill_zero
from caderneta.plans.quality.violations import strict_rule_violations
from caderneta.plans.reports import run as tables
from caderneta.plans.reports.attendance import (
    publish_attendance,
    publish_attendance_summary,
)
from caderneta.plans.reports.enrollments import (
    publish_enrollment_flow,
    publish_enrollments,
)
from caderneta.plans.reports.installments import publish_debts, publish_receivables
from caderneta.plans.reports.intake import (
    quarantine_unsound,
    filter_report_pages,
    ingest_new_files,
)
from caderneta.plans.reports.overview import publish_overview
from caderneta.plans.reports.payments import PAYMENT_FEEDS, publish_payments
from caderneta.plans.reports.run import ReportRun
from caderneta.session import resolve_output_dir, run_concurrently
from caderneta.sources.exports import read_export
from caderneta.sources.feeds import build_branch_table, read_tables
from caderneta.sources.landing import Layout, land_pages
from caderneta.sources.pages import fail_on_invalid_pages
from caderneta.sources.stored import StoredTable, read_dataset

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshJob:
    """One of the six refresh jobs, defined by its input feeds, output tables and publish function."""

    feeds: tuple[str, ...]
    tables: tuple[str, ...]
    publish: Callable[[ReportRun], DataFrame]


REFRESH_JOBS = {
    "payments": RefreshJob(PAYMENT_FEEDS, (tables.PAYMENTS,), publish_payments),
    "debts": RefreshJob(("debts",), (tables.DEBTS,), publish_debts),
    "receivables": RefreshJob(
        ("receivables",), (tables.RECEIVABLES,), publish_receivables
    ),
    "enrollments": RefreshJob(
        ("enrollments",),
        (tables.ENROLLMENTS, tables.ENROLLMENT_FLOW),
        lambda run: publish_enrollment_flow(run, publish_enrollments(run)),
    ),
    "attendance": RefreshJob(
        ("attendance",),
        (tables.ATTENDANCE, tables.ATTENDANCE_SUMMARY),
        lambda run: publish_attendance_summary(run, publish_attendance(run)),
    ),
    "overview": RefreshJob((), (tables.OVERVIEW,), publish_overview),
}
PUBLISHED_TABLES = [name for job in REFRESH_JOBS.values() for name in job.tables]


def refresh_reports(
    spark: SparkSession,
    landing: str,
    root: str,
    branches: DataFrame | Mapping[int, str],
    jobs: Collection[str] = tuple(REFRESH_JOBS),
    run_id: str | None = None,
    strict: bool = False,
    layout: Layout = "bundles",
    since: date | None = None,
    in_order: bool = False,
    **options: Any,
) -> list[str]:
    """Run `jobs` on a landing directory, publish under `root`, and return the names of the jobs that ran.

    To resume an interrupted refresh, call this again with the same `run_id`: completed jobs are skipped. Jobs run
    concurrently, or sequentially if `in_order`; the overview always runs last. Runs before `since` are
    ignored. `options` are the payment options passed to `ReportRun`.

    Invalid pages and malformed ledger rows are quarantined. If `strict`, any in the listed branches fail the refresh
    before anything is published, as does any other value reported by `strict_rule_violations`.
    """
    unknown_jobs = sorted(set(jobs) - set(REFRESH_JOBS))
    if unknown_jobs:
        raise ValueError(f"Unknown jobs {unknown_jobs}; there are {list(REFRESH_JOBS)}")
    run_id = run_id or uuid.uuid4().hex
    logger.info("Refreshing %s under the run id %s", root, run_id)
    branches = (
        branches
        if isinstance(branches, DataFrame)
        else build_branch_table(spark, branches)
    )

    def is_pending(name: str) -> bool:
        return name in jobs and not is_finished(spark, root, name, run_id)

    jobs_to_run = [
        name for name, job in REFRESH_JOBS.items() if job.feeds and is_pending(name)
    ]
    feeds = [feed for name in jobs_to_run for feed in REFRESH_JOBS[name].feeds]
    feed_dfs = {}
    if feeds:
        ingest_result = ingest_new_files(spark, landing, layout, root, feeds)
        tasks = partial(ingest_result.current_feeds, feeds, branches, since), partial(
            quarantine_unsound, ingest_result, root
        )
        feed_dfs, _ = run_concurrently(spark, tasks)
        if strict:
            fail_on_invalid_pages(
                filter_report_pages(ingest_result.unsound(), branches, since)
            )
            require_empty(strict_rule_violations(feed_dfs), "Some cells are unreadable")
    run = ReportRun(spark, feed_dfs, branches, root, strict, run_id=run_id, **options)
    if in_order:
        for name in jobs_to_run:
            REFRESH_JOBS[name].publish(run)
    else:
        run_concurrently(
            spark, (partial(REFRESH_JOBS[name].publish, run) for name in jobs_to_run)
        )
    if is_pending("overview"):
        publish_overview(run)
        jobs_to_run.append("overview")
    return jobs_to_run


def is_finished(spark: SparkSession, root: str, job_name: str, run_id: str) -> bool:
    """Return whether this run has published all of the job's tables and their inputs are unchanged.

    The run metadata is committed with each table, so it cannot be lost or recorded before the data is written.
    """

    def is_up_to_date(table_name: str) -> bool:
        metadata = StoredTable(spark, root, table_name).current.notes
        recorded_versions = metadata.get("inputs", {})
        current_versions = {
            source: StoredTable(spark, root, source).current.version
            for source in recorded_versions
        }
        return (
            metadata.get("run_id") == run_id and current_versions == recorded_versions
        )

    return all(map(is_up_to_date, REFRESH_JOBS[job_name].tables))


def count_published_rows(
    spark: SparkSession, root: str, branches: DataFrame
) -> DataFrame:
    """Count the stored and exported rows for each published table and branch."""
    readers = {"stored_rows": read_dataset, "exported_rows": read_export}
    tagged_dfs = [
        reader(spark, root, name)
        .select(F.col("Unidade").alias("unidade"))
        .withColumns({"table_name": F.lit(name), metric: F.lit(1)})
        for name in PUBLISHED_TABLES
        for metric, reader in readers.items()
    ]
    row_counts = (
        union_by_name(*tagged_dfs)
        .groupBy("table_name", "unidade")
        .agg(*(F.count(metric).alias(metric) for metric in readers))
    )
    expected_keys = branches.select(
        F.explode(F.lit(PUBLISHED_TABLES)).alias("table_name"), "unidade"
    )
    return join_fill_zero(expected_keys, row_counts, ["table_name", "unidade"])


def refresh_reports_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Restore the archived responses to a landing directory, refresh all eight tables, and return the overview."""
    pages, branches = read_tables(spark, data_dir, "report_pages", "branches")
    root = resolve_output_dir(spark, out_dir)
    refresh_reports(spark, land_pages(pages), root, branches, strict=strict)
    return read_dataset(spark, root, tables.OVERVIEW)


def refresh_resume_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Run a partial refresh (financial tables first), resume it, and count the stored and exported rows."""
    pages, branches = read_tables(spark, data_dir, "report_pages", "branches")
    root = resolve_output_dir(spark, out_dir)
    run_refresh = partial(
        refresh_reports,
        spark,
        land_pages(pages),
        root,
        branches,
        run_id=uuid.uuid4().hex,
        in_order=True,
    )
    run_refresh(jobs=list(REFRESH_JOBS)[:stop_after])
    run_refresh()
    return count_published_rows(spark, root, branches)
