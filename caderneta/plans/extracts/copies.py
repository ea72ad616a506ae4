"""Feed format conversions: parse landed responses, write stored tables, and export to CSV."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caderneta import rules
from caderneta.functions.cells import parse_date_lenient
from caderneta.operators.bounded import collect_distinct_values
from caderneta.operators.columns import array_to_columns, with_columns_no_pushdown
from caderneta.operators.filters import filter_equals, filter_date_range
from caderneta.operators.ordering import dedup_keep_first
from caderneta.plans.reports.normalize import (
    normalized_enrollments_job,
    normalized_ledger_job,
)
from caderneta.plans.reports.payments import (
    payments_report_job,
    quarantine_bad_ledger_rows,
)
from caderneta.plans.reports.run import BAD_LEDGER_ROWS, PAYMENTS, ReportRun
from caderneta.schemas import FEED_COLUMNS, FETCH_KEYS
from caderneta.session import resolve_output_dir
from caderneta.sources.exports import export_csv, read_csv, read_export
from caderneta.sources.feeds import read_table, read_tables
from caderneta.sources.landing import land_pages, scan_report_json
from caderneta.sources.pages import deduplicate_pages, validate_pages, page_rows
from caderneta.sources.stored import read_dataset, scan_branches, write_dataset


def first_row_per_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row of each landed fetch, for inspecting its field order."""
    rows = scan_report_json(
        spark, land_pages(read_table(spark, data_dir, "report_pages"))
    )
    return dedup_keep_first(rows, FETCH_KEYS, ["page_id", "row_pos"])


def fetched_rows_job(
    spark: SparkSession, data_dir: str, feed: str = "attendance"
) -> DataFrame:
    """Extract one feed's rows from the valid pages of all runs into named columns."""
    pages = deduplicate_pages(
        filter_equals(read_table(spark, data_dir, "report_pages"), "feed", feed)
    )
    return array_to_columns(page_rows(validate_pages(pages)), FEED_COLUMNS[feed])


def listed_branch_receivables_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the receivables feed partitioned by branch, and read back the partitions listed in `branches`."""
    receivables, branches = read_tables(spark, data_dir, "receivables", "branches")
    root = resolve_output_dir(spark, out_dir)
    name = "receivables_by_branch"
    write_dataset(receivables, root, name, by="branch_code")
    return scan_branches(
        spark,
        root,
        name,
        (row.branch_code for row in collect_distinct_values(branches, "branch_code")),
    )


def payment_lines_in_range_job(
    spark: SparkSession,
    data_dir: str,
    start_date: date = rules.PAYMENTS_FROM,
    end_date: date = rules.PAYMENTS_TO,
) -> DataFrame:
    """Return the payment lines whose payment date falls within the given range."""
    lines = with_columns_no_pushdown(
        read_table(spark, data_dir, "payment_detail"),
        paid_on=parse_date_lenient("data"),
    )
    return filter_date_range(lines, "paid_on", start_date, end_date)


def store_typed_ledger_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the typed ledger so that analysts do not have to parse raw values in every query."""
    return write_dataset(
        normalized_ledger_job(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        "typed_ledger",
    ).read()


def quarantine_ledger_rows_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the ledger rows rejected by the payments report, and return them for correction."""
    run = ReportRun.over_tables(spark, data_dir, ["payment_ledger"], out_dir)
    quarantine_bad_ledger_rows(run)
    return read_dataset(spark, run.root, BAD_LEDGER_ROWS)


def enrollments_as_csv_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the typed enrollments as CSV to a new directory, and read the export back."""
    enrollments = normalized_enrollments_job(spark, data_dir)
    export_dir = (
        f"{resolve_output_dir(spark, out_dir)}/enrollments_csv/{uuid.uuid4().hex}"
    )
    export_csv(enrollments, export_dir)
    return read_csv(spark, export_dir, enrollments.schema)


def exported_payments_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the payments report and read back its spreadsheet export, which omits the course column."""
    root = resolve_output_dir(spark, out_dir)
    payments_report_job(spark, data_dir, root)
    return read_export(spark, root, PAYMENTS)
