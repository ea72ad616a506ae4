"""The payments report.

The ledger is the source of truth for amounts but does not identify the student. The detail feed does, on every
payment line. The report enriches the ledger with each payment's first detail line.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta import rules
from caderneta.functions.cells import parse_number
from caderneta.functions.dates import add_date_parts
from caderneta.operators.columns import (
    cast_decimals_to_double,
    drop_columns,
    rename_columns,
    select_existing,
)
from caderneta.operators.filters import filter_date_range
from caderneta.operators.joins import join_indicator
from caderneta.operators.ordering import dedup_keep_first
from caderneta.plans.reports.normalize import (
    is_bad_ledger_row,
    normalize_payment_detail,
    normalize_payment_ledger,
    with_branch_label,
)
from caderneta.plans.reports.run import BAD_LEDGER_ROWS, PAYMENTS, ReportRun
from caderneta.session import run_concurrently
from caderneta.sources.stored import write_dataset

PAYMENT_FEEDS = ("payment_ledger", "payment_detail")

_FIRST_LINE_COLUMNS = ["CodigoAluno", "Matricula", "Usuario", "Data", "Curso"]


def build_payments_report(ledger: DataFrame, detail: DataFrame) -> DataFrame:
    """Enrich each normalized ledger row with the student, enrollment, cashier, date and course of its first line.

    The ledger date is renamed to `DataRegistro`; `DataPagamento` and its date parts come from the detail line.
    """
    # `chave_unica` is null when the payment code is missing, which would let such rows match across branches. The
    # struct key is never null, which also lets the join reuse the shuffle from deduplicating the lines.
    join_key = F.struct("Unidade", "CodigoCobranca")
    lines = select_existing(
        detail.withColumn("payment", join_key),
        ["payment", "_pos", *_FIRST_LINE_COLUMNS],
    )
    first_lines = dedup_keep_first(lines, ["payment"], ["_pos"])
    joined = join_indicator(
        ledger.withColumn("payment", join_key), first_lines, ["payment"]
    )
    enriched = drop_columns(joined, ["row_id", "payment", "chave_unica", "_pos"])
    renamed = rename_columns(
        enriched, {"DataPagamento": "DataRegistro", "Data": "DataPagamento"}
    )
    return add_date_parts(renamed, "DataPagamento")


def quarantine_bad_ledger_rows(run: ReportRun) -> None:
    """Quarantine the malformed raw rows excluded from the report, so they can be corrected at the source."""
    bad_rows = run.feeds["payment_ledger"].filter(is_bad_ledger_row())
    write_dataset(with_branch_label(bad_rows, run.branches), run.root, BAD_LEDGER_ROWS)


def publish_payments(run: ReportRun) -> DataFrame:
    """Quarantine malformed ledger rows and publish the rest with decimal amounts. The export omits the course."""
    ledger = normalize_payment_ledger(
        run.feeds["payment_ledger"], run.branches, run.strict, run.default_account
    )
    detail = normalize_payment_detail(run.feeds["payment_detail"], run.branches)
    if run.payment_dates:
        ledger = filter_date_range(ledger, "DataPagamento", *run.payment_dates)
        detail = filter_date_range(detail, "Data", *run.payment_dates)
    sort_order = (
        [parse_number("CodigoCobranca").desc(), F.desc("CodigoCobranca")]
        if run.sort_payments
        else []
    )
    publish = partial(
        run.publish,
        build_payments_report(ledger, detail),
        PAYMENTS,
        export_drop=["Curso"],
        export_order=sort_order,
    )
    published, _ = run_concurrently(
        run.spark, [publish, partial(quarantine_bad_ledger_rows, run)]
    )
    return published


def payments_report_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    default_account: str = rules.DEFAULT_ACCOUNT,
) -> DataFrame:
    """Publish every payment with its student, cashier and course."""
    run = ReportRun.over_tables(spark, data_dir, PAYMENT_FEEDS, out_dir, strict)
    return cast_decimals_to_double(
        publish_payments(replace(run, default_account=default_account))
    )
