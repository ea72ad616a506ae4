"""Extracts that join two or more tables for comparison."""

from pyspark.sql import DataFrame, SparkSession

from caderneta.operators.aggregates import distinct_rows, global_max, group_count
from caderneta.operators.columns import fill_zero
from caderneta.operators.joins import (
    with_scalar_column,
    enrich_left,
    join_fill_zero,
    join_full_outer,
    join_indicator,
    join_outer_chain,
)
from caderneta.operators.ordering import dedup_keep_first
from caderneta.plans.extracts.totals import class_sizes_job, last_lesson_per_class_job
from caderneta.plans.reports.installments import (
    build_debts_report,
    build_receivables_report,
)
from caderneta.plans.reports.normalize import read_normalized
from caderneta.plans.reports.summaries import (
    count_active_contracts,
    summarize_overdue,
    summarize_upcoming,
)
from caderneta.plans.selections import exclude_interest
from caderneta.schemas import PAYMENT_KEYS, REPORT_STUDENT_KEYS, STUDENT_KEYS
from caderneta.sources.feeds import read_table, read_tables


def join_payment_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each ledger row (`_adm`) to its first detail line (`_rel`) to compare name, amount and status."""
    columns = [*PAYMENT_KEYS, "row_id", "nome", "valor", "estado"]
    ledger, detail = (
        feed.select(*columns)
        for feed in read_tables(spark, data_dir, "payment_ledger", "payment_detail")
    )
    return enrich_left(ledger, dedup_keep_first(detail, PAYMENT_KEYS), PAYMENT_KEYS)


def flag_known_refetches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each refetched row as `both` if its payment is already in the ledger, or `left_only` if it is new."""
    refetches, ledger = read_tables(
        spark, data_dir, "ledger_refetches", "payment_ledger"
    )
    return join_indicator(refetches, distinct_rows(ledger, PAYMENT_KEYS), PAYMENT_KEYS)


def class_arrears_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments and overdue installments per class, with 0 for classes that have nothing overdue."""
    keys = ["branch_code", "turma"]
    debts = exclude_interest(read_table(spark, data_dir, "debts"))
    return join_fill_zero(
        class_sizes_job(spark, data_dir),
        group_count(debts, keys, "row_id", "overdue"),
        keys,
    )


def open_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue and upcoming balances of every student who has either."""
    debts, receivables = read_normalized(spark, data_dir, "debts", "receivables")
    overdue = build_debts_report(debts)
    upcoming = summarize_upcoming(build_receivables_report(receivables), overdue)
    return join_full_outer(summarize_overdue(overdue), upcoming, REPORT_STUDENT_KEYS)


def contracts_and_arrears_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active contracts and overdue totals for every student who has either, filling nulls with 0 for charting."""
    enrollments, debts = read_normalized(spark, data_dir, "enrollments", "debts")
    joined = join_full_outer(
        count_active_contracts(enrollments),
        summarize_overdue(build_debts_report(debts)),
        REPORT_STUDENT_KEYS,
    )
    return fill_zero(
        joined, ["Contratos_ativos", "Valor_Vencido", "Qt_Parcelas_Vencidas"]
    )


def student_feed_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's row counts per feed, once per enrolled course, including students with no enrollment."""
    other_feeds = ("attendance", "payment_detail", "debts", "receivables")
    counts = [
        group_count(
            read_table(spark, data_dir, feed), STUDENT_KEYS, "row_id", f"{feed}_rows"
        )
        for feed in other_feeds
    ]
    courses = distinct_rows(
        read_table(spark, data_dir, "enrollments"), [*STUDENT_KEYS, "curso"]
    )
    return join_outer_chain([courses], STUDENT_KEYS, counts)


def class_posting_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each class's latest attendance date with the latest across all branches to find ended or lagging classes."""
    classes = last_lesson_per_class_job(spark, data_dir)
    return with_scalar_column(
        classes, "chain_last_lesson", global_max(classes, "last_lesson")
    )
