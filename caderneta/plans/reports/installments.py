"""The debts and receivables reports.

Both feeds include interest twice: as a column on each installment and as separate lines. The reports exclude
those lines to avoid double counting when amounts are summed.
"""

from pyspark.sql import DataFrame, SparkSession

from caderneta import rules
from caderneta.operators.filters import exclude_value
from caderneta.plans.reports.normalize import normalize_debts, normalize_receivables
from caderneta.plans.reports.run import DEBTS, RECEIVABLES, ReportRun


def build_debts_report(
    debts: DataFrame, excluded_charge: str = rules.INTEREST
) -> DataFrame:
    """Exclude interest lines from normalized debts."""
    return exclude_value(debts, "Conceito", excluded_charge)


def build_receivables_report(
    receivables: DataFrame, excluded_charge: str = rules.INTEREST
) -> DataFrame:
    """Exclude interest lines from normalized receivables."""
    return exclude_value(receivables, "Conceito", excluded_charge)


def publish_debts(run: ReportRun) -> DataFrame:
    """Publish the debts report from the run's feed."""
    return run.publish(
        build_debts_report(normalize_debts(run.feeds["debts"], run.branches)), DEBTS
    )


def publish_receivables(run: ReportRun) -> DataFrame:
    """Publish the receivables report from the run's feed."""
    receivables = normalize_receivables(run.feeds["receivables"], run.branches)
    return run.publish(build_receivables_report(receivables), RECEIVABLES)


def debts_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the overdue installments."""
    return publish_debts(ReportRun.over_tables(spark, data_dir, ["debts"], out_dir))


def receivables_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the expected installments."""
    return publish_receivables(
        ReportRun.over_tables(spark, data_dir, ["receivables"], out_dir)
    )
