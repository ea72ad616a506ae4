"""The enrollments report and the daily flow of enrollments and withdrawals."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caderneta.functions.amounts import net_change
from caderneta.operators.aggregates import aggregate_by
from caderneta.operators.columns import select_columns
from caderneta.plans.reports.normalize import normalize_enrollments, read_normalized
from caderneta.plans.reports.run import ENROLLMENT_FLOW, ENROLLMENTS, ReportRun
from caderneta.schemas import FEED_COLUMNS, report_name

_FLOW_KEYS = ["Data", "Unidade", "Curso"]


def build_enrollments_report(enrollments: DataFrame) -> DataFrame:
    """Select the published columns for all normalized enrollments, regardless of status."""
    return select_columns(
        enrollments, [*map(report_name, FEED_COLUMNS["enrollments"]), "Unidade"]
    )


def build_enrollment_flow(
    enrollments: DataFrame, how: Literal["left", "full"] = "left"
) -> DataFrame:
    """Compute enrollments, withdrawals and net change per day, branch and course.

    The published table includes only days with an enrollment, so it omits withdrawals on other days; `how="full"`
    includes those too. `AlunosAtivos` is the daily net change, not a headcount.
    """
    flow = _count_daily_events(enrollments)
    filtered = flow if how == "full" else flow.filter("has_enrollment")
    return filtered.select(
        *_FLOW_KEYS,
        "Matriculas",
        "Baixas",
        net_change("Matriculas", "Baixas").alias("AlunosAtivos")
    )


def omitted_withdrawals(enrollments: DataFrame) -> DataFrame:
    """Count total withdrawals and those omitted from the published flow, per branch and course.

    A dashboard that sums `AlunosAtivos` overcounts active students by the number of omitted withdrawals.
    """
    omitted = F.when(F.col("has_enrollment"), 0).otherwise(F.col("Baixas"))
    aggregates = {"withdrawals": F.sum("Baixas"), "omitted": F.sum(omitted)}
    return aggregate_by(
        _count_daily_events(enrollments), ["Unidade", "Curso"], aggregates
    ).filter(F.col("withdrawals") > 0)


def _count_daily_events(enrollments: DataFrame) -> DataFrame:
    """Count daily enrollments and withdrawals in a single aggregation, avoiding two aggregations and a join."""
    event_dates = F.posexplode(F.array("DataMatricula", "DataBaixa")).alias(
        "event", "Data"
    )
    is_enrollment = F.col("event") == 0
    aggregates = {
        "Matriculas": F.count(F.when(is_enrollment, F.col("Matricula"))),
        "Baixas": F.count(F.when(~is_enrollment, F.col("Matricula"))),
        "has_enrollment": F.bool_or(is_enrollment),
    }
    return aggregate_by(
        enrollments.select("Unidade", "Curso", "Matricula", event_dates),
        _FLOW_KEYS,
        aggregates,
    )


def publish_enrollments(run: ReportRun) -> DataFrame:
    """Publish the enrollments report from the run's feed."""
    enrollments = normalize_enrollments(run.feeds["enrollments"], run.branches)
    return run.publish(build_enrollments_report(enrollments), ENROLLMENTS)


def publish_enrollment_flow(run: ReportRun, enrollments: DataFrame) -> DataFrame:
    """Publish the daily flow from normalized enrollments; the export is sorted by date."""
    return run.publish(
        build_enrollment_flow(enrollments), ENROLLMENT_FLOW, export_order=_FLOW_KEYS
    )


def enrollments_report_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every enrollment with typed dates and its branch."""
    return publish_enrollments(
        ReportRun.over_tables(spark, data_dir, ["enrollments"], out_dir)
    )


def enrollment_flow_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish enrollments and withdrawals per day, branch and course."""
    run = ReportRun.over_tables(spark, data_dir, ["enrollments"], out_dir)
    return publish_enrollment_flow(
        run, normalize_enrollments(run.feeds["enrollments"], run.branches)
    )


def omitted_withdrawals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the withdrawals omitted from the published flow, per branch and course."""
    return omitted_withdrawals(*read_normalized(spark, data_dir, "enrollments"))
